"""Test the generic operators against brute-force reference implementations."""

import random
from decimal import Decimal

import numpy as np
import pytest

from tests.comparison import assert_same_rows, count_shuffled_rows
from tillmark.operators import distributions, joins
from tillmark.operators.contingency import chi_square, crosstab
from tillmark.operators.joins import (
    fits_broadcast,
    flag_matches,
    find_hot_keys,
    prefilter_by_keys,
    lookup_join,
)
from tillmark.operators.ranking import compute_exact_percentiles, with_quantile_scores
from tillmark.operators.reshaping import (
    create_literal_table,
    order_by_list,
    concat_columns,
)


def make_single_column_df(spark, values, data_type="double"):
    return spark.createDataFrame([(value,) for value in values], f"v {data_type}")


def make_varied_values(n):
    """Generate values with many ties, mixed signs, small gaps and a wide range of magnitudes."""
    rng = random.Random(n)
    return [
        rng.choice(
            [0.0, 49.9, rng.gauss(0, 50), 1000 + rng.random(), rng.lognormvariate(0, 9)]
        )
        for _ in range(n)
    ]


@pytest.mark.parametrize(("n", "k"), [(1, 5), (3, 5), (10, 1), (500, 5), (500, 25)])
def test_quantile_scores_match_cumulative_distribution(spark, n, k):
    values = make_varied_values(n)
    scored = with_quantile_scores(
        make_single_column_df(spark, [*values, None]), {"up": "v", "down": "-v"}, k
    )

    def score(count):
        return -(-k * count // n)

    expected = [
        (v, score(sum(w <= v for w in values)), score(sum(w >= v for w in values)))
        for v in values
    ]
    assert_same_rows(scored.collect(), [*expected, (None, None, None)])


def test_constant_column_gets_top_score(spark):
    scored = with_quantile_scores(
        make_single_column_df(spark, [Decimal(7)] * 9, "decimal(20,2)"), {"score": "v"}
    )
    assert {row.score for row in scored.collect()} == {5}


def test_grouped_percentiles_match_numpy_interpolation(spark):
    groups = {"large": make_varied_values(401), "pair": [1.0, 2.0], None: [5.0]}
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    probs = {"lowest": 0.0, "third": 0.333, "median": 0.5, "p99": 0.99, "highest": 1.0}
    result = compute_exact_percentiles(
        spark.createDataFrame(rows, "g string, v double"), "v", probs, by=["g"]
    )
    expected = [
        (group, *np.quantile(values, list(probs.values())).tolist())
        for group, values in groups.items()
    ]
    assert_same_rows(result.collect(), expected)


def test_histogram_counts_match_numpy(spark):
    values = [-1.0, 0.0, 0.5, 1.0, 1.0, 7.9, 8.0, 8.1]
    edges = [0, 1, 2, 4, 8]
    bins = distributions.histogram(
        make_single_column_df(spark, [*values, None]), "v", edges
    ).collect()
    assert [row.n for row in bins] == np.histogram(values, edges)[0].tolist()


@pytest.mark.parametrize("values", [[0, 3, 10, 20, 21, 80], [4, 4]])
def test_equal_width_histogram_covers_value_range(spark, values):
    counts, edges = np.histogram(values, bins=8)
    bins = distributions.compute_equal_width_histogram(
        make_single_column_df(spark, values, "int"), "v", bins=8
    ).collect()
    assert [(row.lower_edge, row.n) for row in bins] == list(zip(edges, counts))


def test_value_equal_to_iqr_fence_is_not_an_outlier(spark):
    values = [Decimal(text) for text in "0.1 0.1 0.1 0.2 0.2 0.2 0.3 0.6 0.61".split()]
    result = distributions.count_iqr_outliers(
        make_single_column_df(spark, values, "decimal(20,2)"), "v"
    ).first()
    assert (result.q1, result.q3, result.upper_fence, result.n_above) == (
        0.1,
        0.3,
        0.6,
        1,
    )


def test_stddev_is_null_for_single_value(spark):
    assert tuple(
        distributions.describe_numeric(make_single_column_df(spark, [3.0]), "v").first()
    ) == (1, 3, None, 3, 3, 3, 3, 3)


def make_observations_df(spark, counts):
    observations = [
        (r, c)
        for r, row in enumerate(counts)
        for c, n in enumerate(row)
        for _ in range(n)
    ]
    return spark.createDataFrame([*observations, (None, 0), (0, None)], "r int, c int")


@pytest.mark.parametrize(
    ("counts", "correction"),
    [
        ([[10, 20], [30, 40]], True),
        ([[10, 20], [30, 40]], False),
        ([[9, 0], [0, 4]], True),
        ([[5, 5], [5, 6]], True),
        ([[2, 0, 1], [0, 0, 7], [4, 3, 0], [1, 1, 1]], True),
    ],
)
def test_chi_square_matches_reference_formula(spark, counts, correction):
    observed = np.array(counts)
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    yates_correction = 0.5 if correction and observed.shape == (2, 2) else 0
    statistic = (
        np.maximum(abs(observed - expected) - yates_correction, 0) ** 2 / expected
    ).sum()

    result = chi_square(
        make_observations_df(spark, counts), "r", "c", correction
    ).first()
    assert (result.n, result.dof) == (
        observed.sum(),
        (len(counts) - 1) * (len(counts[0]) - 1),
    )
    assert result.chi_square == pytest.approx(statistic)
    assert result.cramers_v == pytest.approx(
        np.sqrt(statistic / observed.sum() / (min(observed.shape) - 1))
    )


def test_chi_square_reports_no_association_for_single_column(spark):
    assert tuple(
        chi_square(make_observations_df(spark, [[3], [4]]), "r", "c").first()
    ) == (7, 0, 0, 1, None)


def test_crosstab_fills_missing_cells_with_zero(spark):
    table = crosstab(
        make_observations_df(spark, [[2, 0], [1, 3]]).dropna(),
        "r",
        "c",
        {0: "no", 1: "yes"},
    )
    assert_same_rows(table.collect(), [(0, 2, 2, 0), (1, 4, 1, 3)])


@pytest.fixture
def skewed(cluster_spark):
    ids = cluster_spark.range(0, 30_000, numPartitions=60)
    facts = ids.selectExpr("id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k")
    return facts, cluster_spark.range(20_000).selectExpr("id AS k", "-id AS attribute")


def test_hot_keys_include_null_and_exclude_rare_keys(skewed):
    assert set(find_hot_keys(skewed[0], "k")) == {7, None}


def test_salt_count_scales_with_key_frequency_and_partition_count(spark):
    facts = spark.range(0, 4_000_000, numPartitions=4).selectExpr(
        "CASE WHEN id % 10000 < 7 THEN -1 WHEN id % 3 = 0 THEN -2 ELSE id END AS k"
    )
    assert find_hot_keys(facts, "k", n_partitions=8) == {-2: 16}
    assert find_hot_keys(facts, "k", n_partitions=20_000) == {-1: 64, -2: 32_768}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_plain_join(skewed, how):
    facts, dimension = skewed
    assert_same_rows(
        lookup_join(facts, dimension, "k", how).collect(),
        facts.join(dimension, "k", how).collect(),
    )


@pytest.mark.parametrize(
    "columns", [["id", "k"], ["k"]], ids=["different_rows", "identical_rows"]
)
def test_salted_lookup_join_spreads_hot_keys_across_partitions(skewed, columns):
    facts, dimension = skewed
    tasks = lookup_join(facts.select(*columns), dimension, "k", "left").selectExpr(
        "spark_partition_id() AS task"
    )
    assert (
        max(n_rows for _, n_rows in tasks.groupBy("task").count().collect())
        < 0.3 * 30_000
    )


def test_only_small_tables_fit_broadcast_threshold(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**18))


def test_order_by_list_includes_missing_labels_and_drops_unlisted_labels(spark):
    report = create_literal_table(spark, ["label", "n"], [("c", 3), ("x", 9), ("a", 1)])
    assert order_by_list(report, "label", "abc").collect() == [
        (1, "a", 1),
        (2, "b", None),
        (3, "c", 3),
    ]


def test_concat_columns_returns_nulls_for_empty_input(spark):
    assert concat_columns(
        spark.range(4, 5).toDF("a"), spark.range(0).toDF("b")
    ).collect() == [(4, None)]


@pytest.mark.parametrize("n_words", [2, 1 << 20], ids=["overfull", "roomy"])
def test_flag_matches_is_exact_without_shuffling_fact_rows(
    fixed_plans, monkeypatch, n_words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", n_words)
    facts = fixed_plans.range(5000).selectExpr("id", "string(nullif(id, 0)) AS k")
    keys = make_single_column_df(
        fixed_plans, [None, "7", "absent", *map(str, range(7, 700, 7))], "string"
    ).toDF("k")
    matched = flag_matches(
        prefilter_by_keys(facts, keys), keys, "k", "is_match"
    ).filter("is_match")
    assert count_shuffled_rows(matched) <= keys.count()
    assert sorted(row.id for row in matched.collect()) == list(range(7, 700, 7))
