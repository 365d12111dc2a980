"""Test a 14-order dataset against hand-calculated results.

Customer J is the key edge case: their second order is delivered but unpaid. It sets the anchor date and is
included in category, review and cohort metrics, but excluded from frequency and spend.
"""

import pytest

from tests.comparison import assert_same_rows
from tillmark.delivery import queries as delivery
from tillmark.delivery.delays import review_delays
from tillmark.errors import DataQualityError
from tillmark.profiling import queries as profiling
from tillmark.retention import cohorts, first_review
from tillmark.segmentation import checks, reports, rfm
from tillmark.segmentation.purchases import delivered_orders
from tillmark.segmentation.views import CustomerBase
from tillmark.sources.shop import open_shop


@pytest.fixture(scope="module")
def base(spark, example_dir):
    return CustomerBase(open_shop(spark, example_dir))


def test_scores_and_segments(base):
    assert_same_rows(
        base.segments.select(*rfm.SEGMENT_COLUMNS[:5], "rfm_code", "segment").collect(),
        [
            ("A", "SP", 9, 2, 500, "535", "Champions"),
            ("B", "SP", 4, 1, 20, "511", "New Customers"),
            ("C", "MG", 59, 1, 120, "414", "Champions"),
            ("D", "SP", 59, 1, 40, "412", "New Customers"),
            ("E", "RJ", 136, 1, 120, "314", "Potential Loyalists"),
            ("F", "BA", 181, 1, 30, "312", "Need Attention"),
            ("G", "MG", 278, 2, 400, "234", "At Risk"),
            ("H", "RJ", 362, 1, 90, "213", "Need Attention"),
            ("I", "MG", 485, 1, 1000, "115", "At Risk"),
            ("J", "SP", 574, 1, 5, "111", "Lost"),
        ],
    )


def test_null_score_yields_null_segment(spark):
    scores = spark.range(4).selectExpr(
        "IF(id < 2, 5, NULL) AS r_score", "IF(id % 2 = 0, 5, NULL) AS m_score"
    )
    assert [row[0] for row in scores.selectExpr(rfm.assign_segment()).collect()] == [
        "Champions",
        None,
        None,
        None,
    ]


def test_segment_rules_and_frequency_thresholds_are_configurable(base):
    rules = [
        rfm.SegmentRule("Big", r_scores=(1, 5), m_scores=(5, 5)),
        rfm.SegmentRule("Rest", (1, 5), (1, 5)),
    ]
    config = rfm.ScoringConfig(rules, frequency_edges=[1], frequency_scores=[2, 5])
    high_spenders = rfm.rfm_customer_segments(base.purchases, config).filter(
        "segment = 'Big'"
    )
    assert {row.customer_unique_id: row.f_score for row in high_spenders.collect()} == {
        "A": 5,
        "I": 2,
    }


def test_order_statuses_and_negative_review_threshold_are_configurable(base):
    shop = base.shop
    canceled = delivered_orders(
        shop.orders, shop.customers, shop.payments, statuses=["canceled"]
    )
    assert canceled.select("order_id", "order_value").collect() == [("o14", 999)]
    assert (
        review_delays(shop.orders, shop.reviews, negative_max=1)
        .filter("is_negative")
        .count()
        == 2
    )


def test_segments_are_sorted_by_revenue_then_name(base):
    assert [
        (row.segment, row.revenue)
        for row in reports.summarize_segments(base.segments).collect()
    ] == [
        ("At Risk", 1400),
        ("Champions", 620),
        ("Need Attention", 120),
        ("Potential Loyalists", 120),
        ("New Customers", 60),
        ("Lost", 5),
    ]


def test_category_analysis_includes_unpaid_purchases_and_excludes_freight(base):
    assert_same_rows(
        base.category_analysis.collect(),
        [
            ("Champions", "home", 2, 460),
            ("Champions", "pc_gamer", 1, 110),
            ("Lost", "unknown", 2, 74),
        ],
    )


def test_satisfaction_counts_review_order_pairs(base):
    assert_same_rows(
        base.satisfaction.collect(),
        [
            ("Champions", 3.75, 4, 25.0),
            ("Potential Loyalists", 1.0, 1, 100.0),
            ("At Risk", 5.0, 2, 0.0),
            ("Need Attention", 2.0, 2, 50.0),
            ("New Customers", 3.0, 2, 50.0),
            ("Lost", 4.5, 2, 0.0),
        ],
    )


def test_first_review_scores_round_half_up(base):
    outcomes = first_review.compute_first_review_outcomes(
        base.purchases, base.shop.reviews
    )
    counts = first_review.repeat_by_first_review(outcomes).select(
        "n_one_time", "n_repeat"
    )
    assert counts.collect() == [(2, 0), (1, 0), (1, 1), (2, 0), (1, 1)]
    chi_square_result = first_review.first_review_chi_square(outcomes).first()
    assert tuple(chi_square_result) == pytest.approx(
        (9, 3.214286, 4, 0.522627, 0.597614), abs=1e-6
    )


@pytest.mark.parametrize(
    ("period", "expected"),
    [
        ("quarter", [("2017Q1", 2, 100), ("2018Q3", 3, 0)]),
        ("year", [("2017", 5, 60), ("2018", 5, 0)]),
    ],
)
def test_cohort_repeat_rate_includes_unpaid_second_order(base, period, expected):
    rates = cohorts.cohort_repeat_rate(
        cohorts.summarize_customer_orders(base.purchases), period, min_size=2
    )
    assert rates.select("cohort", "n_customers", "pct_repeat").collect() == expected


def test_delay_bins_include_upper_bound(spark, example_dir):
    bins = delivery.reviews_by_delay(spark, example_dir).select(
        "n_reviews", "avg_score", "pct_negative"
    )
    assert bins.collect() == [
        (4, 3.75, 25),
        (4, 4.5, 0),
        (1, 5, 0),
        (2, 1.5, 100),
        (1, 1, 100),
    ]
    assert delivery.late_share(spark, example_dir).collect() == [(12, 3, 25)]


def test_order_value_summary_and_outliers(spark, example_dir):
    summary = profiling.order_value_summary(spark, example_dir).first()
    assert list(map(float, summary)) == pytest.approx(
        [12, 193.75, 272.09, 5, 120, 335, 928.5, 1000], abs=0.005
    )
    outliers = profiling.order_value_outliers(spark, example_dir).first()
    assert tuple(outliers) == pytest.approx((12, 37.5, 200, 443.75, 1, 100 / 12, 1))


def test_valid_scores_reconcile_with_payments(base):
    assert checks.check_rfm_results(base.segments, base.shop).collect() == [
        (10, 0, 0, 2325, 2325, 0, True, True)
    ]


@pytest.mark.parametrize(
    ("damage", "finding"),
    [
        (lambda df: df.union(df.filter("monetary = 5")), "'n_surplus_rows': 1"),
        (lambda df: df.replace({5: 6}, subset="m_score"), "'n_bad_scores': 2"),
        (lambda df: df.replace({3: None}, subset="f_score"), "'n_bad_scores': 2"),
        (lambda df: df.filter("monetary > 5"), "'revenue_matches': False"),
    ],
)
def test_corrupted_scores_fail_validation(base, damage, finding):
    with pytest.raises(DataQualityError, match=finding):
        checks.require_valid_scores(damage(base.segments), base.shop)
