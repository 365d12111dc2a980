"""Exact ranks, quantile scores and percentiles without a single-partition sort.

``cume_dist`` over a whole table runs in a single partition, and ``percentile`` holds all of a group's
distinct values in one buffer. This module builds on :func:`compute_cumulative_counts` instead.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from tillmark.functions.expressions import literal, named_columns, over, stack

# Order-preserving log-scale bucket ID. Each bucket spans 0.4% of its magnitude, so amounts up to a billion
# fall into about five thousand buckets.
_VALUE_BUCKET_EXPR = "signum(value) * floor(256 * log1p(abs(CAST(value AS DOUBLE))))"


def compute_cumulative_counts(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return cumulative counts per group and distinct ``value`` of a finite numeric column, excluding nulls.

    ``n`` counts the rows with that value, ``n_at_most`` those with that value or less, and ``n_total``
    all rows in the group. Ties are aggregated before the first shuffle. The running count is then partitioned
    by value bucket and seeded with an offset row holding the count of all lower buckets, so the only
    window that spans a whole group processes one row per bucket.
    """
    counts = (
        df.filter(f"({column}) IS NOT NULL")
        .groupBy(*by, *named_columns(value=column))
        .agg(*named_columns(n="count(*)"))
        .selectExpr("*", f"{_VALUE_BUCKET_EXPR} AS band")
    )
    bucket_offsets = (
        counts.groupBy(*by, "band")
        .agg(*named_columns(n_band="sum(n)"))
        .selectExpr(
            *by,
            "band",
            f"sum(n_band) {over(by, 'band')} - n_band AS n",
            f"sum(n_band) {over(by)} AS n_total",
        )
    )
    bucket_window = over([*by, "band"], "value NULLS FIRST")
    return (
        counts.unionByName(bucket_offsets, allowMissingColumns=True)
        .selectExpr(
            *by,
            "value",
            "n",
            f"sum(n) {bucket_window} AS n_at_most",
            f"max(n_total) {bucket_window} AS n_total",
        )
        .filter("value IS NOT NULL")
    )


def quantile_from_counts(k: int) -> str:
    """Return SQL for the quantile (1 to ``k``) of a :func:`compute_cumulative_counts` row, in integer arithmetic."""
    return f"int(({k} * n_at_most + n_total - 1) div n_total)"


def compute_quantile_cuts(
    df: DataFrame,
    measures: Mapping[str, str],
    k: int = 5,
    by: Sequence[str] = (),
    rank_error: float = 0.0,
) -> DataFrame:
    """Return the lower bounds of quantiles 2 to ``k`` as a ``cuts`` array per group and ``measure``.

    ``measures`` maps names to numeric expressions, which are all ranked in one pass. A non-zero ``rank_error``
    (a fraction of the row count) approximates the cuts with a mergeable sketch, so only sketches are shuffled.
    """
    rows = [(literal(name), expression) for name, expression in measures.items()]
    values = df.selectExpr(*by, stack(["measure", "value"], rows))
    group_keys = [*by, "measure"]
    if rank_error:
        quantiles = ", ".join(literal(step / k) for step in range(1, k))
        cuts = f"percentile_approx(value, array({quantiles}), {round(1 / rank_error)})"
        return (
            values.filter("value IS NOT NULL")
            .groupBy(*group_keys)
            .agg(*named_columns(cuts=cuts))
        )
    lower_bounds = ", ".join(
        f"min(IF({quantile_from_counts(k)} > {step}, value, NULL))"
        for step in range(1, k)
    )
    return (
        compute_cumulative_counts(values, "value", group_keys)
        .groupBy(*group_keys)
        .agg(*named_columns(cuts=f"array({lower_bounds})"))
    )


def score_from_cuts(value: str, cuts: Sequence[str]) -> str:
    """Return a SQL expression for one plus the number of ``cuts`` at or below ``value``. Nulls are preserved."""
    indicators = [f"int(({value}) >= {cut})" for cut in cuts]
    return f"IF(({value}) IS NULL, NULL, {' + '.join(['1', *indicators])})"


def with_quantile_scores(
    df: DataFrame, scores: Mapping[str, str], k: int = 5, rank_error: float = 0.0
) -> DataFrame:
    """Add a quantile score column, ``ceil(k * cume_dist)``, for each name and expression in ``scores``.

    Tied rows all get the score of their highest rank. Negate an expression to give its low values the high
    scores. The ``k - 1`` cut points of each score are collected eagerly and inlined as literals, so the rows
    themselves are never shuffled; ``df`` is scanned twice and should be materialized.
    """
    cuts = dict(compute_quantile_cuts(df, scores, k, rank_error=rank_error).collect())
    return df.selectExpr(
        "*",
        *(
            f"{score_from_cuts(value, [literal(cut) for cut in cuts.get(name, [])])} AS {name}"
            for name, value in scores.items()
        ),
    )


def percentile_from_counts(quantile: float) -> str:
    """Return a SQL aggregate that computes a percentile from the output of :func:`compute_cumulative_counts`.

    The result is the value at zero-based position ``quantile * (n - 1)``. It is interpolated linearly between
    rows, in decimal arithmetic unless the values are doubles.
    """
    position = f"({literal(Decimal(str(quantile)))} * (n_total - 1))"
    lower = f"min(IF(n_at_most > floor({position}), value, NULL))"
    upper = f"min(IF(n_at_most > ceil({position}), value, NULL))"
    return f"({lower} + max({position} % 1) * ({upper} - {lower}))"


def compute_exact_percentiles(
    df: DataFrame, column: str, quantiles: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group, with a column for each entry in ``quantiles``, such as ``{"median": 0.5}``."""
    percentiles = {
        name: percentile_from_counts(quantile) for name, quantile in quantiles.items()
    }
    return (
        compute_cumulative_counts(df, column, by)
        .groupBy(*by)
        .agg(*named_columns(**percentiles))
    )
