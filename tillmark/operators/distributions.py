"""Frequency tables, histograms and summary statistics for a single column."""

from collections.abc import Sequence
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame

from tillmark.functions.arithmetic import percent, position, share_of_total
from tillmark.functions.binning import cut, linear_edges
from tillmark.functions.dates import period_start
from tillmark.functions.expressions import literal, named_columns
from tillmark.operators.ranking import compute_exact_percentiles
from tillmark.operators.reshaping import in_order, create_literal_table, concat_columns


def compute_value_shares(df: DataFrame, column: str) -> DataFrame:
    """Return the count ``n`` and percentage ``pct`` of each non-null categorical value, most frequent first."""
    return (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(*named_columns(n="count(*)"))
        .selectExpr(
            f"{position(f'n DESC, {column}')} AS position",
            column,
            "n",
            f"{share_of_total('n', places=2, half_even=True)} AS pct",
        )
    )


def count_by_period(df: DataFrame, timestamp: str, period: str = "month") -> DataFrame:
    """Return the row count ``n`` for each non-empty calendar period, in chronological order."""
    period_column = f"{period}_start"
    counts = (
        df.filter(f"{timestamp} IS NOT NULL")
        .groupBy(*named_columns(**{period_column: period_start(timestamp, period)}))
        .agg(*named_columns(n="count(*)"))
    )
    return in_order(counts, period_column)


def compute_capped_distribution(
    df: DataFrame, column: str, cap: int = 4, by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` and percentage ``pct`` of each integer, grouping values >= ``cap`` in one ``bucket``."""
    shares = (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(*by, *named_columns(capped=f"least({column}, {cap})"))
        .agg(*named_columns(n="count(*)"))
        .selectExpr(
            *by,
            f"IF(capped = {cap}, '{cap}+', string(capped)) AS bucket",
            "n",
            f"{share_of_total('n', by, places=2, half_even=True)} AS pct",
        )
    )
    return in_order(shares, *by, "bucket")


def histogram(df: DataFrame, column: str, edges: Sequence[float]) -> DataFrame:
    """Return the count ``n`` for each bin between consecutive ``edges``, including empty bins.

    Bins include their lower edge; the last also includes its upper edge. Out-of-range values are not counted.
    """
    counts = (
        df.selectExpr(f"double({column}) AS value")
        .filter(f"value BETWEEN {literal(edges[0])} AND {literal(edges[-1])}")
        .groupBy(*named_columns(bin=cut("value", edges[1:-1], right=False)))
        .agg(*named_columns(n="count(*)"))
    )
    bins = create_literal_table(
        df.sparkSession,
        ["bin", "lower_edge", "upper_edge"],
        (
            (bin_number, float(low), float(high))
            for bin_number, (low, high) in enumerate(pairwise(edges), start=1)
        ),
    )
    return in_order(bins.join(counts, "bin", "left").fillna({"n": 0}), "bin")


def compute_equal_width_histogram(
    df: DataFrame, column: str, bins: int = 40
) -> DataFrame:
    """Return an equal-width :func:`histogram` over the column's range, or no rows if it has no non-null values."""
    low, high = df.selectExpr(f"min({column})", f"max({column})").first()
    if low is None:
        return histogram(df, column, [0.0, 1.0]).filter("false")
    return histogram(df, column, linear_edges(low, high, bins))


def describe_numeric(
    df: DataFrame, column: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return one row of count, mean, sample standard deviation, min, max and exact percentiles. Scans ``df`` twice."""
    quantiles = {f"p{percentile}": percentile / 100 for percentile in percentiles}
    summary_stats = df.agg(
        *named_columns(
            n=f"count({column})",
            avg_value=f"try_divide(double(sum({column})), count({column}))",
            stddev_value=f"stddev_samp({column})",
            min_value=f"min({column})",
            max_value=f"max({column})",
        )
    )
    return concat_columns(
        summary_stats, compute_exact_percentiles(df, column, quantiles)
    ).selectExpr(
        "n",
        "avg_value",
        "stddev_value",
        "min_value",
        *(f"double({name}) AS {name}" for name in quantiles),
        "max_value",
    )


def count_iqr_outliers(df: DataFrame, column: str, factor: float = 1.5) -> DataFrame:
    """Return one row with the exact quartiles, the upper fence and the count above it. Scans ``df`` twice."""
    q1, q3, upper_fence = map(
        literal,
        compute_exact_percentiles(df, column, {"q1": 0.25, "q3": 0.75})
        .selectExpr("q1", "q3", f"q3 + {literal(Decimal(str(factor)))} * (q3 - q1)")
        .first(),
    )
    return df.agg(
        *named_columns(
            n=f"count({column})", n_above=f"count_if({column} > {upper_fence})"
        )
    ).selectExpr(
        "n",
        f"double({q1}) AS q1",
        f"double({q3}) AS q3",
        f"double({upper_fence}) AS upper_fence",
        "n_above",
        f"{percent('n_above', 'n')} AS pct_above",
    )
