"""Contingency tables and independence tests for two categorical columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillmark.functions.expressions import literal, named_columns, over
from tillmark.functions.statistics import chi_square_p_value


def crosstab(
    df: DataFrame, row: str, column: str, column_aliases: Mapping[object, str]
) -> DataFrame:
    """Group by ``row`` and return the total ``n`` and a zero-filled count for each value in ``column_aliases``."""
    count_exprs = {
        alias: f"count_if({column} <=> {literal(value)})"
        for value, alias in column_aliases.items()
    }
    return df.groupBy(row).agg(*named_columns(n="count(*)", **count_exprs))


def _compute_nonempty_cells(df: DataFrame, row: str, column: str) -> DataFrame:
    """Return the marginal totals and observed and expected counts of each non-empty contingency table cell."""
    return (
        df.filter(f"{row} IS NOT NULL AND {column} IS NOT NULL")
        .groupBy(row, column)
        .agg(*named_columns(observed="count(*)"))
        .selectExpr(
            row,
            "observed",
            f"sum(observed) {over()} AS total",
            f"sum(observed) {over([row])} AS row_total",
            f"sum(observed) {over([column])} AS column_total",
            f"dense_rank() {over(order=column)} AS column_number",
        )
        .selectExpr("*", "row_total / total * column_total AS expected")
    )


def chi_square(
    df: DataFrame, row: str, column: str, correction: bool = True
) -> DataFrame:
    """Run Pearson's independence test; return one row of ``n``, ``chi_square``, ``dof``, ``p_value``, ``cramers_v``.

    Rows with a null in either column are excluded. Yates' ``correction`` applies to two-by-two tables only.
    The input is first aggregated to non-empty cell counts. An empty cell contributes its expected count to the
    statistic, which is derived from the marginal totals, so the dense table is never built.
    """
    cells = _compute_nonempty_cells(df, row, column)
    row_stats = cells.groupBy(row, "row_total", "total").agg(
        *named_columns(
            of_occupied="sum(pow(observed - expected, 2) / expected)",
            of_empty="row_total / total * (total - sum(column_total))",
            deviation="max(abs(observed - expected))",
            n_columns="max(column_number)",
        )
    )
    table_stats = row_stats.agg(
        *named_columns(
            n="coalesce(max(total), 0)",
            pearson="sum(of_occupied + of_empty)",
            deviation="max(deviation)",
            dof="int((count(*) - 1) * (max(n_columns) - 1))",
            shorter_side="least(count(*), max(n_columns))",
        )
    )
    # All four cells of a two-by-two table deviate equally, so the correction scales the whole statistic.
    yates_factor = (
        "IF(deviation > 0.5, pow(1 - 0.5 / deviation, 2), 0)" if correction else "1"
    )
    return table_stats.selectExpr(
        "*",
        f"CASE dof WHEN 0 THEN 0D WHEN 1 THEN pearson * {yates_factor} ELSE pearson END AS chi_square",
    ).selectExpr(
        "n",
        "chi_square",
        "dof",
        f"{chi_square_p_value('chi_square', 'dof')} AS p_value",
        "sqrt(try_divide(chi_square, n * (shorter_side - 1))) AS cramers_v",
    )
