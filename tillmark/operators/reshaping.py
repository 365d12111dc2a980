"""Combine, deduplicate and sort DataFrames to build reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.expressions import literal, named_columns


def create_literal_table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small inline table, such as report labels, whose rows are embedded in the query plan."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(f"VALUES {values} AS constants({', '.join(columns)})")


def deduplicate(
    df: DataFrame, has_duplicates: bool = True, key: Sequence[str] | None = None
) -> DataFrame:
    """Drop duplicates by ``key`` (default: all columns). Skips the shuffle if ``has_duplicates`` is false."""
    return df.dropDuplicates(key and list(key)) if has_duplicates else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(
    dfs: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Union DataFrames, tagging each row with its source name in a leading ``label`` column."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {label}", "*") for name, df in dfs.items()
    )


def concat_columns(*dfs: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row each into a single row. An empty DataFrame contributes nulls."""
    unioned_df = union_all(dfs)
    return unioned_df.agg(
        *named_columns(**{column: f"max({column})" for column in unioned_df.columns})
    )


def order_by_list(df: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    """Sort report rows in the order of ``labels`` and add a one-based ``position`` column.

    Missing labels get a row of nulls, and rows with unlisted labels are dropped.
    """
    label_positions = create_literal_table(
        df.sparkSession, ["position", column], enumerate(labels, start=1)
    )
    value_columns = [name for name in df.columns if name != column]
    joined = label_positions.join(df, column, "left").select(
        "position", column, *value_columns
    )
    return in_order(joined, "position")


def in_order(report: DataFrame, *columns: str) -> DataFrame:
    """Sort a small aggregated report in one partition, avoiding the extra sampling job of a global sort."""
    return report.repartition(1).sortWithinPartitions(*columns)
