"""Generic table profiling. Duplicate rows are included in counts, and both null and NaN count as missing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillmark.functions.arithmetic import percent
from tillmark.functions.expressions import literal, named_columns, stack
from tillmark.operators.copies import count_copies
from tillmark.operators.reshaping import union_with_label
from tillmark.session import run_concurrently


def _build_missing_conditions(df: DataFrame) -> dict[str, str]:
    return {
        name: (
            f"(`{name}` IS NULL OR isnan(`{name}`))"
            if dtype in ("double", "float")
            else f"`{name}` IS NULL"
        )
        for name, dtype in df.dtypes
    }


def table_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's size, percentage of missing values and number of exact duplicate rows."""

    def profile_table(df: DataFrame) -> DataFrame:
        missing_per_row = " + ".join(
            f"int({condition})" for condition in _build_missing_conditions(df).values()
        )
        return (
            count_copies(df, "_copies")
            .agg(
                *named_columns(
                    n_rows="coalesce(sum(_copies), 0)",
                    n_distinct="count(*)",
                    n_gaps=f"sum(_copies * ({missing_per_row}))",
                )
            )
            .selectExpr(
                "n_rows",
                f"{len(df.columns)} AS n_columns",
                f"{percent('n_gaps', f'n_rows * {len(df.columns)}')} AS pct_missing",
                "n_rows - n_distinct AS n_duplicate_rows",
            )
        )

    spark = next(iter(tables.values())).sparkSession
    return union_with_label(
        run_concurrently(spark, lambda _, df: profile_table(df), tables)
    )


def missing_by_column(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count and percentage of missing values for each column that has any."""

    def count_missing(df: DataFrame) -> DataFrame:
        conditions = _build_missing_conditions(df)
        count_exprs = {
            f"n_{i}": f"count_if({is_missing})"
            for i, is_missing in enumerate(conditions.values())
        }
        stack_rows = list(zip(map(literal, conditions), count_exprs))
        return df.agg(*named_columns(n_rows="count(*)", **count_exprs)).selectExpr(
            "n_rows", stack(["column_name", "n_missing"], stack_rows)
        )

    return (
        union_with_label({name: count_missing(df) for name, df in tables.items()})
        .filter("n_missing > 0")
        .selectExpr(
            "* EXCEPT (n_rows)", f"{percent('n_missing', 'n_rows')} AS pct_missing"
        )
    )


def count_missing_by_group(df: DataFrame, group_column: str, column: str) -> DataFrame:
    """Count missing and present values of ``column`` for each non-null value of ``group_column``."""
    is_missing = _build_missing_conditions(df)[column]
    return (
        df.filter(f"{group_column} IS NOT NULL")
        .groupBy(group_column)
        .agg(
            *named_columns(
                n_missing=f"count_if({is_missing})",
                n_present=f"count_if(NOT {is_missing})",
            )
        )
    )


def key_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count distinct non-null values and duplicates (rows after the first per value, including null) per column."""
    metrics = named_columns(
        n_rows="coalesce(sum(n), 0)",
        n_distinct="count(value)",
        n_surplus="coalesce(sum(n - 1), 0)",
    )
    return union_with_label(
        {
            name: df.groupBy(*named_columns(value=name))
            .agg(*named_columns(n="count(*)"))
            .agg(*metrics)
            for name in columns
        },
        label="column_name",
    )
