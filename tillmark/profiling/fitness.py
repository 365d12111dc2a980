"""Per-column profiling of how well raw CSV values conform to their declared types."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillmark.functions.expressions import literal, named_columns, stack
from tillmark.operators.reshaping import (
    create_literal_table,
    union_with_label,
    union_all,
)


def _get_data_columns(records: DataFrame) -> list[str]:
    return records.schema["unfit"].dataType.names


def count_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each typed ``value`` and invalid ``unfit_text`` per table and column of ``type_fields`` output.

    Both are null for missing values and malformed records. The result has at least one row for every column.
    """

    def count_table_values(records: DataFrame) -> DataFrame:
        columns = _get_data_columns(records)
        stack_rows = [
            (literal(column), f"string({column})", f"unfit.{column}")
            for column in columns
        ]
        unpivoted = records.selectExpr(
            "is_malformed", stack(["column_name", "value", "unfit_text"], stack_rows)
        )
        zero_counts = create_literal_table(
            records.sparkSession,
            ["column_name", "n"],
            [(column, 0) for column in columns],
        )
        return union_all(
            [
                unpivoted.groupBy(*unpivoted.columns).agg(*named_columns(n="count(*)")),
                zero_counts,
            ]
        )

    return union_with_label(
        {name: count_table_values(records) for name, records in tables.items()}
    )


def count_cast_outcomes(value_counts: DataFrame) -> DataFrame:
    """Aggregate :func:`count_values` output, collapsing each column's typed values into one row with ``n_distinct``."""
    is_typed = named_columns(is_typed="value IS NOT NULL")
    return value_counts.groupBy(
        "table_name", "column_name", "is_malformed", "unfit_text", *is_typed
    ).agg(*named_columns(n="sum(n)", n_distinct="count(value)"))


def unfit_values(outcomes: DataFrame) -> DataFrame:
    """Return the raw values that failed to cast, with their record counts, from :func:`count_cast_outcomes` output."""
    return outcomes.filter("unfit_text IS NOT NULL").selectExpr(
        "table_name", "column_name", "unfit_text", "n AS n_rows"
    )


def column_fitness(outcomes: DataFrame) -> DataFrame:
    """Summarize :func:`count_cast_outcomes` per table and column, including the most frequent invalid value."""

    def count_where(condition: str) -> str:
        return f"sum(IF({condition}, n, 0))"

    return outcomes.groupBy("table_name", "column_name").agg(
        *named_columns(
            n_rows=count_where("NOT is_malformed"),
            n_malformed=count_where("is_malformed"),
            n_missing=count_where(
                "NOT is_malformed AND NOT is_typed AND unfit_text IS NULL"
            ),
            n_unfit=count_where("unfit_text IS NOT NULL"),
            n_distinct="sum(n_distinct)",
            top_unfit="min_by(unfit_text, struct(-n, unfit_text)) FILTER (WHERE unfit_text IS NOT NULL)",
        )
    )
