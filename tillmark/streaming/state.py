"""Stateful operators that can be chained in update mode because each emits only incremental changes.

All are implemented as aggregations. Unlike ``dropDuplicates`` or a stream-stream join, they pre-aggregate hot keys
before the shuffle and keep one small state row per key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from tillmark.functions.expressions import named_columns
from tillmark.operators.reshaping import union_all


def two_smallest(expr: str) -> Column:
    """Aggregate the two smallest non-null values in ascending order, keeping at most two in state."""
    return InternalFunction.collect_top_k(F.expr(expr), 2, True)


def deduplicate_stream(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emit one row per ``key``, in the micro-batch where it first appears. Rows sharing a key must be identical.

    The aggregation emits every key updated by a batch, and a key is new if no other batch has seen it. In a
    streaming query, ``current_timestamp`` is the batch timestamp, which stays the same if the batch is replayed.
    """
    non_key_aggs = {
        column: f"max({column})" for column in df.columns if column not in key
    }
    return (
        df.selectExpr("*", "current_timestamp() AS batch_time")
        .groupBy(*key)
        .agg(*named_columns(is_new="min(batch_time) = max(batch_time)", **non_key_aggs))
        .filter("is_new")
        .drop("is_new")
    )


def join_running_totals(
    df: DataFrame, lookup_df: DataFrame, join_key: str, *aggs: Column
) -> DataFrame:
    """Join each key's running ``aggs`` over ``df`` to its single row in ``lookup_df``. Either side may arrive first.

    Each update to a key that has a lookup row emits the lookup columns and the current totals in ``now``.
    ``before`` holds the previously emitted totals and is null the first time.
    """
    lookup_struct = f"struct({', '.join(column for column in lookup_df.columns if column != join_key)}) AS fact"
    # In a batch with no lookup rows, Spark could merge a count(*) with a count in aggs, changing the state schema.
    aggregated_df = (
        union_all([df, lookup_df.selectExpr(join_key, lookup_struct)])
        .groupBy(join_key)
        .agg(*named_columns(age="sum(-1L)", fact="max(fact)"), *aggs)
    )
    return (
        aggregated_df.groupBy(join_key)
        .agg(
            two_smallest(f"struct({', '.join(aggregated_df.columns[1:])})").alias(
                "versions"
            )
        )
        .selectExpr(join_key, "versions[0] AS now", "get(versions, 1) AS before")
        .filter("now.fact IS NOT NULL")
        .selectExpr(
            join_key,
            "now.fact.*",
            "now",
            "IF(before.fact IS NULL, NULL, before) AS before",
        )
    )


def delta_expr(agg_name: str) -> str:
    """Return a SQL expression for the change in a :func:`join_running_totals` total since it was last emitted."""
    return f"(coalesce(now.{agg_name}, 0) - coalesce(before.{agg_name}, 0))"
