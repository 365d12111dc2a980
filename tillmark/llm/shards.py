"""Lookups in tables too large to broadcast, stored as one file per shard.

Requests from each text block are routed to the shards, and the responses are joined back to the block.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

from tillmark.functions.expressions import named_columns
from tillmark.llm.tasks import Columns, map_partitions


def map_shards(
    messages: DataFrame,
    n_shards: int,
    func: Callable[[int, Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Partition ``messages`` by ``shard`` and call ``func(shard, batches)`` in one task per non-empty shard."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        first_batch = next(batches, None)
        return (
            []
            if first_batch is None
            else func(first_batch["shard"][0].as_py(), chain([first_batch], batches))
        )

    return map_partitions(
        messages.repartitionById(n_shards, "shard"), process_partition, schema
    )


def ensure_all_shards(messages: DataFrame, n_shards: int) -> DataFrame:
    """Add a placeholder row of nulls for each shard, so that a file is written even for empty shards."""
    shards = messages.sparkSession.range(n_shards, numPartitions=1).selectExpr(
        "int(id) AS shard"
    )
    return messages.unionByName(shards, allowMissingColumns=True)


def join_shard_responses(blocks: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each ``block`` to its responses, collected into an ``answers`` array sorted by ``shard``.

    The collected responses are no larger than the block itself.
    """
    fields = ", ".join(
        [
            "shard",
            *(
                column
                for column in responses.columns
                if column not in ("block", "shard")
            ),
        ]
    )
    # Each task produces one response per block, so partial aggregation before the shuffle would not help.
    by_block = responses.repartition("block").groupBy("block")
    return blocks.join(
        by_block.agg(
            *named_columns(answers=f"sort_array(collect_list(struct({fields})))")
        ),
        "block",
    )
