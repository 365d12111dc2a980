"""Frequent bigram contexts whose trigrams are distributed across all shards of a language model.

A context such as "of the" is followed by much of the vocabulary in every block, so sending it to one shard would
cause severe skew. Once it is distributed, each shard has only partial counts, so its totals are stored in a small
lookup table alongside the tries.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmark.functions.expressions import named_columns
from tillmark.llm.tasks import Columns, map_rows, numbers
from tillmark.llm.varints import decode_varints
from tillmark.llm.vocabulary import get_training_mask

# Caps the table size (40 bytes per row). Contexts excluded by this cap each cover at most a millionth of the corpus.
MAX_COMMON_CONTEXTS = 1_000_000
_PIECES_PER_SHARD = 4


def count_common_contexts(
    encoded_blocks: DataFrame, n_tokens: int, n_shards: int
) -> pa.Table:
    """Count the contexts that would fill more than a quarter of a shard.

    ``encoded_blocks`` contains ``n_tokens`` training tokens in total. The result has ``first``, ``second``,
    ``count`` and ``first_count`` columns and is sorted by a lookup ``key``. Counts are exact.
    """
    count_threshold = n_tokens // min(_PIECES_PER_SHARD * n_shards, MAX_COMMON_CONTEXTS)

    def count_block(block: pa.RecordBatch) -> Columns:
        ids = decode_varints(block["ids"], rising=True)[0]
        word_counts = decode_varints(block["counts"])[0]
        second = decode_varints(block["tokens"])[0][get_training_mask(block)]
        # A context cannot be more frequent than either of its words, so most can be pruned before counting.
        is_common = (word_counts > count_threshold)[second]
        positions = np.flatnonzero(is_common & np.roll(is_common, 1))
        pairs, counts = np.unique(
            second[positions - 1] * len(ids) + second[positions], return_counts=True
        )
        first, second = np.divmod(pairs, len(ids))
        return {
            "first": ids[first],
            "second": ids[second],
            "first_count": word_counts[first],
            "count": counts,
        }

    table = (
        map_rows(
            encoded_blocks.drop("doc_ids"),
            count_block,
            "first long, second long, first_count long, count long",
        )
        .groupBy("first", "second", "first_count")
        .agg(*named_columns(count="sum(count)"))
        .filter(f"count > {count_threshold}")
        .toArrow()
    )
    return table.append_column(
        "key", pa.array(_keys(*numbers(table, "first", "second")))
    ).sort_by("key")


def find_contexts(
    common_contexts: pa.Table, first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the word id pairs found in ``common_contexts`` and their row indices in that table."""
    keys, first_ids, second_ids = numbers(common_contexts, "key", "first", "second")
    rows = np.searchsorted(keys, _keys(first, second))
    matches = np.flatnonzero(rows < len(keys))
    matches = matches[
        (first_ids[rows[matches]] == first[matches])
        & (second_ids[rows[matches]] == second[matches])
    ]
    return matches, rows[matches]


def _keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first << 32 ^ second
