"""Build a sharded vocabulary with exact word counts, and encode blocks of documents as word ids.

A document's tokens are its ASCII-lowercased words followed by one EOS token, represented by the empty string.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm.arrays import (
    factorize,
    numpy_to_list_array,
    lengths_to_offsets,
    run_offsets,
    list_array_to_numpy,
)
from tillmark.llm.shards import map_shards, ensure_all_shards, join_shard_responses
from tillmark.llm.stores import read_arrow, write_arrow
from tillmark.llm.tasks import Columns, map_blocks, map_rows
from tillmark.llm.varints import pack, decode_varints
from tillmark.llm.words import hash_strings, split_words
from tillmark.sources.scratch import materialize

_DOCUMENTS_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, is_training array<boolean>"
)


class Vocabulary(NamedTuple):
    """Vocabulary metadata: shard location, shard count, and the total and distinct training token counts."""

    folder: str
    n_shards: int
    n_tokens: int = 0
    n_words: int = 0

    def path(self, shard: int) -> str:
        return f"{self.folder}/words-{shard:07d}.arrow"


def build_word_blocks(
    docs: DataFrame, is_training: Column, block_bytes: int
) -> DataFrame:
    """Materialize one row per ``block`` of documents, with its distinct ``words`` and ``tokens`` indexing into them."""
    texts = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        is_training.eqNullSafe(True).alias("is_training"),
    )
    tokenized = map_blocks(
        texts,
        _tokenize_block,
        f"{_DOCUMENTS_SCHEMA}, n_words long, words string, tokens binary",
        block_bytes,
    )
    return materialize(
        tokenized.withColumn("block", F.monotonically_increasing_id()), "words"
    )


def build_vocabulary(blocks: DataFrame, folder: str, rows_per_shard: int) -> Vocabulary:
    """Count the training tokens from :func:`build_word_blocks` and write the vocabulary shards.

    Each shard receives about ``rows_per_shard`` partial counts.
    """
    vocabulary = Vocabulary(
        folder, 1 + (blocks.agg(F.sum("n_words")).first()[0] or 0) // rows_per_shard
    )

    def count_block_words(block: pa.RecordBatch) -> Columns:
        words = _flatten_words(block)[0]
        counts = np.bincount(
            decode_varints(block["tokens"])[0][get_training_mask(block)],
            minlength=len(words),
        )
        seen = np.flatnonzero(counts)
        order, offsets, shard_columns = _partition_words(
            words.take(seen), vocabulary.n_shards
        )
        return {**shard_columns, "counts": pack(counts[seen[order]], offsets)}

    def merge_counts(
        shard: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        words = pa.array([], pa.string())
        counts = np.empty(0, np.int64)
        for batch in batches:
            codes, words = factorize(
                pa.concat_arrays([words, _flatten_words(batch)[0]])
            )
            counts = np.bincount(
                codes, np.append(counts, decode_varints(batch["counts"])[0])
            ).astype(np.int64)
        table = pa.table({"word": words, "count": counts}).sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        write_arrow(vocabulary.path(shard), table, "zstd")
        yield {"n_tokens": [counts.sum()], "n_words": [len(words)]}

    partial_counts = ensure_all_shards(
        map_rows(blocks, count_block_words, "shard int, words string, counts binary"),
        vocabulary.n_shards,
    )
    totals = map_shards(
        partial_counts, vocabulary.n_shards, merge_counts, "n_tokens long, n_words long"
    )
    n_tokens, n_words = totals.groupBy().sum().first()
    return vocabulary._replace(n_tokens=n_tokens, n_words=n_words)


def assign_word_ids(blocks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each block's ``words`` with their vocabulary ``ids``, in ascending order, and their ``counts``.

    Frequent words have small ids. Out-of-vocabulary words all map to id 0, with a count of 0.
    """

    def build_requests(block: pa.RecordBatch) -> Columns:
        *_, shard_columns = _partition_words(
            _flatten_words(block)[0], vocabulary.n_shards
        )
        return {
            **shard_columns,
            "block": pa.repeat(block["block"][0], len(shard_columns["shard"])),
        }

    def lookup_words(
        shard: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        table = read_arrow(vocabulary.path(shard))
        ids = np.append(1 + shard + vocabulary.n_shards * np.arange(len(table)), 0)
        counts = np.append(table["count"].to_numpy(), 0)
        for batch in batches:
            words, offsets = _flatten_words(batch)
            rows = pc.index_in(words, table["word"]).fill_null(-1).to_numpy()
            response = {
                "ids": pack(ids[rows], offsets),
                "counts": pack(counts[rows], offsets),
            }
            yield {"block": batch["block"], "shard": batch["shard"], **response}

    def remap_tokens(block: pa.RecordBatch) -> Columns:
        order, *_ = _partition_words(_flatten_words(block)[0], vocabulary.n_shards)
        ids, counts = (
            decode_varints(block["answers"].flatten().field(name))[0]
            for name in ("ids", "counts")
        )
        ids, first_indices, inverse = np.unique(
            ids, return_index=True, return_inverse=True
        )
        word_to_index = np.empty(len(order), np.int64)
        word_to_index[order] = inverse
        tokens = word_to_index[decode_varints(block["tokens"])[0]]
        encoded = {
            "ids": pack(ids, rising=True),
            "counts": pack(counts[first_indices]),
            "tokens": pack(tokens),
        }
        return {**dict(zip(block.column_names, block.columns)), **encoded}

    requests = map_rows(
        blocks.select("block", "words"),
        build_requests,
        "block long, shard int, words string",
    )
    responses = map_shards(
        requests,
        vocabulary.n_shards,
        lookup_words,
        "block long, shard int, ids binary, counts binary",
    )
    schema = (
        f"block long, {_DOCUMENTS_SCHEMA}, ids binary, counts binary, tokens binary"
    )
    return map_rows(join_shard_responses(blocks, responses), remap_tokens, schema)


def get_training_mask(block: pa.RecordBatch) -> np.ndarray:
    """Return a boolean mask of the block's tokens that belong to training documents."""
    return np.repeat(
        list_array_to_numpy(block["is_training"])[0],
        list_array_to_numpy(block["lengths"])[0],
    )


def _tokenize_block(block: pa.RecordBatch) -> Columns:
    ids, offsets, words = split_words(pc.ascii_lower(block["text"].cast(pa.string())))
    tokens = np.insert(ids, offsets[1:], len(words))
    words = pa.concat_arrays([words, pa.array([""])])
    frequency_order = np.argsort(-np.bincount(tokens), kind="stable")
    doc_columns = {
        "doc_ids": block["doc_id"],
        "lengths": np.diff(offsets) + 1,
        "is_training": block["is_training"],
    }
    return {
        **{
            name: numpy_to_list_array(column, [0, len(block)])
            for name, column in doc_columns.items()
        },
        "n_words": [len(words)],
        "words": pc.binary_join(
            numpy_to_list_array(words.take(frequency_order), [0, len(words)]), " "
        ),
        "tokens": pack(np.argsort(frequency_order)[tokens]),
    }


def _flatten_words(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all rows as a flat array, with per-row offsets."""
    word_lists = pc.split_pattern(batch["words"].cast(pa.string()), " ")
    return word_lists.flatten(), lengths_to_offsets(
        pc.list_value_length(word_lists).fill_null(0).to_numpy()
    )


def _partition_words(
    words: pa.Array, n_shards: int
) -> tuple[np.ndarray, np.ndarray, Columns]:
    """Hash-partition words into shards. Return the sort order, shard offsets and one row per non-empty shard."""
    shards = (hash_strings(words) % n_shards).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shards, kind="stable")
    offsets = run_offsets(shards[order])
    joined = pc.binary_join(numpy_to_list_array(words.take(order), offsets), " ")
    return order, offsets, {"shard": shards[order[offsets[:-1]]], "words": joined}
