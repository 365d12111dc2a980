"""Exact substring deduplication: remove long byte strings seen earlier in the corpus (Lee et al., ACL 2022).

A window whose minimizer occurs only once is unique, which filters out most suffixes before ranking.
Prefix doubling then determines whether each remaining suffix matches an earlier one up to the length threshold.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillmark.llm.arrays import (
    binary_to_numpy,
    numpy_to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    list_array_to_numpy,
)
from tillmark.llm.documents import deduplicate_by_id
from tillmark.llm.minimizers import find_window_runs
from tillmark.llm.prefix_doubling import find_repeated_prefixes
from tillmark.llm.sql_text import let
from tillmark.llm.tasks import (
    MEGABYTE,
    Columns,
    map_blocks,
    map_partitions,
    map_sorted_groups,
    numbers,
)
from tillmark.operators.joins import lookup_join
from tillmark.sources.scratch import materialize, materialize_step

_SPAN_SCHEMA = "doc_id long, starts array<int>, ends array<int>"
# Each partition gets its own 4 TB range of global byte offsets.
_PARTITION_BITS = 42


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 100, seed_bytes: int = 32
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, ``removed`` byte spans and remaining bytes (``kept``).

    A byte is removed if it is part of a ``min_bytes``-long substring that also starts earlier, either in a document
    with a smaller id or in the same document. Matches may overlap, never span documents, and are computed on the
    original input. ``kept`` is binary because a span boundary can split a multi-byte character. Null texts are
    treated as empty. Null and duplicate ids are handled as in :func:`deduplicate_by_id`, and other columns are
    ignored. ``seed_bytes`` only affects performance.
    """
    if min(min_bytes, seed_bytes) < 1:
        raise ValueError("min_bytes and seed_bytes must be positive")
    texts = deduplicate_by_id(docs.select("doc_id", "text")).selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS text"
    )
    spans = materialize_step(
        "spans", _find_repeated_spans, texts, min_bytes, min(seed_bytes, min_bytes)
    )
    gap_sql = let(
        "string(substring(text, after + 1, coalesce(get(starts, k), length(text)) - after))",
        after="coalesce(get(ends, k - 1), 0)",
    )
    return texts.join(spans, "doc_id", "left").selectExpr(
        "doc_id",
        "bigint(length(text)) AS n_bytes",
        "coalesce(zip_with(starts, ends, (s, e) -> named_struct('start', s, 'end', e)), array()) AS removed",
        f"IF(starts IS NULL, text, binary(array_join(transform(sequence(0, size(starts)), k -> {gap_sql}), ''))) AS kept",
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, seed_bytes: int
) -> DataFrame:
    candidates = materialize_step(
        "stretches", _find_candidate_spans, texts, min_bytes, seed_bytes
    )
    sorted_candidates = candidates.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id"
    )
    with_offsets = map_partitions(
        sorted_candidates,
        lambda batches: _assign_base_offsets(batches, min_bytes),
        f"{_SPAN_SCHEMA}, base long",
    )
    indexed_spans = materialize(with_offsets, "placed")
    runs = find_repeated_prefixes(
        texts.join(indexed_spans, "doc_id"), seed_bytes, min_bytes
    )
    return _merge_spans(
        runs.join(indexed_spans.select("doc_id", "base"), "doc_id").selectExpr(
            "doc_id", "start - base AS start", f"length + {min_bytes - 1} AS length"
        )
    )


def _find_candidate_spans(texts: DataFrame, window: int, core: int) -> DataFrame:
    """Return the spans of each text covered by windows whose minimizer occurs more than once."""

    def extract_minimizers(block: pa.RecordBatch) -> Columns:
        data, offsets = binary_to_numpy(block["text"])
        doc_indices, starts, ends, minimizers = find_window_runs(
            data, offsets, window, core
        )
        doc_ids = block["doc_id"].take(doc_indices)
        return {
            "doc_id": doc_ids,
            "start": starts - offsets[doc_indices],
            "length": ends - starts,
            "core": minimizers,
        }

    schema = "doc_id long, start int, length int, core long"
    minimizer_spans = materialize(
        map_blocks(texts, extract_minimizers, schema, MEGABYTE // 4), "anchors"
    )
    repeated_minimizers = (
        minimizer_spans.groupBy("core").count().filter("count > 1").select("core")
    )
    return _merge_spans(
        lookup_join(minimizer_spans, repeated_minimizers, "core").drop("core")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent (``start``, ``length``) spans into ``starts`` and ``ends``."""

    def merge_batch(batch: pa.RecordBatch) -> Columns:
        doc_ids, starts, lengths = numbers(batch, "doc_id", "start", "length")
        # Shift documents into disjoint ranges so that a single running maximum works for the whole batch.
        doc_shifts = offsets_to_segment_ids(run_offsets(doc_ids)) << 32
        max_ends = np.maximum.accumulate(doc_shifts + starts + lengths)
        first_indices = np.flatnonzero(
            doc_shifts + starts > np.append(-1, max_ends[:-1])
        )
        doc_offsets = run_offsets(doc_ids[first_indices])
        return {
            "doc_id": doc_ids[first_indices[doc_offsets[:-1]]],
            "starts": numpy_to_list_array(starts[first_indices], doc_offsets),
            "ends": numpy_to_list_array(
                (max_ends - doc_shifts)[np.roll(first_indices, -1) - 1], doc_offsets
            ),
        }

    return map_sorted_groups(spans, ["doc_id"], merge_batch, _SPAN_SCHEMA, "start")


def _assign_base_offsets(
    batches: Iterator[pa.RecordBatch], gap: int
) -> Iterator[Columns]:
    """Assign increasing ``base`` offsets to documents sorted by id, leaving ``gap`` bytes between documents."""
    base = (TaskContext.get().partitionId() << _PARTITION_BITS) + gap
    for batch in batches:
        ends, doc_offsets = list_array_to_numpy(batch["ends"])
        bases = base + lengths_to_offsets(
            ends[doc_offsets[1:] - 1].astype(np.int64) + gap
        )
        base = bases[-1]
        yield {**dict(zip(batch.column_names, batch.columns)), "base": bases[:-1]}
