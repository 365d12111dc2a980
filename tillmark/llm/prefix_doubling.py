"""Rank the suffixes of a corpus by prefix doubling (Manber and Myers), using Spark for the sorting.

At depth ``h``, a position's rank is the earliest position whose suffix starts with the same ``h`` bytes. Sorting
the pairs of ranks at ``i`` and ``i + offset`` gives the ranks at depth ``h + offset``.

Within a repeated substring, ranks increase with position, so they are run-length encoded: a row ``(doc_id, start,
length, rank)`` assigns rank ``rank + k`` to position ``start + k``. A position outside any run is its own rank: it
is unique at this depth, or a first occurrence. This stores a few rows per repeat instead of one row per byte.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tillmark.functions.expressions import is_in, named_columns
from tillmark.llm.arrays import (
    numpy_to_binary,
    binary_to_numpy,
    factorize,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    is_run_start,
    list_array_to_numpy,
)
from tillmark.llm.minimizers import find_window_runs
from tillmark.llm.tasks import MEGABYTE, Columns, map_blocks, map_sorted_groups, numbers
from tillmark.operators.joins import find_hot_keys, lookup_join
from tillmark.sources.scratch import materialize, materialize_step, release

_RUN_SCHEMA = "doc_id long, start long, length int, rank long"
# Pairs are bucketed into cells of this many consecutive ranks, which bounds the distinct runs per cell.
_CELL_SIZE = 64


def find_repeated_prefixes(
    stretches: DataFrame, seed_bytes: int, depth: int
) -> DataFrame:
    """Return the runs of positions whose first ``depth`` bytes also occur at an earlier position.

    ``stretches`` has one row per document: ``doc_id``, the binary ``text``, the position ``base`` of its first
    byte, and the ``starts`` and ``ends`` of the spans to rank. Documents must be separated by ``depth`` positions.
    Doubling starts from the ranks of the first ``seed_bytes`` bytes and stops early once every suffix is unique.
    """
    runs = materialize_step("ranks", _compute_seed_ranks, stretches, seed_bytes)
    current_depth = seed_bytes
    while current_depth < depth and not runs.isEmpty():
        offset = min(current_depth, depth - current_depth)
        prev_runs = runs
        runs = materialize_step("ranks", _doubling_step, runs, offset)
        current_depth = current_depth + offset
        release(prev_runs)
    return runs


def _doubling_step(runs: DataFrame, offset: int) -> DataFrame:
    """Pair each rank with the rank ``offset`` positions ahead, sort the pairs and assign new ranks."""
    paired = map_sorted_groups(
        runs,
        ["doc_id"],
        lambda rows: _pair_runs(rows, offset),
        f"{_RUN_SCHEMA}, gap long",
        "start",
    )
    pairs = materialize(paired, "pairs")
    # If the gap equals the offset, the pair first occurs at position `rank`, so the rank does not change.
    unchanged = pairs.filter(f"gap = {offset}").drop("gap")
    # If either position is its own rank, this is the pair's first occurrence: it supplies a rank but needs no lookup.
    unresolved_pairs = pairs.filter(f"gap <> {offset}").selectExpr(
        "*",
        "xxhash64(rank, gap, length) AS pair",
        f"rank < start AND rank + gap < start + {offset} AS asks",
    )
    cells = (
        unresolved_pairs.groupBy("pair", "rank", "gap", "length")
        .agg(*named_columns(start="min(start)", asks="any(asks)"))
        .selectExpr(
            "*",
            f"explode(sequence(rank div {_CELL_SIZE}, (rank + length - 1) div {_CELL_SIZE})) AS cell",
        )
    )
    schema = "pair long, old_rank long, old_gap long, old_length int, skip int, new_length int, new_rank long"
    rank_lookup = materialize(
        map_sorted_groups(cells, ["gap", "cell"], _rank_pairs, schema), "reranked"
    )
    reranked = (
        lookup_join(unresolved_pairs.filter("asks"), rank_lookup, "pair")
        .filter("rank = old_rank AND gap = old_gap AND length = old_length")
        .selectExpr(
            "doc_id",
            "start + skip AS start",
            "new_length AS length",
            "new_rank AS rank",
        )
        .filter("rank < start")
    )
    return unchanged.unionByName(reranked)


def _pair_runs(rows: pa.RecordBatch, offset: int) -> Columns:
    """Split the runs of complete documents so that the ranks ``offset`` ahead (``rank + gap``) are also consecutive."""
    doc_ids, starts, lengths, ranks = numbers(rows, "doc_id", "start", "length", "rank")
    ends, distances = starts + lengths, starts - ranks
    first_rows = np.flatnonzero(is_run_start(distances) | (starts != np.roll(ends, 1)))
    doc_ids = doc_ids[first_rows]
    starts = starts[first_rows]
    distances = distances[first_rows]
    ends = ends[np.roll(first_rows, -1) - 1]

    boundaries = np.sort(np.concatenate([starts, ends, starts - offset, ends - offset]))
    positions = boundaries[:-1] + np.array([[0], [offset]])
    run_idx = np.searchsorted(starts, positions, side="right") - 1
    in_run = (run_idx >= 0) & (positions < ends[run_idx])
    left_ranks, right_ranks = positions - distances[run_idx] * in_run
    pairs = {
        "doc_id": doc_ids[run_idx[1]],
        "start": boundaries[:-1],
        "length": np.diff(boundaries),
        "rank": left_ranks,
        "gap": right_ranks - left_ranks,
    }
    valid_idx = np.flatnonzero(in_run.any(axis=0) & (pairs["length"] > 0))
    return {name: column[valid_idx] for name, column in pairs.items()}


def _rank_pairs(rows: pa.RecordBatch) -> Columns:
    """Rank equal pairs by their earliest position. ``rows`` must hold complete cells, already sorted by Spark."""
    pairs, ranks, gaps, lengths = numbers(rows, "pair", "rank", "gap", "length")
    starts, needs_lookup, cells = numbers(rows, "start", "asks", "cell")
    skips = np.maximum(cells * _CELL_SIZE - ranks, 0)
    counts = np.minimum(lengths, (cells + 1) * _CELL_SIZE - ranks) - skips
    group_ids = concat_ranges(
        offsets_to_segment_ids(run_offsets(gaps, cells)) * _CELL_SIZE
        + (ranks + skips) % _CELL_SIZE,
        counts,
    )
    row, skip, length, rank = _rank_by_first_occurrence(
        group_ids, starts + skips, counts
    )
    join_keys = {
        "pair": pairs[row],
        "old_rank": ranks[row],
        "old_gap": gaps[row],
        "old_length": lengths[row],
    }
    rank_lookup = {
        **join_keys,
        "skip": skips[row] + skip,
        "new_length": length,
        "new_rank": rank,
    }
    return {name: column[needs_lookup[row]] for name, column in rank_lookup.items()}


def _rank_by_first_occurrence(
    group_ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Rank each row's ``counts`` positions by their group's first position. Return (row, skip, length, rank) runs."""
    rows = offsets_to_segment_ids(lengths_to_offsets(counts))
    skips = concat_ranges(0, counts)
    min_positions = np.full(group_ids.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_positions, group_ids, starts[rows] + skips)
    ranks = min_positions[group_ids]
    boundaries = run_offsets(rows, ranks - skips)
    return (
        rows[boundaries[:-1]],
        skips[boundaries[:-1]],
        np.diff(boundaries),
        ranks[boundaries[:-1]],
    )


def _compute_seed_ranks(stretches: DataFrame, seed_bytes: int) -> DataFrame:
    """Compute the ranks at depth ``seed_bytes`` by direct byte comparison.

    Adjacent seeds are shuffled as one piece of text, partitioned by their minimizer. Pieces are deduplicated within
    each block: only the first occurrence (the origin) is shuffled, and its ranks are then joined to the duplicates.
    """
    schema = "doc_id long, start long, origin long, has_copies boolean, core long, piece binary"
    raw_pieces = map_blocks(
        stretches,
        lambda block: _split_into_pieces(block, seed_bytes),
        schema,
        MEGABYTE // 2,
    )
    # This is the largest table and adjacent rows overlap, so it benefits from a stronger codec than the default.
    pieces = materialize(raw_pieces, "pieces", compression="zstd")
    origins = _split_skewed_minimizers(
        pieces.filter("origin IS NULL").drop("origin"), seed_bytes
    )
    schema = (
        "doc_id long, origin long, has_copies boolean, skip int, length int, rank long"
    )
    ranked = materialize(
        map_sorted_groups(
            origins, ["core"], lambda rows: _rank_seeds(rows, seed_bytes), schema
        ),
        "seeds",
    )
    duplicates = pieces.filter("origin IS NOT NULL").select("doc_id", "start", "origin")
    ranked_duplicates = lookup_join(
        duplicates, ranked.filter("has_copies").drop("doc_id"), "origin"
    )
    return (
        ranked_duplicates.unionByName(ranked.selectExpr("*", "origin AS start"))
        .selectExpr("doc_id", "start + skip AS start", "length", "rank")
        .filter("rank < start")
    )


def _split_into_pieces(block: pa.RecordBatch, seed_bytes: int) -> Columns:
    data, offsets = binary_to_numpy(block["text"])
    (starts, doc_offsets), (ends, _) = list_array_to_numpy(
        block["starts"]
    ), list_array_to_numpy(block["ends"])
    rows = offsets_to_segment_ids(doc_offsets)
    doc_ids, bases = (column[rows] for column in numbers(block, "doc_id", "base"))
    data = data[concat_ranges(offsets[rows] + starts, ends - starts)]
    offsets = lengths_to_offsets(ends - starts)

    runs = find_window_runs(data, offsets, seed_bytes, max(3 * seed_bytes // 8, 1))
    positions = (bases + starts - offsets[:-1])[runs.owners] + runs.starts
    sizes = runs.ends - runs.starts
    group_ids, unique_pieces = factorize(
        numpy_to_binary(
            data[concat_ranges(runs.starts, sizes)], lengths_to_offsets(sizes)
        )
    )
    *_, origins = _rank_by_first_occurrence(
        group_ids, positions, np.ones(len(positions), np.int64)
    )
    is_origin = origins == positions
    return {
        "doc_id": doc_ids[runs.owners],
        "start": positions,
        "origin": pa.array(origins, mask=is_origin),
        "has_copies": np.bincount(group_ids)[group_ids] > 1,
        "core": pa.array(runs.cores >> 32, mask=~is_origin),
        "piece": unique_pieces.take(pa.array(group_ids, mask=~is_origin)),
    }


def _split_skewed_minimizers(pieces: DataFrame, seed_bytes: int) -> DataFrame:
    """Reduce skew by splitting pieces with hot minimizers into individual seeds, each keyed by its own hash."""
    is_hot = is_in("core", find_hot_keys(pieces, "core"))
    seed_expr = f"substring(piece, skip + 1, {seed_bytes})"
    skip_expr = (
        f"explode(sequence(0, IF({is_hot}, length(piece) - {seed_bytes}, 0))) AS skip"
    )
    return pieces.selectExpr("*", skip_expr).selectExpr(
        "doc_id",
        "start",
        "has_copies",
        "skip",
        f"IF({is_hot}, xxhash64({seed_expr}), core) AS core",
        f"IF({is_hot}, {seed_expr}, piece) AS piece",
    )


def _rank_seeds(rows: pa.RecordBatch, seed_bytes: int) -> Columns:
    doc_ids, origins, has_copies, skips = numbers(
        rows, "doc_id", "start", "has_copies", "skip"
    )
    data, offsets = binary_to_numpy(rows["piece"])
    counts = np.diff(offsets) - seed_bytes + 1
    seeds = sliding_window_view(data, seed_bytes)[concat_ranges(offsets[:-1], counts)]
    group_ids, _ = factorize(
        pa.Array.from_buffers(
            pa.binary(seed_bytes), len(seeds), [None, pa.py_buffer(seeds)]
        )
    )
    row, skip, length, rank = _rank_by_first_occurrence(
        group_ids, origins + skips, counts
    )
    runs = {
        "doc_id": doc_ids[row],
        "origin": origins[row],
        "has_copies": has_copies[row],
    }
    runs |= {"skip": skips[row] + skip, "length": length, "rank": rank}
    is_needed = runs["has_copies"] | (rank < runs["origin"] + runs["skip"])
    return {name: column[is_needed] for name, column in runs.items()}
