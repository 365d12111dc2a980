"""Compute exact similarity links within groups of similar texts, using tasks of bounded size.

A group too large for one task is split into partitions, and each pair of partitions is compared as a tile. First,
each member is compared with the consensus of a few pivots, which approximates the group's original text. Jaccard
distance is a metric, so members close to the consensus are all linked to each other. They form a core that needs
no internal comparisons, so a tightly clustered group is processed in linear time.

Pages that share a long template and little else are the opposite case. Members with enough shingles unique to
them are outliers (``is_remote``). No two outliers can be linked, so they are not compared with each other either.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.expressions import literal, named_columns
from tillmark.llm.arrays import splitmix64, offsets_to_segment_ids
from tillmark.llm.components import EDGE_SCHEMA, spanning_edges
from tillmark.llm.shingles import (
    ShingleSets,
    majority_shingles,
    jaccard_matrix,
    shingle_sets,
)
from tillmark.llm.tasks import Columns, map_blocks, numbers
from tillmark.operators.joins import lookup_join
from tillmark.sources.scratch import materialize

_TILE_COLUMNS = ("part", "doc_id", "n_copies", "text")
_N_PIVOTS = 5
# Up to this many partitions, comparing all tiles is cheaper than computing shingle document frequencies.
_SMALL_GROUP_PARTS = 4


class ComparisonConfig(NamedTuple):
    """Similarity threshold, shingle size in words, and target document and shingle counts per partition."""

    threshold: float
    shingle_words: int
    part_docs: int
    part_shingles: int

    def n_parts(self, condition: str = "true") -> str:
        """Build a SQL aggregate for the number of partitions needed by the members matching ``condition``."""
        by_docs = f"count_if({condition}) / {self.part_docs}"
        by_size = f"sum(IF({condition}, n_shingles, 0)) / {self.part_shingles}"
        return f"int(ceil(greatest({by_docs}, {by_size})))"


def links_within_groups(
    members: DataFrame,
    texts: DataFrame,
    comparison: ComparisonConfig,
    count_links: bool,
) -> DataFrame:
    """Return ``doc_id``-``parent`` edges connecting all linked members. A member's ``n_near`` sums to its link count.

    ``members`` has ``doc_id``, ``n_shingles``, ``n_copies`` (the number of documents it represents) and ``parent``
    (its group's minimum id). If ``count_links`` is false, the core only has to be connected and counts are invalid.
    """
    pivots = ", ".join(
        f"min(IF(pmod(xxhash64(doc_id), {_N_PIVOTS}) = {k}, doc_id, NULL))"
        for k in range(_N_PIVOTS)
    )
    group_stats = members.groupBy("parent").agg(
        *named_columns(n_parts=comparison.n_parts(), pivots=f"array({pivots})")
    )
    with_stats = lookup_join(members, group_stats, "parent").selectExpr(
        "*", "array_contains(pivots, doc_id) IS TRUE AS is_pivot"
    )
    # Semi-join first: the ids are often small enough to broadcast, which avoids shuffling non-member texts.
    with_texts = with_stats.drop("pivots").join(
        texts.join(members, "doc_id", "left_semi"), "doc_id"
    )
    marked = _mark_outliers(
        _mark_cores(materialize(with_texts, "members"), comparison, count_links),
        comparison,
    )

    partition_aggs = named_columns(
        n_loose=comparison.n_parts("NOT (in_core OR is_remote)"),
        n_remote=comparison.n_parts("is_remote"),
        n_core=comparison.n_parts("in_core"),
    )
    core_aggs = named_columns(
        core_first="min(IF(in_core, doc_id, NULL))",
        core_copies="sum(IF(in_core, n_copies, 0))",
    )
    layouts = marked.groupBy("parent").agg(*partition_aggs, *core_aggs)
    with_layouts = lookup_join(marked, materialize(layouts, "layouts"), "parent")
    tiles = _deal_to_tiles(with_layouts).groupBy("parent", "low", "high")

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, comparison)

    core_edges = with_layouts.filter("in_core").selectExpr(
        "doc_id", "core_first AS parent", "core_copies - n_copies AS n_near"
    )
    return tiles.applyInArrow(compare, f"{EDGE_SCHEMA}, n_near long").unionByName(
        core_edges
    )


def in_core(
    members: ShingleSets, pivots: ShingleSets, threshold: float, require_clique: bool
) -> np.ndarray:
    """Return a mask of members guaranteed to be pairwise linked (``require_clique``) or otherwise just connected.

    A connected core contains the members linked to the highest-degree pivot or to one of its adjacent pivots.
    """
    if require_clique:
        return (
            jaccard_matrix(members, majority_shingles(pivots))[:, 0]
            >= (1 + threshold) / 2
        )
    is_link = jaccard_matrix(pivots, pivots) >= threshold
    is_central = is_link[is_link.sum(axis=1).argmax()]
    return (jaccard_matrix(members, pivots)[:, is_central] >= threshold).any(axis=1)


def _mark_cores(
    members: DataFrame, comparison: ComparisonConfig, require_clique: bool
) -> DataFrame:
    """Replace ``is_pivot`` with the :func:`in_core` flag.

    Pivots are replicated to every partition of their group. Single-partition groups have no core.
    """

    def mark_partition(partition: pa.Table) -> pa.Table:
        (is_pivot,) = numbers(partition, "is_pivot")
        member_rows = partition.filter(~is_pivot)
        pivots = partition.filter(is_pivot).sort_by("doc_id")
        sets = (
            shingle_sets(table["text"].combine_chunks(), comparison.shingle_words)
            for table in (member_rows, pivots)
        )
        core_mask = pa.array(in_core(*sets, comparison.threshold, require_clique))
        return member_rows.drop_columns(["part", "is_pivot"]).append_column(
            "in_core", core_mask
        )

    small_groups = (
        members.filter("n_parts = 1")
        .drop("is_pivot")
        .selectExpr("*", "false AS in_core")
    )
    large_groups = members.filter("n_parts > 1")
    if large_groups.isEmpty():
        return small_groups
    partitioned = large_groups.withColumn("is_pivot", F.lit(False)).selectExpr(
        "*", "pmod(hash(doc_id), n_parts) AS part"
    )
    replicated_pivots = large_groups.filter("is_pivot").selectExpr(
        "*", "explode(sequence(0, n_parts - 1)) AS part"
    )
    marked = (
        partitioned.unionByName(replicated_pivots)
        .groupBy("parent", "part")
        .applyInArrow(mark_partition, small_groups.schema.toNullable())
    )
    return small_groups.unionByName(materialize(marked, "cores"))


def _mark_outliers(members: DataFrame, comparison: ComparisonConfig) -> DataFrame:
    """Add the ``is_remote`` outlier flag and drop members that share too few shingles to have any link.

    If ``p`` of a member's ``n`` shingles are unique to it, its similarity to any other member is at most
    ``(n - p) / n``, and at most ``(n - p) / (n + p)`` to one with at least the same fraction of unique shingles.
    """
    group_sizes = members.groupBy("parent").agg(
        *named_columns(n_outside=comparison.n_parts("NOT in_core"))
    )
    large_groups = materialize(
        group_sizes.filter(f"n_outside > {_SMALL_GROUP_PARTS}").select("parent"),
        "crowded",
    )
    if large_groups.isEmpty():
        return members.selectExpr("*", "false AS is_remote")
    shingle_frequencies = map_blocks(
        lookup_join(members.select("parent", "doc_id", "text"), large_groups, "parent"),
        lambda block: _count_shingle_frequencies(block, comparison.shingle_words),
        "shingle long, doc_id long, n_holders long",
    )
    unique_shingle_counts = (
        shingle_frequencies.groupBy("shingle")
        .agg(*named_columns(doc_id="min(doc_id)", n_holders="sum(n_holders)"))
        .filter("n_holders = 1")
        .groupBy("doc_id")
        .agg(*named_columns(n_private="count(*)"))
    )
    n_shared = "(n_shingles - n_private)"
    threshold = literal(comparison.threshold)
    return (
        members.join(materialize(unique_shingle_counts, "private"), "doc_id", "left")
        .fillna(0, "n_private")
        .filter(f"in_core OR {n_shared} / n_shingles >= {threshold}")
        .selectExpr(
            "*",
            f"NOT in_core AND {n_shared} / (n_shingles + n_private) < {threshold} AS is_remote",
        )
    )


def _count_shingle_frequencies(block: pa.RecordBatch, shingle_words: int) -> Columns:
    """Return the document frequency and one containing ``doc_id`` for each distinct (group, shingle) in a block."""
    sets, (doc_ids, parents) = shingle_sets(block["text"], shingle_words), numbers(
        block, "doc_id", "parent"
    )
    rows = offsets_to_segment_ids(sets.offsets)
    shingles, first_indices, doc_frequencies = np.unique(
        sets.hashes ^ splitmix64(parents)[rows], return_index=True, return_counts=True
    )
    return {
        "shingle": shingles.view(np.int64),
        "doc_id": doc_ids[rows[first_indices]],
        "n_holders": doc_frequencies,
    }


def _deal_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile (partition pair ``low``, ``high``) in which it must be compared.

    A group's partitions are numbered by type: regular (``n_loose``), outlier (``n_remote``), then core. Regular
    partitions are paired with all partitions; outlier and core partitions skip those of the same type.
    """
    with_partition_ranges = members.select(
        "*",
        *named_columns(
            first_part="CASE WHEN in_core THEN n_loose + n_remote WHEN is_remote THEN n_loose ELSE 0 END",
            n_own="CASE WHEN in_core THEN n_core WHEN is_remote THEN n_remote ELSE n_loose END",
        ),
    )
    n_skipped = "IF(in_core OR is_remote, n_own, 0)"
    n_paired = f"n_loose + n_remote + n_core - {n_skipped}"
    paired_partitions = f"transform(sequence(0, {n_paired} - 1), k -> IF(k < first_part, k, k + {n_skipped}))"
    return (
        with_partition_ranges.filter(f"{n_paired} > 0")
        .selectExpr(
            "*",
            "first_part + pmod(hash(doc_id), n_own) AS part",
            f"explode({paired_partitions}) AS other",
        )
        .select(
            "parent",
            *named_columns(low="least(part, other)", high="greatest(part, other)"),
            *_TILE_COLUMNS,
        )
    )


def _compare_tile(tile: pa.Table, comparison: ComparisonConfig) -> pa.Table:
    """Return each linked member's near-duplicate count and the minimum id of its component within the tile."""
    doc_ids, n_copies, partition_ids, low, high = numbers(
        tile, "doc_id", "n_copies", "part", "low", "high"
    )
    left = np.flatnonzero(partition_ids == low)
    right = np.flatnonzero(partition_ids == high)
    texts = tile["text"].combine_chunks()
    left_sets = shingle_sets(texts.take(left), comparison.shingle_words)
    right_sets = (
        left_sets
        if low[0] == high[0]
        else shingle_sets(texts.take(right), comparison.shingle_words)
    )
    is_link = (jaccard_matrix(left_sets, right_sets) >= comparison.threshold) & (
        left[:, None] != right
    )

    n_near = np.zeros(len(tile), np.int64)
    parents = doc_ids.copy()
    n_near[left], n_near[right] = is_link @ n_copies[right], n_copies[left] @ is_link
    rows, columns = np.nonzero(is_link)
    edges = spanning_edges(doc_ids[left[rows]], doc_ids[right[columns]])
    id_order = np.argsort(doc_ids)
    parents[id_order[np.searchsorted(doc_ids, edges["doc_id"], sorter=id_order)]] = (
        edges["parent"]
    )
    return pa.table({"doc_id": doc_ids, "parent": parents, "n_near": n_near}).filter(
        n_near > 0
    )
