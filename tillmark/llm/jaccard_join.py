"""Near-duplicate detection using the chosen-path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

1. Documents with identical shingle sets are deduplicated to one representative with a sketch of MinHash tokens.
2. Each bucket samples a few token positions and is split by the tokens at those positions. Small buckets are
   compared by brute force and large ones are split again, with enough independent runs to reach the target recall.
3. Each bucket emits only enough edges to connect its similar members. Links within each connected component
   are then verified exactly and counted without materializing every pair.
"""

import math
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmark.functions.expressions import literal, named_columns
from tillmark.llm.arrays import numpy_to_binary, binary_to_numpy
from tillmark.llm.components import EDGE_SCHEMA, connected_components, spanning_edges
from tillmark.llm.documents import deduplicate_by_id
from tillmark.llm.group_links import ComparisonConfig, links_within_groups
from tillmark.llm.shingles import SKETCH_SIZE, compute_digests, shingle_sets, sketches
from tillmark.llm.tasks import Columns, map_blocks, map_sorted_groups, numbers
from tillmark.operators.joins import lookup_join
from tillmark.sources.scratch import materialize, materialize_step, release

# Number of times buckets are split between the shuffles that count their members.
_SPLITS_PER_SHUFFLE = 3


class ChosenPathConfig(NamedTuple):
    """Settings for the chosen-path similarity join.

    Texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. A pair exactly at the threshold becomes a candidate with probability ``recall``, even if its
    buckets exceed ``bucket_limit`` through all ``n_shuffles``; buckets still oversized then are compared in full.
    Each side of a tile holds about ``tile_docs`` documents or ``tile_shingles`` shingles. No setting truncates
    the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99
    bucket_limit: int = 128
    n_shuffles: int = 3
    tile_docs: int = 1024
    tile_shingles: int = 400_000

    def min_shared_tokens(self) -> int:
        """Return how many tokens two sketches must share. This filter uses 0.1% of the false-negative budget."""
        return int(
            np.searchsorted(
                self._shared_token_odds().cumsum(), (1 - self.recall) / 1000
            )
        )

    def n_runs(self) -> int:
        """Return the minimum runs needed for ``recall``, given the probability that a pair survives every split."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        min_shared = self.min_shared_tokens()
        probabilities = self._shared_token_odds()[min_shared:]
        match_rate = np.arange(min_shared, SKETCH_SIZE + 1) / SKETCH_SIZE
        n_sampled, extra_sample_prob = divmod(1 / self.threshold, 1)
        survival_prob = np.ones(len(probabilities))
        for _ in range(self.n_shuffles * _SPLITS_PER_SHUFFLE):
            survival_prob = 1 - (1 - match_rate * survival_prob) ** n_sampled * (
                1 - extra_sample_prob * match_rate * survival_prob
            )
        return next(
            runs
            for runs in count(1)
            if probabilities @ (1 - (1 - survival_prob) ** runs) >= self.recall
        )

    def _shared_token_odds(self) -> np.ndarray:
        n, p = SKETCH_SIZE, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
        )


def near_duplicate_classes(
    docs: DataFrame, settings: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return each document's ``class_id`` (its component's minimum ``doc_id``) and ``n_links`` to other documents.

    Every link is exact. Texts are split on whitespace without normalisation. A text shorter than one shingle
    links only to texts with the same words; null or blank texts have no links. Null and duplicate ids are
    handled by :func:`deduplicate_by_id`, and other columns are ignored.
    """
    return _assign_classes(
        deduplicate_by_id(docs.select("doc_id", "text")), settings, count_links=True
    )


def drop_near_duplicates(
    docs: DataFrame, settings: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each of the :func:`near_duplicate_classes`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicates = _assign_classes(docs, settings, count_links=False).filter(
        "doc_id <> class_id"
    )
    return docs.join(
        materialize(duplicates.select("doc_id"), "copies"), "doc_id", "left_anti"
    )


def _assign_classes(
    docs: DataFrame, settings: ChosenPathConfig, count_links: bool
) -> DataFrame:
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    doc_sketches = materialize(
        map_blocks(
            texts,
            lambda block: _sketch_block(block, settings.shingle_words),
            "doc_id long, n_shingles long, digest binary, sketch binary",
        ).selectExpr("doc_id", "n_shingles", "base64(digest) AS digest", "sketch"),
        "sketches",
    )
    distinct_sets = materialize(
        doc_sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "sketch")
        .agg(*named_columns(doc_id="min(doc_id)", n_copies="count(*)")),
        "sets",
    )
    groups = _find_candidate_groups(distinct_sets.select("doc_id", "sketch"), settings)
    parents = groups.selectExpr("parent AS doc_id", "parent").distinct()
    members = materialize(
        groups.unionByName(parents).join(
            distinct_sets.drop("digest", "sketch"), "doc_id"
        ),
        "members",
    )
    comparison = ComparisonConfig(
        settings.threshold,
        settings.shingle_words,
        settings.tile_docs,
        settings.tile_shingles,
    )
    links = materialize_step(
        "links", links_within_groups, members, texts, comparison, count_links
    )
    release(groups, members)
    linked_sets = (
        distinct_sets.join(
            links.groupBy("doc_id").agg(*named_columns(n_near="sum(n_near)")),
            "doc_id",
            "left",
        )
        .filter("n_near > 0 OR n_copies > 1")
        .join(connected_components(links), "doc_id", "left")
        .selectExpr(
            "digest",
            "coalesce(parent, doc_id) AS class_id",
            "coalesce(n_near, 0) + n_copies - 1 AS n_links",
        )
    )
    return lookup_join(
        doc_sketches.select("doc_id", "digest"), linked_sets, "digest", "left"
    ).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def _sketch_block(block: pa.RecordBatch, shingle_words: int) -> Columns:
    def as_binary(rows: np.ndarray) -> pa.Array:
        return numpy_to_binary(
            rows.view(np.uint8).ravel(), np.arange(len(rows) + 1) * rows[0].nbytes
        )

    sets = shingle_sets(block["text"], shingle_words)
    return {
        "n_shingles": sets.sizes,
        "digest": as_binary(compute_digests(sets)),
        "sketch": as_binary(sketches(sets)),
    }


def _find_candidate_groups(
    distinct_sets: DataFrame, settings: ChosenPathConfig
) -> DataFrame:
    """Group potentially linked sets, returning an edge from each ``doc_id`` to its group's ``parent``."""
    paths = distinct_sets.selectExpr(
        "*", f"sequence(1L, {settings.n_runs()}L) AS paths"
    )
    levels = []
    for _ in range(settings.n_shuffles):
        doc_paths = _extend_paths(paths, settings.threshold)
        buckets = doc_paths.groupBy("path").agg(
            *named_columns(n_members="count(*)", parent="min(doc_id)")
        )
        levels.append(
            materialize(
                lookup_join(doc_paths, buckets.filter("n_members > 1"), "path"),
                "buckets",
            )
        )
        oversized_buckets = levels[-1].filter(f"n_members > {settings.bucket_limit}")
        if oversized_buckets.isEmpty():
            break
        paths = distinct_sets.join(
            oversized_buckets.groupBy("doc_id").agg(
                *named_columns(paths="collect_list(path)")
            ),
            "doc_id",
        )

    # Many paths produce buckets with identical members; deduplicate them so each is compared only once.
    small_buckets = (
        reduce(DataFrame.unionByName, levels)
        .filter(f"n_members <= {settings.bucket_limit}")
        .groupBy("path")
        .agg(*named_columns(members="sort_array(collect_list(doc_id))"))
        .select("members")
        .distinct()
        .selectExpr("xxhash64(members) AS bucket", "explode(members) AS doc_id")
    )
    min_shared = settings.min_shared_tokens()
    candidate_edges = map_sorted_groups(
        small_buckets.join(distinct_sets, "doc_id"),
        ["bucket"],
        lambda batch: _compare_bucket_pairs(batch, min_shared),
        EDGE_SCHEMA,
    )
    groups = connected_components(
        candidate_edges.unionByName(oversized_buckets.select("doc_id", "parent"))
    )
    release(*levels)
    return groups


def _extend_paths(paths: DataFrame, threshold: float) -> DataFrame:
    """Extend each set's ``paths`` with its tokens at sampled positions, ``1 / threshold`` per split on average."""
    n_sampled = f"int({literal(1 / threshold)} + pmod(xxhash64(path), 65536) / 65536)"
    token_expr = f"substring(sketch, 1 + 2 * int(pmod(xxhash64(path, branch), {SKETCH_SIZE})), 2)"
    doc_paths = paths.selectExpr("doc_id", "sketch", "explode(paths) AS path")
    for _ in range(_SPLITS_PER_SHUFFLE):
        branches = doc_paths.selectExpr(
            "*", f"explode(sequence(1, {n_sampled})) AS branch"
        )
        doc_paths = branches.selectExpr(
            "doc_id", "sketch", f"xxhash64(path, branch, {token_expr}) AS path"
        )
    return doc_paths.drop("sketch")


def _compare_bucket_pairs(batch: pa.RecordBatch, min_shared_tokens: int) -> Columns:
    """Compare all pairs of sketches in each ``bucket`` by increasing row offset, and return spanning edges."""
    buckets, doc_ids = numbers(batch, "bucket", "doc_id")
    tokens = (
        binary_to_numpy(batch["sketch"])[0]
        .view(np.uint16)
        .reshape(len(batch), SKETCH_SIZE)
    )
    pairs = [np.empty((2, 0), np.int64)]
    for offset in range(1, len(batch)):
        left_rows = np.flatnonzero(buckets[offset:] == buckets[:-offset])
        if not len(left_rows):
            break
        left_rows = left_rows[
            (tokens[left_rows] == tokens[left_rows + offset]).sum(axis=1)
            >= min_shared_tokens
        ]
        pairs.append(np.stack([left_rows, left_rows + offset]))
    return spanning_edges(*doc_ids[np.concatenate(pairs, axis=1)])
