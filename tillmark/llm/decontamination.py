"""Detect documents that contain benchmark items, even with sentences reordered or a few words changed.

Documents and items are joined on seeds (hashed word n-grams). Pairs whose shared seeds could meet the coverage
threshold are then verified with greedy string tiling. Matching ignores case and punctuation.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.expressions import literal, named_columns
from tillmark.llm.arrays import (
    numpy_to_binary,
    binary_to_numpy,
    numpy_to_list_array,
    lengths_to_offsets,
    concat_ranges,
    window_hashes,
)
from tillmark.llm.documents import deduplicate_by_id
from tillmark.llm.tasks import Columns, map_blocks
from tillmark.llm.tiling import greedy_tiles
from tillmark.llm.words import hash_strings, split_words
from tillmark.operators.joins import lookup_join
from tillmark.sources.scratch import materialize, materialize_step, release

_VALID_TEXT = "make_valid_utf8(text) AS text"
_TILE_TYPE = "struct<item_start: int, doc_start: int, length: int>"
# Seeds that occur more often than this in the benchmark are boilerplate, such as "which of the following".
_COMMON_SEED_THRESHOLD = 16


class ContaminationConfig(NamedTuple):
    """Thresholds for contamination detection.

    A tile is a match of at least ``min_match`` consecutive words. Tiles must cover at least ``min_coverage`` of an
    item and at least ``min_words`` words, or the whole item if it is shorter.

    Benchmark seeds (28 bytes each) are broadcast if there are at most ``max_broadcast_seeds``. Otherwise a shuffle
    join is used.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    min_words: int = 8
    max_broadcast_seeds: int = 2_000_000

    def is_enough(self, n_covered: str) -> str:
        """Build a SQL predicate for whether ``n_covered`` of an item's ``n_words`` meets both thresholds."""
        coverage_condition = f"{n_covered} / n_words >= {literal(self.min_coverage)}"
        return f"({coverage_condition} AND {n_covered} >= least({self.min_words}, n_words))"


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` for each matching document-item pair.

    ``doc_id`` must be a unique key. ``benchmark`` has ``item_id`` and ``text`` columns and is deduplicated first.
    Items with a null id are matched normally. Items with null text or fewer than ``min_match`` words never match.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", _VALID_TEXT)
    distinct_items = benchmark.selectExpr("item_id", _VALID_TEXT).distinct()
    items = materialize(
        distinct_items.withColumn("item", F.monotonically_increasing_id()), "items"
    )
    candidates = _find_candidate_pairs(texts, items, settings)
    items_by_doc = (
        lookup_join(candidates, items.select("item", "text"), "item")
        .groupBy("doc_id")
        .agg(*named_columns(items="collect_list(struct(item, text))"))
    )
    tiled = map_blocks(
        # Semi-join first: the ids are often small enough to broadcast, which avoids shuffling non-candidate texts.
        texts.join(candidates, "doc_id", "left_semi").join(items_by_doc, "doc_id"),
        lambda block: _tile_block(block, settings.min_match),
        f"doc_id long, item long, n_words long, n_covered long, tiles array<{_TILE_TYPE}>",
    )
    overlaps = lookup_join(
        tiled.filter(settings.is_enough("n_covered")),
        items.drop("text"),
        "item",
        keys_from=candidates,
    )
    result = materialize(
        overlaps.selectExpr(
            "doc_id", "item_id", "n_covered / n_words AS coverage", "tiles"
        ),
        "leaks",
    )
    release(items, candidates)
    return result


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each document's ``contaminated`` flag, ``n_items`` matched, and highest ``coverage`` with its ``item_id``.

    Ties are broken by the lowest ``item_id``. Null and empty texts are never flagged. Null and duplicate ids are
    handled by :func:`deduplicate_by_id`, and other columns are ignored.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    overlap_aggs = named_columns(
        n_items="count(*)",
        item_id="min(struct(-coverage, item_id)).item_id",
        coverage="max(coverage)",
    )
    overlap_stats = (
        find_overlaps(docs, benchmark, settings).groupBy("doc_id").agg(*overlap_aggs)
    )
    return docs.join(overlap_stats, "doc_id", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(coverage, 0) AS coverage",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents that :func:`flag_contaminated` would flag, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return docs.join(
        find_overlaps(docs, benchmark, settings).select("doc_id"), "doc_id", "left_anti"
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, settings: ContaminationConfig
) -> DataFrame:
    """Return the (``doc_id``, ``item``) pairs whose seed coverage, an upper bound on tile coverage, is high enough."""
    ngram_size = settings.min_match
    item_seeds = materialize_step("seeds", _select_informative_seeds, items, settings)
    doc_seeds = _compute_seeds(texts, "doc_id", ngram_size).selectExpr(
        "doc_id", "explode(seeds) AS seed"
    )
    if item_seeds.count() <= settings.max_broadcast_seeds:
        shared_seeds = doc_seeds.join(F.broadcast(item_seeds), "seed")
    else:
        shared_seeds = lookup_join(doc_seeds, item_seeds, "seed")
    max_covered_expr = (
        f"{_count_covered_words('collect_set(place)', ngram_size)} + n_assumed"
    )
    pairs = shared_seeds.groupBy("doc_id", "item", "n_words", "n_assumed").agg(
        *named_columns(n_touched=max_covered_expr)
    )
    candidates = materialize(
        pairs.filter(settings.is_enough("n_touched")).select("doc_id", "item"),
        "candidates",
    )
    release(item_seeds)
    return candidates


def _count_covered_words(positions_expr: str, ngram_size: int) -> str:
    return f"size(array_distinct(flatten(transform({positions_expr}, at -> sequence(at, at + {ngram_size - 1})))))"


def _select_informative_seeds(
    items: DataFrame, settings: ContaminationConfig
) -> DataFrame:
    """Return each item's seeds, excluding boilerplate unless it alone could meet the contamination thresholds.

    A boilerplate seed would fan out the join by pairing every item and document that contain it. The words it
    covers (``n_assumed``) are assumed to match instead, so no candidate is lost.
    """
    seeds = materialize(
        _compute_seeds(
            items.select("item", "text"), "item", settings.min_match
        ).selectExpr(
            "item",
            f"size(seeds) + {settings.min_match - 1} AS n_words",
            "posexplode(seeds) AS (place, seed)",
        ),
        "seeds",
    )
    common_seeds = (
        seeds.groupBy("seed")
        .agg(*named_columns(is_stock=f"count(*) > {_COMMON_SEED_THRESHOLD}"))
        .filter("is_stock")
    )
    n_boilerplate_words = _count_covered_words(
        "collect_list(IF(is_stock, place, NULL))", settings.min_match
    )
    return (
        lookup_join(seeds, common_seeds, "seed", "left")
        .groupBy("item", "n_words")
        .agg(
            *named_columns(
                n_stock=n_boilerplate_words,
                seeds="collect_list(struct(place, seed, is_stock))",
            )
        )
        .selectExpr(
            "item",
            "n_words",
            f"IF({settings.is_enough('n_stock')}, 0, n_stock) AS n_assumed",
            "inline(seeds)",
        )
        .filter("is_stock IS NULL OR n_assumed = 0")
        .drop("is_stock")
    )


def _compute_seeds(texts: DataFrame, id_column: str, ngram_size: int) -> DataFrame:
    def compute_block_seeds(block: pa.RecordBatch) -> Columns:
        word_hashes, offsets = _hash_normalised_words(block["text"])
        counts = np.maximum(np.diff(offsets) - ngram_size + 1, 0)
        seeds = window_hashes(word_hashes, ngram_size)[
            concat_ranges(offsets[:-1], counts)
        ]
        return {
            "seeds": numpy_to_list_array(
                seeds.view(np.int64), lengths_to_offsets(counts)
            )
        }

    return map_blocks(
        texts, compute_block_seeds, f"{id_column} long, seeds array<long>"
    )


def _tile_block(block: pa.RecordBatch, min_match: int) -> Columns:
    items = block["items"].flatten()
    rows = pc.list_parent_indices(block["items"]).to_numpy()
    hashed_texts = map(_hash_normalised_words, (block["text"], items.field("text")))
    doc_words, item_words = (
        np.split(words, offsets[1:-1]) for words, offsets in hashed_texts
    )
    tilings = [
        greedy_tiles(words, doc_words[row], min_match)
        for words, row in zip(item_words, rows)
    ]
    return {
        "doc_id": block["doc_id"].take(rows),
        "item": items.field("item"),
        "n_words": [len(words) for words in item_words],
        "n_covered": [sum(tile.length for tile in tiles) for tiles in tilings],
        "tiles": tilings,
    }


def _hash_normalised_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on whitespace and punctuation, and return the lowercased words' hashes and per-text offsets."""
    data, offsets = binary_to_numpy(texts)
    cleaned = np.array(
        [
            byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ")
            for byte in range(256)
        ],
        np.uint8,
    )[data]
    # Non-ASCII punctuation ranges: U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F.
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero((data[:-1] | 1 == 0xE3) & (data[1:] == 0x80))
    cleaned[two_byte_starts[:, None] + np.arange(2)] = cleaned[
        three_byte_starts[:, None] + np.arange(3)
    ] = ord(" ")
    words = split_words(numpy_to_binary(cleaned, offsets).view(pa.large_string()))
    return hash_strings(pc.utf8_lower(words.vocabulary))[words.ids], words.offsets
