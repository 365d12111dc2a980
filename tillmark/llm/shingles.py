"""Word shingle sets for a block of texts, with MinHash sketches and exact Jaccard similarity."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillmark.llm.arrays import (
    factorize,
    splitmix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    is_run_start,
    window_hashes,
)
from tillmark.llm.words import split_words

SKETCH_SIZE = 128
# Shingles found in more than one in this many sets are counted by matrix multiplication; rarer ones pairwise.
_COMMON_ONE_IN = 32
_SHINGLE_BATCH_SIZE = 16384


class ShingleSets(NamedTuple):
    """Set ``i`` holds the distinct 64-bit hashes ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the distinct hashed ``width``-word shingles of each text.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces the empty set.
    """
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(n_words, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes()
    counts = np.where(n_words > 0, np.diff(padded_offsets) - width + 1, 0)
    hashes = splitmix64(
        window_hashes(padded, width)[concat_ranges(padded_offsets[:-1], counts)]
    )
    offsets = lengths_to_offsets(counts)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_first = is_run_start(hashes, offsets_to_segment_ids(offsets))
    return ShingleSets(
        hashes[is_first], lengths_to_offsets(segment_sums(is_first, offsets))
    )


def compute_digests(sets: ShingleSets) -> np.ndarray:
    """Compute a digest of two 64-bit integers for each set. Equal sets have equal digests."""
    sums = [
        segment_sums(values, sets.offsets, np.uint64)
        for values in (sets.hashes, splitmix64(sets.hashes))
    ]
    return np.column_stack(sums)


def sketches(sets: ShingleSets) -> np.ndarray:
    """Compute :data:`SKETCH_SIZE` 16-bit MinHash values per set.

    The fraction of matching values between two sketches estimates the Jaccard similarity of their sets.
    """
    non_empty_idx = np.flatnonzero(sets.sizes)
    starts = sets.offsets[non_empty_idx]
    values = sets.hashes.astype(np.uint32)
    min_hashes = np.zeros((len(sets.sizes), SKETCH_SIZE), np.uint32)
    permuted = np.empty_like(values)
    for i, multiplier in enumerate(
        splitmix64(np.arange(SKETCH_SIZE)).astype(np.uint32) | 1
    ):
        min_hashes[non_empty_idx, i] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    return splitmix64(min_hashes).astype(np.uint16)


def majority_shingles(sets: ShingleSets) -> ShingleSets:
    """Return a single set of the shingles that occur in more than half of ``sets``."""
    hashes, doc_freq = np.unique(sets.hashes, return_counts=True)
    majority_hashes = hashes[2 * doc_freq > len(sets.sizes)]
    return ShingleSets(majority_hashes, np.array([0, len(majority_hashes)]))


def jaccard_matrix(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity between ``left`` and ``right``. Only one side may have empty sets."""
    shingle_ids, unique_hashes = factorize(np.concatenate([left.hashes, right.hashes]))
    left_ids, right_ids = np.split(shingle_ids, [len(left.hashes)])
    left_rows = offsets_to_segment_ids(left.offsets)
    right_rows = offsets_to_segment_ids(right.offsets)
    doc_freq = np.bincount(right_ids, minlength=len(unique_hashes))
    is_common = (
        doc_freq
        > max(len(left.sizes), len(right.sizes), _COMMON_ONE_IN) / _COMMON_ONE_IN
    )
    columns = lengths_to_offsets(is_common)

    def build_incidence(
        sets: ShingleSets, rows: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((len(sets.sizes), columns[-1]), np.float32)
        matrix[rows[is_common[ids]], columns[ids[is_common[ids]]]] = 1
        return matrix

    intersections = (
        build_incidence(left, left_rows, left_ids)
        @ build_incidence(right, right_rows, right_ids).T
    ).astype(np.float64)
    postings = right_rows[np.argsort(right_ids)]
    posting_offsets = lengths_to_offsets(doc_freq)
    rare_idx = np.flatnonzero(~is_common[left_ids])
    for batch in np.split(
        rare_idx, range(_SHINGLE_BATCH_SIZE, len(rare_idx), _SHINGLE_BATCH_SIZE)
    ):
        counts = doc_freq[left_ids[batch]]
        matched_rows = postings[concat_ranges(posting_offsets[left_ids[batch]], counts)]
        np.add.at(
            intersections.ravel(),
            np.repeat(left_rows[batch] * intersections.shape[1], counts) + matched_rows,
            1.0,
        )
    return intersections / (left.sizes[:, None] + right.sizes - intersections)
