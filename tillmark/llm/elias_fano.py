"""Elias-Fano encoding of ``n`` non-decreasing integers below ``u``, using about ``2 + log2(u / n)`` bits each.

The low bits of each value are bit-packed. The high bits are unary-coded: a zero starts each bucket of values
with equal high bits, followed by a one for each value in it. Queries run directly on the encoded data.
"""

from functools import cached_property

import numpy as np

from tillmark.llm.arrays import lengths_to_offsets

_EACH_BYTE = np.uint64(0x0101010101010101)
_TOP_OF_EACH_BYTE = np.uint64(0x8080808080808080)
# Select lookup table: entry 8 * byte + k is the position of the k-th set bit in that byte (zero-based).
_SET_BITS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).ravel()


def encode_sequence(values: np.ndarray) -> np.ndarray:
    """Encode a non-empty, non-decreasing sequence as 64-bit words: a two-word size header, high bits, then low bits."""
    width = min(max((int(values[-1]) // len(values)).bit_length() - 1, 0), 56)
    set_bit_positions = (values >> width) + np.arange(1, len(values) + 1)
    unary = np.zeros((set_bit_positions[-1] + 2) // 64 * 64 + 64, bool)
    unary[set_bit_positions] = True
    high_words = np.packbits(unary, bitorder="little").view(np.uint64)

    bit_offsets = np.arange(len(values)) * width
    low_bits = (values & (1 << width) - 1).view(np.uint64)
    shifts = (bit_offsets & 63).view(np.uint64)
    low_words = np.zeros(bit_offsets[-1] // 64 + 2, np.uint64)
    np.add.at(low_words, bit_offsets >> 6, low_bits << shifts)
    np.add.at(low_words[1:], bit_offsets >> 6, low_bits >> 1 >> 63 - shifts)
    return np.concatenate(
        [np.array([width, len(high_words)], np.uint64), high_words, low_words]
    )


class EliasFano:
    """A view over the output of :func:`encode_sequence`. Only a per-word popcount index of the high bits is built."""

    def __init__(self, words: np.ndarray):
        self._width, n_high_words = words[:2].tolist()
        self._highs = words[2 : 2 + n_high_words]
        low_words = words[2 + n_high_words :]
        self._low_word_at_byte = np.ndarray(
            low_words.nbytes - 7, np.int64, low_words, strides=1
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._highs))

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        return (
            self._select(indexes, ones=True) - indexes - 1
        ) << self._width | self._lows(indexes)

    def successor(
        self, targets: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first index in each range with a value >= its target (or the range end) and an exact-match mask."""
        buckets = np.minimum(targets >> self._width, self._zeros_before[-1] - 2)
        low = np.clip(self._select(buckets, ones=False) - buckets, starts, ends)
        bucket_ends = np.clip(
            self._select(buckets + 1, ones=False) - buckets - 1, starts, ends
        )
        target_low_bits = targets & (1 << self._width) - 1
        high = bucket_ends.copy()
        active_rows = np.flatnonzero(low < high)
        while len(active_rows):
            lower = low.take(active_rows)
            upper = high.take(active_rows)
            middle = (lower + upper) >> 1
            is_below = self._lows(middle) < target_low_bits.take(active_rows)
            low[active_rows] = lower = lower + (middle + 1 - lower) * is_below
            high[active_rows] = upper = middle + (upper - middle) * is_below
            active_rows = active_rows.compress(lower < upper)
        in_bucket = low < bucket_ends
        return low, in_bucket & (self._lows(low * in_bucket) == target_low_bits)

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return 64 * np.arange(len(self._ones_before)) - self._ones_before

    def _lows(self, indexes: np.ndarray) -> np.ndarray:
        bit_offsets = indexes * self._width
        return (
            self._low_word_at_byte[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._width) - 1
        )

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions in the high bits of the ones (or zeros) with the given zero-based ranks."""
        rank_index = self._ones_before if ones else self._zeros_before
        word_indexes = np.searchsorted(rank_index, ranks, side="right") - 1
        words = (
            self._highs.take(word_indexes) if ones else ~self._highs.take(word_indexes)
        )
        word_ranks = (ranks - rank_index.take(word_indexes)).view(np.uint64)
        # Byte k of this product is the popcount of bytes 0 to k; all eight are compared with the rank in parallel.
        prefix_counts = (
            np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _EACH_BYTE
        )
        shifts = np.bitwise_count(
            (word_ranks * _EACH_BYTE | _TOP_OF_EACH_BYTE) - prefix_counts
            & _TOP_OF_EACH_BYTE
        ) * np.uint64(8)
        lookup_indexes = (words >> shifts & 0xFF) << 3 | word_ranks - (
            prefix_counts << 8 >> shifts & 0xFF
        )
        return (
            (word_indexes << 6)
            + shifts.view(np.int64)
            + _SET_BITS.take(lookup_indexes.view(np.int64))
        )
