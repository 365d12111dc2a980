"""Varint encoding (seven bits per byte) for lists of non-negative integers, used to reduce shuffle size."""

import numpy as np
import pyarrow as pa

from tillmark.llm.arrays import numpy_to_binary, binary_to_numpy, lengths_to_offsets


def pack(
    values: np.ndarray, offsets: np.ndarray | None = None, rising: bool = False
) -> pa.Array:
    """Varint-encode each segment as one binary value. Without ``offsets``, all values form a single segment.

    If ``rising`` is set, segments are delta-encoded and must be non-empty and sorted in ascending order.
    """
    offsets = np.array([0, len(values)]) if offsets is None else offsets
    if rising:
        first_values = values[offsets[:-1]]
        values = np.diff(values, prepend=0)
        values[offsets[:-1]] = first_values
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    starts = lengths_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(positions):
        data[positions] = values.astype(np.uint8) | 0x80
        remaining = np.flatnonzero(values > 0x7F)
        positions = positions.take(remaining) + 1
        values = values.take(remaining) >> 7
    data[starts[1:] - 1] &= 0x7F
    return numpy_to_binary(data, starts[offsets])


def decode_varints(
    encoded: pa.Array, rising: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack` into values and offsets. Nulls are treated as empty segments."""
    data, byte_offsets = binary_to_numpy(encoded)
    last_positions = np.flatnonzero(data < 0x80)
    values = data.take(last_positions).astype(np.int64)
    offsets = np.searchsorted(last_positions, byte_offsets)
    indices = np.flatnonzero(data.take(last_positions - 1) > 0x7F)
    positions = last_positions.take(indices) - 1
    while len(indices):
        values[indices] = values.take(indices) << 7 | data.take(positions) & 0x7F
        remaining = np.flatnonzero(data.take(positions - 1) > 0x7F)
        indices = indices.take(remaining)
        positions = positions.take(remaining) - 1
    if rising:
        prefix_sums = lengths_to_offsets(values)
        values = prefix_sums[1:] - np.repeat(
            prefix_sums[offsets[:-1]], np.diff(offsets)
        )
    return values, offsets
