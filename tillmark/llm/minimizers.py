"""Minimizers: each window of a text selects its lowest-hash k-mer, so identical windows select the same one."""

from typing import NamedTuple

import numpy as np

from tillmark.llm.arrays import splitmix64, is_run_start, window_hashes

_BYTE_HASHES = splitmix64(np.arange(256))


class WindowRuns(NamedTuple):
    """Runs of consecutive windows that share a minimizer: their text index, byte range and minimizer hash."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    cores: np.ndarray


def find_window_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, kmer_size: int
) -> WindowRuns:
    """Group all ``window_size``-byte windows of the texts into runs by minimizer. Ties go to the leftmost k-mer."""
    hashes = window_hashes(_BYTE_HASHES.take(data), kmer_size)
    minima = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    n_covered = 1
    while step := min(n_covered, window_size - kmer_size + 1 - n_covered):
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered = n_covered + step

    start_limits = offsets[1:] - window_size + 1
    has_window = np.diff(offsets) >= window_size
    is_boundary = np.append(is_run_start(minima), True)
    is_boundary[offsets[:-1][has_window]] = is_boundary[start_limits[has_window]] = True
    boundaries = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    valid_runs = np.flatnonzero(boundaries[:-1] < start_limits[text_indices])
    minimizer_hashes = hashes[minima[boundaries[valid_runs]].astype(np.uint32)].view(
        np.int64
    )
    return WindowRuns(
        text_indices[valid_runs],
        boundaries[valid_runs],
        boundaries[valid_runs + 1] + window_size - 1,
        minimizer_hashes,
    )
