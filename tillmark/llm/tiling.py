"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of word sequences."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillmark.llm.arrays import window_hashes

_INITIAL_SEARCH_LENGTH = 16


class Tile(NamedTuple):
    """A match of ``length`` consecutive words, with its start index in each sequence."""

    item_start: int
    doc_start: int
    length: int


def greedy_tiles(item: np.ndarray, doc: np.ndarray, min_match: int) -> list[Tile]:
    """Find tiles by repeatedly marking the longest common run of unmarked words, down to ``min_match`` words.

    Both inputs are arrays of word hashes. Ties are broken by earliest position in the item, then in the document.
    Tiles never overlap and may appear in any order in either sequence.
    """
    item_unmarked = np.ones(len(item), bool)
    doc_unmarked = np.ones(len(doc), bool)
    tiles = []
    search_length = max(_INITIAL_SEARCH_LENGTH, min_match)
    while item_unmarked.sum() >= min_match:
        queue = sorted(
            map(
                _tile_priority,
                _maximal_matches(item, doc, item_unmarked, doc_unmarked, search_length),
            )
        )
        while queue:
            i, j, length = tile = heapq.heappop(queue)[1]
            unmarked = np.flatnonzero(
                item_unmarked[i : i + length] & doc_unmarked[j : j + length]
            )
            if len(unmarked) == length:
                item_unmarked[i : i + length] = doc_unmarked[j : j + length] = False
                tiles.append(tile)
            elif len(unmarked) >= search_length:
                # Earlier tiles are at least as long, so they can only overlap the ends of this match.
                heapq.heappush(
                    queue,
                    _tile_priority(
                        Tile(i + int(unmarked[0]), j + int(unmarked[0]), len(unmarked))
                    ),
                )
        if search_length == min_match:
            break
        search_length = max(search_length // 2, min_match)
    return tiles


def _tile_priority(tile: Tile) -> tuple[int, Tile]:
    return -tile.length, tile


def _maximal_matches(
    item: np.ndarray,
    doc: np.ndarray,
    item_unmarked: np.ndarray,
    doc_unmarked: np.ndarray,
    search_length: int,
) -> Iterator[Tile]:
    """Yield all matches of at least ``search_length`` unmarked words that cannot be extended in either direction."""
    item_windows = window_hashes(item, search_length)
    doc_windows = window_hashes(doc, search_length)
    starts_by_hash = defaultdict(list)
    for i in np.flatnonzero(item_unmarked[: len(item_windows)]).tolist():
        starts_by_hash[item_windows[i]].append(i)
    for j in np.flatnonzero(
        np.isin(doc_windows, item_windows) & doc_unmarked[: len(doc_windows)]
    ).tolist():
        for i in starts_by_hash[doc_windows[j]]:
            if (
                i
                and j
                and item_unmarked[i - 1]
                and doc_unmarked[j - 1]
                and item[i - 1] == doc[j - 1]
            ):
                continue
            limit = min(len(item) - i, len(doc) - j)
            is_match = (
                (item[i : i + limit] == doc[j : j + limit])
                & item_unmarked[i : i + limit]
                & doc_unmarked[j : j + limit]
            )
            length = limit if is_match.all() else int(is_match.argmin())
            if length >= search_length:
                yield Tile(i, j, length)
