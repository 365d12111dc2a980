"""One shard of a trigram model, stored as an Elias-Fano trie (Pibiri and Venturini, SIGIR 2017).

Each level stores two monotone sequences. The pointers give each parent's range of children. The words are the
children's ids, with each range offset by the last value before it, so a child is found by a successor search for
that base plus its id. Probabilities are quantised to one byte each.

The model is interpolated. Trigram counts use absolute discounting, and the weight of a bigram's relative
frequency increases with the count of its first word:

    P(w | u v) = (c(u v w) - discount) / c(u v) + discount * successors(u v) / c(u v) * P(w | v)
    P(w | v)   = trust(v) * c(v w) / c(v) + (1 - trust(v)) * P(w)
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillmark.llm.arrays import lengths_to_offsets, run_offsets, segment_sums
from tillmark.llm.elias_fano import EliasFano, encode_sequence

_ZERO_CODE, _LEAST_EXPONENT = 255, 14
# Code-to-probability table. Exponents are spaced quadratically, so resolution is finest near 1, where it matters most.
PROBABILITIES = np.append(
    10 ** (-_LEAST_EXPONENT * np.linspace(0, 1, _ZERO_CODE) ** 2), 0
)


class SmoothingConfig(NamedTuple):
    """The trigram ``discount``, the weight of unseen successors (``doubt``) and the unigram pseudocount."""

    discount: float = 0.9
    doubt: float = 8.0
    added_count: float = 0.1

    def trust(self, counts: np.ndarray) -> np.ndarray:
        """Return the Witten-Bell weight, estimating a word's distinct successors from its count by Heaps' law."""
        count_per_successor = counts**0.2
        return count_per_successor / (count_per_successor + self.doubt)


class ProbabilityCodes(NamedTuple):
    """Codes for ``u v w``: first term of ``P(v | u)``, back-off weight of ``u v`` and first term of ``P(w | u v)``."""

    bigram: np.ndarray
    backoff: np.ndarray
    trigram: np.ndarray


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Map each positive probability to its nearest one-byte code."""
    exponents = np.clip(-np.log10(probabilities, dtype=np.float32), 0, _LEAST_EXPONENT)
    return np.rint((_ZERO_CODE - 1) * np.sqrt(exponents / _LEAST_EXPONENT)).astype(
        np.uint8
    )


def context_codes(
    counts: np.ndarray,
    first_counts: np.ndarray,
    n_successors: np.ndarray,
    smoothing: SmoothingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each context's ``bigram`` and ``backoff`` :class:`ProbabilityCodes` from ``c(u v)`` and ``c(u)``."""
    bigram = smoothing.trust(first_counts) * counts / first_counts
    return quantise(bigram), quantise(smoothing.discount * n_successors / counts)


def build_trie(
    words: list[np.ndarray],
    counts: np.ndarray,
    first_counts: np.ndarray,
    context_totals: np.ndarray,
    smoothing: SmoothingConfig,
) -> pa.Table:
    """Build a trie from sorted, distinct trigrams, given as three columns of ``words``, their counts and ``c(u)``.

    ``context_totals`` is ``c(u v)`` for trigrams whose context spans multiple shards, and 0 otherwise.
    """
    arrays, parent_offsets = {}, np.array([0, len(counts)])
    offsets_by_level = [run_offsets(*words[: level + 1]) for level in range(3)]
    for level, node_offsets in enumerate(offsets_by_level):
        pointers = np.searchsorted(node_offsets, parent_offsets)
        word_ids = words[level][node_offsets[:-1]]
        first_children = pointers[:-1][np.diff(pointers) > 0]
        deltas = np.diff(word_ids, prepend=0)
        deltas[first_children] = word_ids[first_children]
        arrays[f"pointers{level}"] = encode_sequence(pointers)
        arrays[f"words{level}"] = encode_sequence(lengths_to_offsets(deltas))
        parent_offsets = node_offsets

    context_offsets = offsets_by_level[1]
    context_counts = np.maximum(
        segment_sums(counts, context_offsets), context_totals[context_offsets[:-1]]
    )
    n_successors = np.diff(context_offsets)
    arrays |= ProbabilityCodes(
        *context_codes(
            context_counts, first_counts[context_offsets[:-1]], n_successors, smoothing
        ),
        quantise(
            (counts - smoothing.discount) / np.repeat(context_counts, n_successors)
        ),
    )._asdict()
    return pa.table(
        {
            name: pa.LargeListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )


class Trie:
    """Zero-copy reader for a table produced by :func:`build_trie`."""

    def __init__(self, table: pa.Table):
        arrays = {
            name: table[name].chunk(0).values.to_numpy() for name in table.column_names
        }
        self._levels = [
            [EliasFano(arrays[f"{prefix}{level}"]) for prefix in ("pointers", "words")]
            for level in range(3)
        ]
        self._codes = ProbabilityCodes(
            *(arrays[name] for name in ProbabilityCodes._fields)
        )

    def look_up(
        self, first: np.ndarray, second: np.ndarray, third: np.ndarray
    ) -> ProbabilityCodes:
        """Return the codes for the given trigrams. Unseen n-grams get a first term of 0 and a back-off weight of 1."""
        codes = ProbabilityCodes(
            *(
                np.full(len(first), code, np.uint8)
                for code in (_ZERO_CODE, 0, _ZERO_CODE)
            )
        )
        rows, nodes = self._descend(
            0, np.arange(len(first)), np.zeros(len(first), np.int64), first
        )
        rows, nodes = self._descend(1, rows, nodes, second[rows])
        codes.bigram[rows], codes.backoff[rows] = (
            self._codes.bigram[nodes],
            self._codes.backoff[nodes],
        )
        rows, nodes = self._descend(2, rows, nodes, third[rows])
        codes.trigram[rows] = self._codes.trigram[nodes]
        return codes

    def _descend(
        self, level: int, rows: np.ndarray, parents: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the rows whose parent has a child with their word id, and those child nodes.

        Consecutive identical lookups are evaluated only once.
        """
        pointers, words = self._levels[level]
        query_runs = run_offsets(parents, word_ids)
        parents = parents[query_runs[:-1]]
        word_ids = word_ids[query_runs[:-1]]
        parent_runs = run_offsets(parents)
        starts, ends = (
            pointers[parents[parent_runs[:-1]]],
            pointers[parents[parent_runs[:-1]] + 1],
        )
        bases, starts, ends = (
            np.repeat(column, np.diff(parent_runs))
            for column in (words[starts], starts, ends)
        )
        successors = words.successor(bases + word_ids, starts + 1, ends + 1)
        positions, is_found = (
            np.repeat(column, np.diff(query_runs)) for column in successors
        )
        return rows[is_found], positions[is_found] - 1
