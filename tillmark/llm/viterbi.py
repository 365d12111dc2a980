"""Batched Viterbi segmentation of words into subword pieces.

For a unigram model, the best path has the highest total score. BPE scores only rank merges, but a sequence of
pieces is the BPE encoding if and only if no two adjacent pieces would merge across their boundary (Berglund and
van der Merwe, 2023). Disallowing those transitions leaves a single path, so the same search handles both models.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np

from tillmark.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from tillmark.llm.piece_model import PieceType, PieceModel

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 20
_WORD_BATCH_SIZE = 8192
# A vectorized step costs about the same for one word as for dozens, so the few longest words are segmented
# individually if they exceed this length.
_LONG_WORD, _MOST_ALONE = 1024, 32
# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class Lattice:
    """A model's pieces, indexed for lookup by substring hash."""

    def __init__(self, model: PieceModel):
        (self.unknown,) = model.ids_of(PieceType.UNKNOWN)
        valid_ids = np.array(model.ids_of(PieceType.NORMAL))
        self.scores = np.array([piece.score for piece in model.pieces])
        self.scores[self.unknown] = self.scores[valid_ids].min() - _UNKNOWN_PENALTY

        lengths = np.array([len(piece.text) for piece in model.pieces])
        char_hashes = splitmix64(
            to_code_points("".join(piece.text for piece in model.pieces))
        )
        exponents = np.repeat(lengths - 1, lengths) - concat_ranges(0, lengths)
        terms = char_hashes * _HASH_BASE ** exponents.astype(np.uint64)
        self.hashes = segment_sums(terms, lengths_to_offsets(lengths), np.uint64)
        self.shifts = _HASH_BASE ** lengths.astype(np.uint64)
        self._longest = int(lengths[valid_ids].max())
        self._may_adjoin = _build_hash_filter(
            (char_hashes[:-1] * _HASH_BASE + char_hashes[1:])[exponents[:-1] > 0]
        )

        self._borders = _BpeBoundaryChecker(model, self) if model.is_bpe else None
        valid_ids = (
            valid_ids[self._borders.reachable[valid_ids]]
            if self._borders
            else valid_ids
        )
        self._key_pieces = valid_ids[np.argsort(self.hashes[valid_ids])]
        self._keys = self.hashes[self._key_pieces]
        self._may_be_key = _build_hash_filter(self._keys)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the substring ``hashes`` that match a piece, and the matching piece ids."""
        candidates = np.flatnonzero(self._may_be_key[_hash_to_slots(hashes)])
        positions = np.searchsorted(self._keys[:-1], hashes[candidates])
        is_match = self._keys[positions] == hashes[candidates]
        return candidates[is_match], self._key_pieces[positions[is_match]]

    def segment(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, for each character of the words, the id of the best-path piece ending there, or -1 if none does."""
        char_hashes = splitmix64(code_points)
        # If no piece contains a character bigram, every path has a boundary there, so long words can be pre-split.
        is_split = np.ones(len(char_hashes) + 1, bool)
        is_split[1:-1] = ~self._may_adjoin[
            _hash_to_slots(char_hashes[:-1] * _HASH_BASE + char_hashes[1:])
        ]
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        longest_first = np.argsort(-np.diff(splits), kind="stable")
        best_path = np.full(len(char_hashes), -1, np.int32)
        n_unbatched = min(np.count_nonzero(np.diff(splits) > _LONG_WORD), _MOST_ALONE)
        for word in longest_first[:n_unbatched]:
            span = slice(splits[word], splits[word + 1])
            best_path[span] = self._segment_alone(char_hashes[span])
        for batch_start in range(n_unbatched, len(longest_first), _WORD_BATCH_SIZE):
            words = longest_first[batch_start : batch_start + _WORD_BATCH_SIZE]
            starts = splits[words]
            ends = splits[words + 1] - splits[words]
            node_offsets, pieces, widths = self._forward(char_hashes, starts, ends)
            rows = np.arange(len(words))
            while len(rows):
                nodes = node_offsets[ends] + rows
                best_path[starts[rows] + ends - 1] = pieces[nodes]
                ends = ends - widths[nodes]
                rows, ends = rows[ends > 0], ends[ends > 0]
        return best_path

    def _forward(
        self, char_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the Viterbi forward pass over a batch of words sorted by descending ``lengths``.

        All words advance one character per step and drop out of the batch when they end. Node
        ``node_offsets[n] + row`` represents the first ``n`` characters of a word. Returns ``node_offsets`` and, for
        each node, the last piece on its best path and that piece's width, which serves as the backpointer.
        """
        n_active = np.searchsorted(-lengths, -np.arange(lengths[0] + 1), side="right")
        node_offsets = lengths_to_offsets(n_active)
        n_nodes = node_offsets[-1]
        best_scores = np.zeros(n_nodes)
        pieces = np.full(n_nodes, self.unknown)
        widths = np.zeros(n_nodes, np.int16)
        hashes = np.zeros((0, len(lengths)), np.uint64)
        for end, n_words in enumerate(n_active[1:].tolist(), 1):
            # One row per substring ending at this position, longest first so that ties go to the longest piece.
            max_width = min(end, self._longest)
            rows = np.arange(n_words)
            prefix_hashes = hashes[len(hashes) - max_width + 1 :, :n_words]
            hashes = np.zeros((max_width, n_words), np.uint64)
            np.multiply(prefix_hashes, _HASH_BASE, out=hashes[:-1])
            hashes += char_hashes[starts[:n_words] + (end - 1)]
            prev_nodes = (node_offsets[end - max_width : end, None] + rows).ravel()

            edges, piece_ids = self.find(hashes.ravel())
            candidates = np.full(len(prev_nodes), self.unknown)
            path_scores = np.full(len(prev_nodes), -np.inf)
            path_scores[-n_words:] = (
                best_scores[prev_nodes[-n_words:]] + self.scores[self.unknown]
            )
            candidates[edges], path_scores[edges] = (
                piece_ids,
                best_scores[prev_nodes[edges]] + self.scores[piece_ids],
            )
            if self._borders:
                path_scores[
                    edges[
                        self._borders.would_merge(pieces[prev_nodes[edges]], piece_ids)
                    ]
                ] = -np.inf

            best_idx = path_scores.reshape(max_width, n_words).argmax(axis=0)
            nodes = slice(node_offsets[end], node_offsets[end + 1])
            best_edges = best_idx * n_words + rows
            best_scores[nodes], pieces[nodes], widths[nodes] = (
                path_scores[best_edges],
                candidates[best_edges],
                max_width - best_idx,
            )
        return node_offsets, pieces, widths

    def _segment_alone(self, char_hashes: np.ndarray) -> np.ndarray:
        """Run Viterbi on a single long word, with batched substring lookups and sequential score updates."""

        @lru_cache(1 << 16)
        def is_valid_transition(left: int, right: int) -> bool:
            return not (
                self._borders
                and self._borders.would_merge(np.array([left]), np.array([right]))[0]
            )

        scores = self.scores.tolist()
        n_nodes = len(char_hashes) + 1
        best_scores, pieces, widths = (
            memoryview(np.full(n_nodes, initial))
            for initial in (-np.inf, self.unknown, 1)
        )
        best_scores[0] = 0.0
        for end, width, piece in self._edges(char_hashes):
            path_score = best_scores[end - width] + scores[piece]
            if path_score > best_scores[end] and is_valid_transition(
                pieces[end - width], piece
            ):
                best_scores[end], pieces[end], widths[end] = path_score, piece, width
        best_path = np.full(len(char_hashes), -1, np.int32)
        end = len(char_hashes)
        while end:
            best_path[end - 1], end = pieces[end], end - widths[end]
        return best_path

    def _edges(self, char_hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, width, piece_id)`` for every piece in a word, ordered by end and then by descending width."""
        for chunk_start in range(0, len(char_hashes), _WORD_BATCH_SIZE):
            overlap = min(chunk_start, self._longest - 1)
            chunk = char_hashes[chunk_start - overlap : chunk_start + _WORD_BATCH_SIZE]
            candidates = np.full((len(chunk), self._longest), -1)
            hashes = chunk
            candidates[:, -1] = self.unknown
            for width in range(1, self._longest + 1):
                starts, piece_ids = self.find(hashes)
                candidates[starts + width - 1, -width] = piece_ids
                hashes = hashes[:-1] * _HASH_BASE + chunk[width:]
            rows, cols = np.nonzero(candidates[overlap:] >= 0)
            edge_fields = (
                chunk_start + rows + 1,
                self._longest - cols,
                candidates[overlap + rows, cols],
            )
            yield from zip(*(field.tolist() for field in edge_fields))


class _BpeBoundaryChecker:
    """Checks which BPE pieces can be adjacent, based on the merge sequence that produces each piece."""

    def __init__(self, model: PieceModel, lattice: Lattice):
        self._lattice = lattice
        ids = {
            model.pieces[piece_id].text: piece_id
            for piece_id in model.ids_of(PieceType.NORMAL)
        }
        scores = {text: model.pieces[piece_id].score for text, piece_id in ids.items()}
        # Indexed by piece and merge step: the first and last symbols, and the score of the next merge.
        shape = (len(model.pieces), max(map(len, ids)))
        self._first, self._last = np.full((2, *shape), lattice.unknown, np.int32)
        self._next_score = np.full(shape, -np.inf)
        self.reachable = np.zeros(len(model.pieces), bool)
        for text, piece_id in ids.items():
            symbols = list(text)
            for step in range(len(text)):
                self._first[piece_id, step] = ids.get(symbols[0], lattice.unknown)
                self._last[piece_id, step] = ids.get(symbols[-1], lattice.unknown)
                merge_scores = [
                    scores.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                self._next_score[piece_id, step] = score = max(
                    merge_scores, default=-np.inf
                )
                if score == -np.inf:
                    break
                i = merge_scores.index(score)
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            self.reachable[piece_id] = len(symbols) == 1
        self._verdicts = np.full(1 << _TABLE_BITS, -1, np.int64)

    def would_merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether encoding each pair's text would merge across the boundary. Recent results are cached."""
        pairs = left << 31 | right
        slots = _hash_to_slots(pairs.view(np.uint64) * _HASH_BASE)
        entries = self._verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            self._verdicts[slots[misses]] = entries[misses] = pairs[
                misses
            ] << 1 | self._replay(left[misses], right[misses])
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges until a cross-boundary merge is selected or no merges remain.

        Merges are applied highest score first, with ties going to the leftmost.
        """
        lattice = self._lattice
        stride = self._first.shape[1]
        merged = np.zeros(len(left), bool)
        rows = np.flatnonzero(left != lattice.unknown)
        left_idx = left[rows] * stride
        right_idx = right[rows] * stride
        while len(rows):
            left_sym = self._last.flat[left_idx]
            right_sym = self._first.flat[right_idx]
            hits, merged_ids = lattice.find(
                lattice.hashes[left_sym] * lattice.shifts[right_sym]
                + lattice.hashes[right_sym]
            )
            boundary_score = np.full(len(rows), -np.inf)
            boundary_score[hits] = lattice.scores[merged_ids]
            left_score = self._next_score.flat[left_idx]
            right_score = self._next_score.flat[right_idx]
            merged[rows] = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_active = ~merged[rows] & (np.maximum(left_score, right_score) > -np.inf)
            left_idx = left_idx + (left_score >= right_score)
            right_idx = right_idx + (left_score < right_score)
            rows = rows[is_active]
            left_idx = left_idx[is_active]
            right_idx = right_idx[is_active]
        return merged


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _TABLE_BITS).view(np.int64)


def _build_hash_filter(hashes: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << _TABLE_BITS, bool)
    table[_hash_to_slots(hashes)] = True
    return table
