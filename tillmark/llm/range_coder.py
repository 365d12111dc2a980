"""Arithmetic coding of token ids under an adaptive mixture of order-0, order-1 and order-2 predictions.

A block of ids is split into equal-length lanes. Each lane has its own range coder, and all lanes advance in
lockstep and update one shared model, so a step takes only a few vector operations. All arithmetic uses integers,
so the decoder reproduces it exactly. The model is reset for every block.
"""

import numpy as np

from tillmark.llm.arrays import lengths_to_offsets

LANE_LENGTH = 512
MAX_VOCABULARY = 1 << 19

_COUNT_BITS = 20
_WEIGHT_BITS = 7
_CONTEXT_BITS = 18
_TOTAL_BITS = _COUNT_BITS + _WEIGHT_BITS
_FULL_RANGE = np.uint64(2**64 - 1)
_LEAST_RANGE = np.uint64(2**32)
# Confidence (0 to 15) transition table: 16 entries for a miss, then 16 for a hit. At 0 the prediction is replaced.
_NEXT_CONFIDENCE = np.concatenate(
    [np.maximum(np.arange(16) - 1, 0), np.minimum(np.arange(16) + 5, 15)],
    dtype=np.int32,
)


def count_lanes(n_ids: int) -> int:
    return -(-n_ids // LANE_LENGTH)


def encode_ids(ids: np.ndarray, vocabulary_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array of ``ids``. Return the number of 32-bit words per lane and the encoded words."""
    n_lanes = count_lanes(len(ids))
    ids_by_step = (
        np.pad(ids, (0, -len(ids) % n_lanes))
        .reshape(n_lanes, -1)
        .T.astype(np.int32, order="C")
    )
    model = _MixtureModel(vocabulary_size, n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    range_size = np.full(n_lanes, _FULL_RANGE)
    carry = np.zeros(n_lanes, bool)
    # Per step and lane: the interval's high word, whether it is emitted, and whether it carries into the previous word.
    words = np.zeros((len(ids_by_step) + 2, n_lanes), np.uint32)
    is_output = np.ones(words.shape, bool)
    carries = np.zeros(words.shape, bool)
    for step, symbols in enumerate(ids_by_step):
        start, size = model.interval(symbols)
        model.learn(symbols)
        range_size >>= _TOTAL_BITS
        start *= range_size
        low += start
        carry |= low < start
        range_size *= size
        needs_renorm = range_size < _LEAST_RANGE
        words[step], is_output[step], carries[step] = low >> 32, needs_renorm, carry
        shift = needs_renorm * np.uint64(32)
        low <<= shift
        range_size <<= shift
        carry &= ~needs_renorm
    words[-2], words[-1], carries[-2] = low >> 32, low & 0xFFFFFFFF, carry

    output = words.T[is_output.T]
    carry_idx = np.flatnonzero(carries.T[is_output.T]) - 1
    while len(carry_idx):
        output[carry_idx] += 1
        carry_idx = carry_idx[output[carry_idx] == 0] - 1
    return is_output.sum(axis=0), output


def decode_ids(
    lane_sizes: np.ndarray, words: np.ndarray, n_ids: int, vocabulary_size: int
) -> np.ndarray:
    """Decode the output of :func:`encode_ids` back into token ids."""
    n_lanes = len(lane_sizes)
    ids_by_step = np.empty((-(-n_ids // n_lanes), n_lanes), np.int32)
    model = _MixtureModel(vocabulary_size, n_lanes)
    words = np.append(words, np.uint64(0))
    cursor = lengths_to_offsets(lane_sizes)[:-1] + 2
    code = words[cursor - 2] << 32 | words[cursor - 1]
    range_size = np.full(n_lanes, _FULL_RANGE)
    for symbols in ids_by_step:
        range_size >>= _TOTAL_BITS
        symbols[:] = model.symbols_at((code // range_size).astype(np.int32))
        start, size = model.interval(symbols)
        model.learn(symbols)
        code -= start * range_size
        range_size *= size
        needs_renorm = range_size < _LEAST_RANGE
        shift = needs_renorm * np.uint64(32)
        code = code << shift | words.take(cursor) * needs_renorm
        range_size <<= shift
        cursor += needs_renorm
    return ids_by_step.T.ravel()[:n_ids]


class _Predictor:
    """Maps each context to a predicted next id and a confidence level."""

    def __init__(self, n_contexts: int):
        self._entries = np.zeros(n_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts = contexts
        entries = self._entries.take(contexts)
        self.ids, self.confidence = entries >> 4, entries & 15

    def learn(self, symbols: np.ndarray) -> np.ndarray:
        """Update the predictions and return the hit mask. If lanes share a context, only the last update is kept."""
        hits = self.ids == symbols
        confidence = _NEXT_CONFIDENCE.take(self.confidence + hits * np.int32(16))
        self._entries[self._contexts] = np.where(
            confidence > 0, self.ids << 4 | confidence, symbols << 4 | 2
        )
        return hits


class _MixtureModel:
    """Models each lane's next-id distribution as a weighted sum of the id frequencies and two predicted ids.

    The weights are the hit rates observed so far in the same mixing context, which consists of the two
    confidence levels and whether the predictions agree.
    """

    def __init__(self, vocabulary_size: int, n_lanes: int):
        self._counts = np.zeros(vocabulary_size, np.int64)
        self._order1 = _Predictor(vocabulary_size)
        self._order2 = _Predictor(1 << _CONTEXT_BITS)
        # Hit counts per mixing context: neither predictor, order 1 only, order 2 only, both.
        self._outcomes = np.tile([8, 1, 1, 0], (16 * 16 * 2, 1))
        self._n_steps = 0
        self._previous = np.zeros(n_lanes, np.int64)
        self._reweigh()
        self._predict(self._previous)

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's interval in its lane's cumulative distribution."""
        start = self._weight0 * self._starts.take(symbols)
        size = self._weight0 * self._sizes.take(symbols)
        for predicted, mass in (
            (self._order1.ids, self._mass1),
            (self._order2.ids, self._mass2),
        ):
            start += mass * (predicted < symbols)
            size += mass * (predicted == symbols)
        return start.astype(np.uint64), size.astype(np.uint64)

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Find the symbol at each of ``points``: subtract the prediction mass below it, then use the order-0 table."""
        if self._symbol_at is None:
            self._symbol_at = np.repeat(
                np.arange(len(self._sizes), dtype=np.int32), self._sizes
            )
        order1_ids = self._order1.ids
        order2_ids = self._order2.ids
        offset1 = (
            points
            - self._weight0 * self._starts.take(order1_ids)
            - self._mass2 * (order2_ids < order1_ids)
        )
        offset2 = (
            points
            - self._weight0 * self._starts.take(order2_ids)
            - self._mass1 * (order1_ids <= order2_ids)
        )
        residual = (
            points
            - np.minimum(np.maximum(offset1, 0), self._mass1)
            - np.minimum(np.maximum(offset2, 0), self._mass2)
        )
        return self._symbol_at.take(residual // self._weight0, mode="clip")

    def learn(self, symbols: np.ndarray) -> None:
        """Update all three orders and the weights, then predict the next symbols."""
        outcomes = (
            self._situations * 4
            + self._order1.learn(symbols)
            + 2 * self._order2.learn(symbols)
        )
        self._outcomes += np.bincount(outcomes, minlength=self._outcomes.size).reshape(
            -1, 4
        )
        latest_ids = symbols.astype(np.int64)
        np.add.at(self._counts, latest_ids, 1)
        self._n_steps += 1
        if self._n_steps.bit_count() == 1 or self._n_steps % 128 == 0:
            self._reweigh()
        self._predict(latest_ids)

    def _predict(self, latest_ids: np.ndarray) -> None:
        self._order1.predict(latest_ids)
        self._order2.predict(
            (self._previous * 0x9E3779B1 >> 13 ^ latest_ids) & (1 << _CONTEXT_BITS) - 1
        )
        self._previous = latest_ids
        agree = self._order1.ids == self._order2.ids
        self._situations = (
            self._order1.confidence << 5 | self._order2.confidence << 1 | agree
        ).astype(np.int64)
        self._weight0, self._mass1, self._mass2 = (
            table.take(self._situations) for table in self._weights
        )

    def _reweigh(self) -> None:
        """Recompute frequencies and mixture weights from the counts, smoothed so every id has nonzero probability."""
        smoothed = 16 * self._counts + 1
        self._sizes = (
            1 + smoothed * ((1 << _COUNT_BITS) - len(smoothed)) // smoothed.sum()
        ).astype(np.int32)
        self._starts, self._symbol_at = (
            lengths_to_offsets(self._sizes).astype(np.int32),
            None,
        )
        hits = 2 * self._outcomes[:, 1:3] + self._outcomes[:, 3:]
        weight1, weight2 = (
            hits.T * ((1 << _WEIGHT_BITS) - 1) // (2 * self._outcomes.sum(axis=1))
        ).astype(np.int32)
        self._weights = (
            (1 << _WEIGHT_BITS) - weight1 - weight2,
            weight1 << _COUNT_BITS,
            weight2 << _COUNT_BITS,
        )
