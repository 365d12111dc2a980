"""Split batches of texts into dictionary-encoded words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmark.llm.arrays import (
    binary_to_numpy,
    factorize,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)


class TokenizedTexts(NamedTuple):
    """A tokenized batch. Text ``i`` is ``ids[offsets[i]:offsets[i + 1]]``, indexing a per-batch ``vocabulary``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return hash_strings(self.vocabulary)[self.ids]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on spaces, tabs, line breaks, vertical tabs and form feeds. Null texts yield no words."""
    split_texts = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = split_texts.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    ids, vocabulary = factorize(tokens if is_word.all() else tokens.filter(is_word))
    return TokenizedTexts(
        ids, lengths_to_offsets(is_word)[split_texts.offsets.to_numpy()], vocabulary
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string from the summed SplitMix64 hashes of its (position, byte) pairs."""
    data, offsets = binary_to_numpy(strings)
    byte_positions = concat_ranges(0, np.diff(offsets))
    return splitmix64(
        segment_sums(splitmix64(byte_positions << 8 | data), offsets, np.uint64)
    )
