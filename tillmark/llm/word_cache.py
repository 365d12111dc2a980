"""Cache token ids per distinct word, for tokenizers whose tokens never cross word boundaries."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tillmark.errors import ConfigurationError
from tillmark.llm.arrays import (
    numpy_to_binary,
    factorize,
    numpy_to_list_array,
    list_array_to_numpy,
)
from tillmark.sources.files import FileSystem

# When the cache is full, evict the newer half: frequent words tend to be seen early, so they are in the older half.
_MAX_WORDS, _MAX_BYTES = 750_000, 48 << 20


def get_tokenizer_path(name: str) -> str:
    """Return the URI of the file ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ConfigurationError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return (
        f"{tokenizer_dir}/{name}"
        if "://" in tokenizer_dir
        else f"file:{os.path.abspath(tokenizer_dir)}/{name}"
    )


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file. Its contents are shipped with the tasks, so executors need no local copy."""
    return FileSystem(spark, path).read(path)


class WordCache:
    """Bounded cache of token ids by word. ``encode_words`` maps binary words to lists of token ids."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.Array:
        """Return each text's token ids, given the text bytes, text offsets and a mask of additional word starts."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_indices, words = factorize(numpy_to_binary(data, boundaries))
        token_ids, word_offsets = list_array_to_numpy(
            self._ids_of(words).take(word_indices)
        )
        while (
            len(self._words) > _MAX_WORDS
            or self._words.nbytes + self._ids.nbytes > _MAX_BYTES
        ):
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return numpy_to_list_array(
            token_ids, word_offsets[np.searchsorted(boundaries, offsets)]
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding and storing any cache misses."""
        # Build the hash table from the input words, since the cache is the larger side.
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(len(words)).to_numpy()
        )
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[input_indices] = np.arange(len(input_indices))
        if len(miss_indices := np.flatnonzero(cache_indices[:-1] < 0)):
            cache_indices[miss_indices] = len(input_indices) + np.arange(
                len(miss_indices)
            )
            new_words = words.take(miss_indices)
            self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices[:-1])
