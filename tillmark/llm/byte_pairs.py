"""Byte-level BPE using the ``tokenizers`` library, with a cache so each distinct word is encoded only once."""

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from tillmark.llm.arrays import binary_to_numpy, numpy_to_list_array, lengths_to_offsets
from tillmark.llm.word_cache import WordCache

_WORDS_PER_CALL = 1000
# Every non-ASCII whitespace character has one of these as the second-to-last byte of its UTF-8 encoding.
_UNICODE_SPACE_BYTES = (0xC2, 0x9A, 0xA0, 0x80, 0x81)
_PUNCTUATION_BYTES = b'\n!"),.:;?'


class TextEncoder:
    """Encode an Arrow array of texts to the same token IDs as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: bytes):
        self._tokenizer = tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = tokenizer.get_added_tokens_decoder()
        byte_lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self.vocabulary_size = max(byte_lengths) + 1
        self._token_bytes = np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(self.vocabulary_size)]
        )
        added_token_bytes = "".join(
            token.content for token in added_tokens.values()
        ).encode()
        self._is_mark = np.isin(
            np.arange(256),
            [byte for byte in _PUNCTUATION_BYTES if byte not in added_token_bytes],
        )
        pre_tokenizer = tokenizer.pre_tokenizer
        supports_word_cache = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or " " in token.content
                for token in added_tokens.values()
            )
        )
        self._cache = WordCache(self._encode_words) if supports_word_cache else None

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token IDs for each text. Null texts produce empty lists."""
        if self._cache is None:
            return pa.array(
                [self._ids(text or "") for text in texts.to_pylist()],
                pa.list_(pa.int32()),
            )
        # The byte-level pre-tokenizer always splits before a space that follows a non-whitespace character.
        data, offsets = binary_to_numpy(texts)
        space_indices = 2 + np.flatnonzero(
            (data[2:] == ord(" ")) & (data[1:-1] > ord(" "))
        )
        is_word_start = np.zeros(len(data), bool)
        is_word_start[space_indices] = ~np.isin(
            data[space_indices - 2], _UNICODE_SPACE_BYTES
        )
        # It also splits between a letter and punctuation, so cached words are reusable regardless of trailing punctuation.
        is_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
        word_ends = 1 + np.flatnonzero(
            is_letter & (data[1:] <= max(_PUNCTUATION_BYTES)) & (data[1:] != ord(" "))
        )
        is_word_start[word_ends] = self._is_mark[data[word_ends]]
        return self._cache.encode(data, offsets, is_word_start)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        strings = words.view(pa.large_string())
        batches = (
            strings[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        encoded = (
            self._ids(batch.to_numpy(zero_copy_only=False).tolist())
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return numpy_to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), binary_to_numpy(words)[1]
            ),
        )

    def _ids(self, text: str | list[str]) -> list[int]:
        options = {
            "is_pretokenized": isinstance(text, list),
            "add_special_tokens": False,
        }
        return self._tokenizer.encode_batch_fast([text], **options)[0].ids


@lru_cache(maxsize=1)
def text_encoder(definition: bytes) -> TextEncoder:
    """Return an encoder cached per Python worker, so its word cache is reused across tasks."""
    return TextEncoder(definition)
