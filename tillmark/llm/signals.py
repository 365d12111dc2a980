"""Surface-level text statistics used by both the quality rules and the quality model."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmark.llm.arrays import (
    binary_to_numpy,
    factorize,
    offsets_to_segment_ids,
    segment_sums,
    is_run_start,
)
from tillmark.llm.words import split_words

# UTF-8 byte classes. If a byte is listed in more than one class, the last one takes precedence.
_BYTE_CLASSES = {
    "n_controls": range(0x80),
    "n_spaces": b" \t\n\v\f\r",
    "n_lower": string.ascii_lowercase.encode(),
    "n_upper": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_symbols": b"#*$%&|<>",
    "n_stops": b".?",
    "n_exclamations": b"!",
    "n_continuation_bytes": range(0x80, 0xC0),
    "n_non_ascii": range(0xC0, 0x100),
}
_SHORT_WORD_BYTES = 3


def count_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return per-text character, word and line counts, keyed by signal name. Null texts are treated as empty."""
    return {**_character_counts(texts), **_word_counts(texts), **_line_counts(texts)}


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, byte_values in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(byte_values)] = class_id
    data, offsets = binary_to_numpy(texts)
    bins = np.repeat(np.arange(len(texts)) * len(_BYTE_CLASSES), np.diff(offsets))
    bins += byte_to_class[data]
    histogram = np.bincount(bins, minlength=len(texts) * len(_BYTE_CLASSES)).reshape(
        len(texts), len(_BYTE_CLASSES)
    )
    counts = dict(zip(_BYTE_CLASSES, histogram.T))
    return {
        **counts,
        "word_chars": np.diff(offsets)
        - counts["n_spaces"]
        - counts["n_continuation_bytes"],
    }


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    word_ids, offsets, vocabulary = split_words(texts)
    # A term is a (text, word) pair, so matching term n-grams always belong to the same text.
    terms, term_keys = factorize(offsets_to_segment_ids(offsets) << 32 | word_ids)
    term_text_ids = term_keys.to_numpy() >> 32
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, term_text_ids, np.bincount(terms))

    bigrams, _ = factorize(terms[:-1] << 32 | terms[1:])
    trigrams, _ = factorize(bigrams[:-1] << 32 | terms[2:])
    repeat_starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    in_repeated_trigram = np.zeros(len(word_ids), bool)
    for i in range(3):
        in_repeated_trigram[repeat_starts + i] = True

    is_short = pc.binary_length(vocabulary).to_numpy() <= _SHORT_WORD_BYTES
    return {
        "n_words": np.diff(offsets),
        "n_distinct_words": np.bincount(term_text_ids, minlength=len(texts)),
        "n_top_word": top_word_counts,
        "n_short_words": segment_sums(is_short[word_ids], offsets),
        "n_doubled_words": segment_sums(~is_run_start(terms), offsets),
        "n_repeat_words": segment_sums(in_repeated_trigram, offsets),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    is_non_blank = (
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.flatten())).to_numpy() > 0
    )
    line_text_ids = offsets_to_segment_ids(lines.offsets.to_numpy())[is_non_blank]
    distinct_keys = np.unique(
        line_text_ids << 32 | factorize(lines.flatten())[0][is_non_blank]
    )
    n_lines = np.bincount(line_text_ids, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(distinct_keys >> 32, minlength=len(texts)),
    }
