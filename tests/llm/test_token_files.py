"""Lossless round-trip tests for token files and the range coder."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import texts_by_id, documents, edge_case_rows, random_text
from tillmark.errors import DataQualityError
from tillmark.llm import word_cache
from tillmark.llm.byte_pairs import TextEncoder
from tillmark.llm.queries import BYTE_PAIR_MODEL
from tillmark.llm.range_coder import MAX_VOCABULARY, decode_ids, encode_ids
from tillmark.llm.token_files import (
    pack_block,
    read_token_files,
    unpack_block,
    write_token_files,
)
from tillmark.llm.word_cache import read_tokenizer, get_tokenizer_path


def bits_per_id(ids, vocabulary_size):
    lane_sizes, words = encode_ids(ids, vocabulary_size)
    assert np.array_equal(decode_ids(lane_sizes, words, len(ids), vocabulary_size), ids)
    return 32 * len(words) / len(ids)


@pytest.mark.parametrize("n_ids", [1, 511, 513, 40_000])
@pytest.mark.parametrize("vocabulary_size", [1, 50_257, MAX_VOCABULARY])
def test_range_coder_round_trip(n_ids, vocabulary_size):
    assert (
        bits_per_id(
            np.random.default_rng(0).integers(vocabulary_size, size=n_ids),
            vocabulary_size,
        )
        <= 64
    )
    assert bits_per_id(np.full(n_ids, vocabulary_size - 1), vocabulary_size) <= 64


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(1)
    assert bits_per_id(rng.integers(16, size=200_000), 50_000) < 4.4
    assert bits_per_id(np.resize(rng.permutation(1021), 200_000), 50_000) < 1
    # Each ID has about 40 successors in this cycle, but almost every bigram has only one.
    assert bits_per_id(np.resize(rng.integers(256, size=10_007), 200_000), 50_000) < 3.5


def test_unpack_block_detects_truncation_and_corruption():
    block = pack_block(np.array([7]), np.array([30]), np.arange(30), 100)
    assert [part.tolist() for part in unpack_block(block)] == [
        [7],
        [30],
        list(range(30)),
    ]
    for corrupted in [
        block[:-1],
        *(
            block[:n] + bytes([block[n] ^ 1]) + block[n + 1 :]
            for n in range(len(block))
        ),
    ]:
        with pytest.raises(DataQualityError):
            unpack_block(corrupted)


@pytest.mark.parametrize("name", [BYTE_PAIR_MODEL, "word_bpe_49k.json"])
def test_word_cache_preserves_token_ids(spark, monkeypatch, name):
    monkeypatch.setattr(word_cache, "_MAX_WORDS", 300)
    rng = random.Random(2)
    tokenizer_json = read_tokenizer(spark, get_tokenizer_path(name))
    parts = [
        *"  ab1.é梦😀\n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    reference = Tokenizer.from_buffer(tokenizer_json)
    encoder = TextEncoder(tokenizer_json)
    for _ in range(5):
        texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(800)]
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_token_files_store_all_documents_in_doc_id_order(cluster_spark, tmp_path):
    rng = random.Random(3)
    path = get_tokenizer_path(BYTE_PAIR_MODEL)
    rows = [
        (n, random_text(rng, 40)) for n in rng.sample(range(1000), 200)
    ] + edge_case_rows()
    output_dir = tmp_path / "token files"
    write_token_files(
        documents(cluster_spark, rows), str(output_dir), path, block_bytes=4000
    )
    assert len(list(output_dir.glob("*.tokens"))) > 1
    (output_dir / "0000000-left-by-a-lost-task.tokens").write_bytes(b"TMK1")

    reference = Tokenizer.from_buffer(read_tokenizer(cluster_spark, path))
    expected = []
    offset = 0
    for doc_id, text in texts_by_id(rows).items():
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        )
        offset += len(ids)
    assert (
        sorted(read_token_files(cluster_spark, str(output_dir)).collect()) == expected
    )


def test_word_is_encoded_once_regardless_of_trailing_punctuation(spark, monkeypatch):
    tokenizer_json = read_tokenizer(spark, get_tokenizer_path(BYTE_PAIR_MODEL))
    cache_misses = []
    reference = Tokenizer.from_buffer(tokenizer_json)
    encoder = TextEncoder(tokenizer_json)
    monkeypatch.setattr(
        encoder,
        "_ids",
        lambda words, encode=encoder._ids: cache_misses.extend(words) or encode(words),
    )
    for text in (
        "One word, a word. A word?!",
        "One word\n\nA word; it's (a word) 'll: word...",
    ):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            reference.encode(text, add_special_tokens=False).ids
        ]
    assert [word for word in cache_misses if "word" in word] == [" word"]
