"""Test encoding and decoding against the SentencePiece library."""

import random
import struct
from itertools import product

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import documents, edge_case_rows
from tillmark.llm.piece_model import PieceType, parse_piece_model
from tillmark.llm.queries import PIECE_MODEL
from tillmark.llm.sentence_pieces import PieceCodec, decode_documents, encode_documents
from tillmark.llm.word_cache import read_tokenizer, get_tokenizer_path


@pytest.fixture(scope="module")
def content(spark):
    return read_tokenizer(spark, get_tokenizer_path(PIECE_MODEL))


def message(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_unigram_model(normaliser):
    """Serialise a model with all pieces of up to three letters of a small alphabet, and scores that sum exactly."""
    rng = random.Random(0)
    texts = [
        "▁",
        *(
            prefix + "".join(word)
            for n in (1, 2, 3)
            for word in product("abé", repeat=n)
            for prefix in ("", "▁")
        ),
    ]
    pieces = [
        ("<unk>", 0, PieceType.UNKNOWN),
        *((text, -rng.randrange(64, 640) / 64, PieceType.NORMAL) for text in texts),
    ]
    encoded = (
        message(1, text.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, kind)
        for text, score, kind in pieces
    )
    return b"".join(message(1, piece) for piece in encoded) + message(3, normaliser)


def assert_matches_sentencepiece(model_proto, texts):
    reference = SentencePieceProcessor(model_proto=model_proto)
    codec = PieceCodec(parse_piece_model(model_proto))
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert [text.decode() for text in codec.decode(ids).to_pylist()] == list(
        map(reference.decode, ids.to_pylist())
    )


def test_bpe_model_matches_sentencepiece(content):
    rng = random.Random(1)
    pieces = [
        piece.text
        for piece in parse_piece_model(content).pieces
        if piece.kind == PieceType.NORMAL
    ]
    concatenated = [
        "".join(rng.choices(pieces, k=12)).replace(" ", rng.choice(["", " "]))
        for _ in range(4000)
    ]
    runs = [
        "".join(rng.choice("ae =-.\n𠀀") * rng.randint(1, 40) for _ in range(5))
        for _ in range(500)
    ]
    assert_matches_sentencepiece(content, concatenated + runs)


@pytest.mark.parametrize(
    "normaliser",
    [b"", b"\x20\x00", b"\x18\x00\x20\x00"],
    ids=["squeezed", "exact", "bare"],
)
def test_unigram_model_matches_sentencepiece(normaliser):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("abé x", [5, 5, 5, 3, 1], k=rng.randrange(40)))
        for _ in range(2000)
    ]
    assert_matches_sentencepiece(build_unigram_model(normaliser), texts)


def test_very_long_words_match_sentencepiece(content):
    rng = random.Random(3)
    runs = ["a" * 200_001, " " * 20_000 + "x", "=" * 8193 + "-" * 9000, "ha" * 10_000]
    long_words = [
        "".join(rng.choices("acgt", k=length))
        for length in [50_000, *range(1000, 1200, 4)]
    ]
    assert_matches_sentencepiece(content, runs + long_words)
    assert_matches_sentencepiece(
        build_unigram_model(b""),
        ["".join(rng.choices("abé", k=20_000)), "a" * 9000, "ab"],
    )


def test_rejects_model_with_normalisation_rules():
    with pytest.raises(ValueError, match="normalisation rules"):
        parse_piece_model(build_unigram_model(message(2, b"rules")))


def test_edge_case_rows_round_trip(spark, content):
    rows = [*edge_case_rows(), (1, "a ▁mark")]
    path = get_tokenizer_path(PIECE_MODEL)
    encoded_df = encode_documents(documents(spark, rows), path, verify=True)
    expected = SentencePieceProcessor(model_proto=content).encode(
        [text or "" for _, text in rows]
    )
    assert encoded_df.collect() == [
        (row[0], len(ids), ids, row[0] != 1) for row, ids in zip(rows, expected)
    ]
    assert decode_documents(encoded_df, path).collect() == [
        (n, (text or "").replace("▁", " ")) for n, text in rows
    ]


def test_decode_handles_null_special_and_invalid_ids(spark):
    id_lists = [None, [], [1, 264, 2], [None, 32_000], [3 + 0xC3]]
    encoded_df = spark.createDataFrame(
        enumerate(id_lists), "doc_id long, ids array<int>"
    ).coalesce(1)
    texts = [
        row.text
        for row in decode_documents(
            encoded_df, get_tokenizer_path(PIECE_MODEL)
        ).collect()
    ]
    assert texts == ["", "", "a", " ⁇  ⁇ ", "\ufffd"]
