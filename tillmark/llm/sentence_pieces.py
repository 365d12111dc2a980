"""Encode and decode documents with a SentencePiece model in one scan, without the SentencePiece library."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillmark.llm.arrays import (
    numpy_to_binary,
    binary_to_numpy,
    numpy_to_list_array,
    lengths_to_offsets,
    segment_sums,
)
from tillmark.llm.piece_model import (
    SPACE_MARK,
    PieceType,
    Piece,
    PieceModel,
    parse_piece_model,
)
from tillmark.llm.tasks import MEGABYTE, Columns, blocks, map_partitions
from tillmark.llm.viterbi import Lattice, to_code_points
from tillmark.llm.word_cache import WordCache, read_tokenizer

_SPACE = ord(" ")
# The text that SentencePiece outputs for the unknown piece.
_UNKNOWN_TEXT = " ⁇ "


def encode_documents(
    docs: DataFrame, model_path: str, verify: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens`` and the same ``ids`` that SentencePiece produces.

    ``verify`` decodes the ids and adds ``round_trip``, which is false where encoding is lossy: a space mark (U+2581)
    in the text, extra spaces if the model collapses them, or unknown characters if it has no byte fallback.
    Null and empty texts produce no ids, and invalid UTF-8 is treated as U+FFFD. Duplicate rows and rows with a
    null id are encoded normally. Other columns are ignored.
    """
    model_bytes = read_tokenizer(docs.sparkSession, model_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        codec = PieceCodec(parse_piece_model(model_bytes))
        cache = WordCache(codec.encode_words)
        for block in blocks(batches, 2 * MEGABYTE):
            texts = block["text"].fill_null("")
            ids = codec.encode(texts, cache)
            checks = (
                {
                    "round_trip": pc.equal(
                        codec.decode(ids), texts.cast(pa.large_binary())
                    )
                }
                if verify
                else {}
            )
            yield {
                "doc_id": block["doc_id"],
                "n_tokens": pc.list_value_length(ids),
                "ids": ids,
                **checks,
            }

    return map_partitions(
        docs.selectExpr("bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"),
        encode_partition,
        "doc_id long, n_tokens long, ids array<int>"
        + (", round_trip boolean" if verify else ""),
    )


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Null lists and control pieces decode to empty text. Null or out-of-range ids map to the unknown piece, and
    byte pieces that do not form valid UTF-8 become U+FFFD.
    """
    model_bytes = read_tokenizer(encoded.sparkSession, model_path)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        codec = PieceCodec(parse_piece_model(model_bytes))
        return (
            {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            for batch in batches
        )

    id_lists = encoded.selectExpr("bigint(doc_id) AS doc_id", "ids")
    decoded = map_partitions(id_lists, decode_partition, "doc_id long, text binary")
    return decoded.selectExpr("doc_id", "make_valid_utf8(string(text)) AS text")


class PieceCodec:
    """Encodes an Arrow array of texts as lists of piece ids and decodes them back to UTF-8."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._lattice = Lattice(model)
        self._surfaces = pa.array(map(_surface_bytes, model.pieces), pa.binary())
        self._opens_word = np.array(
            [
                piece.kind == PieceType.NORMAL and piece.text[0] == " "
                for piece in model.pieces
            ]
        )
        self._byte_pieces = np.array(
            sorted(
                model.ids_of(PieceType.BYTE),
                key=lambda piece_id: model.pieces[piece_id].text,
            )
        )

    def encode(self, texts: pa.Array, cache: WordCache | None = None) -> pa.Array:
        """Encode texts as lists of piece ids. Pass a ``cache`` to reuse :meth:`encode_words` results across calls."""
        if self._model.squeeze_spaces:
            texts = pc.utf8_trim(pc.replace_substring_regex(texts, "  +", " "), " ")
        data, offsets = binary_to_numpy(pc.replace_substring(texts, SPACE_MARK, " "))
        if self._model.dummy_prefix:
            has_text = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][has_text], _SPACE)
            offsets = offsets + lengths_to_offsets(has_text)
        is_word_start = data == _SPACE
        is_word_start[1:] &= data[:-1] != _SPACE
        return (cache or WordCache(self.encode_words)).encode(
            data, offsets, is_word_start
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._lattice.unknown
        )
        data, piece_offsets = binary_to_numpy(self._surfaces.take(ids))
        offsets = piece_offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        if not (self._model.dummy_prefix or self._model.squeeze_spaces):
            return numpy_to_binary(data, offsets)
        has_prefix = np.diff(offsets) > 0
        first_pieces = (
            np.searchsorted(piece_offsets, offsets[:-1][has_prefix], side="right") - 1
        )
        has_prefix[np.flatnonzero(has_prefix)] = self._opens_word[ids[first_pieces]]
        return numpy_to_binary(
            np.delete(data, offsets[:-1][has_prefix]),
            offsets - lengths_to_offsets(has_prefix),
        )

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode individual words, each including its leading spaces, as lists of piece ids."""
        data, offsets = binary_to_numpy(words)
        lead_bytes = np.flatnonzero(data >> 6 != 2)
        word_starts = np.searchsorted(lead_bytes, offsets)
        pieces = self._lattice.segment(
            to_code_points(data.tobytes().decode()), word_starts
        )
        is_unknown = pieces == self._lattice.unknown
        ids = np.full(len(data), -1, np.int32)
        ids[lead_bytes] = pieces
        if len(self._byte_pieces):
            is_unknown_byte = np.repeat(
                is_unknown, np.diff(lead_bytes, append=len(data))
            )
            ids[is_unknown_byte] = self._byte_pieces[data[is_unknown_byte]]
        else:
            is_consecutive_unknown = is_unknown & np.roll(is_unknown, 1)
            is_consecutive_unknown[word_starts[:-1]] = False
            ids[lead_bytes[is_consecutive_unknown]] = -1
        return numpy_to_list_array(
            ids[ids >= 0], lengths_to_offsets(segment_sums(ids >= 0, offsets))
        )


def _surface_bytes(piece: Piece) -> bytes:
    match piece.kind:
        case PieceType.BYTE:
            return bytes([int(piece.text.strip("<>"), 16)])
        case PieceType.UNKNOWN:
            return _UNKNOWN_TEXT.encode()
        case PieceType.CONTROL:
            return b""
    return piece.text.encode()
