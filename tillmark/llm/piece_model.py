"""Parse the pieces, scores and settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple

# Field numbers in SentencePiece's protobuf messages: ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
# Enum values of TrainerSpec.model_type.
_UNIGRAM, _BPE = 1, 2

SPACE_MARK = "▁"


class PieceType(IntEnum):
    """Piece types, with the enum values used in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry, with whitespace markers replaced by plain spaces."""

    text: str
    score: float
    kind: PieceType


class PieceModel(NamedTuple):
    """Pieces indexed by id, plus whitespace settings. Scores rank merges if ``is_bpe``, else are log probabilities."""

    pieces: list[Piece]
    is_bpe: bool
    dummy_prefix: bool
    squeeze_spaces: bool

    def ids_of(self, piece_type: PieceType) -> list[int]:
        return [
            piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == piece_type
        ]


def parse_piece_model(content: bytes) -> PieceModel:
    """Parse a unigram or BPE model. Raise ``ValueError`` for unsupported features that would encode incorrectly."""
    fields = list(_fields(content))
    trainer, normaliser = (
        dict(_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALISER)
    )
    pieces = [
        _parse_piece(dict(_fields(value)))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    unsupported = {
        "word or character models": trainer.get(_ALGORITHM, _UNIGRAM)
        not in (_UNIGRAM, _BPE),
        "normalisation rules": normaliser.get(_CHARACTER_MAP),
        "user-defined or unused pieces": any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ),
        "pieces that span words": trainer.get(_SPACE_AS_SUFFIX)
        or any(" " in p.text.lstrip(" ") for p in pieces),
    }
    if any(unsupported.values()):
        raise ValueError(
            f"not supported: {', '.join(name for name, used in unsupported.items() if used)}"
        )
    whitespace_flags = (
        bool(normaliser.get(setting, True))
        for setting in (_DUMMY_PREFIX, _SQUEEZE_SPACES)
    )
    return PieceModel(pieces, trainer.get(_ALGORITHM) == _BPE, *whitespace_flags)


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode().replace(SPACE_MARK, " "),
        score,
        PieceType(fields.get(_KIND, PieceType.NORMAL)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] >= 0x80:
        value = value | (message[offset] - 0x80) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
