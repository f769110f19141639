"""Parse the fields needed for encoding and decoding from a SentencePiece protobuf model file."""

from __future__ import annotations

import struct
from collections import defaultdict
from typing import NamedTuple

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    pieces: list[Piece]
    is_bpe: bool
    adds_prefix: bool
    squeezes_spaces: bool
    has_bytes: bool
    rewrites: bytes

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a unigram or BPE model. Raise ``ValueError`` if its ids cannot be reproduced exactly."""
        model = _fields(content)
        trainer, normalizer = (
            _last_field_values(b"".join(model[field_number])) for field_number in (2, 3)
        )
        pieces = [
            Piece(
                fields[1].decode(),
                *struct.unpack("<f", fields.get(2, bytes(4))),
                fields.get(3, NORMAL),
            )
            for fields in map(_last_field_values, model[1])
        ]
        n_byte_pieces = sum(piece.kind == BYTE for piece in pieces)
        unsupported = {
            "a word or character model": trainer.get(3, _UNIGRAM)
            not in (_UNIGRAM, _BPE),
            "incomplete byte fallback": n_byte_pieces != 256 * trainer.get(35, False),
            "user-defined or unused pieces": any(
                p.kind not in (NORMAL, UNKNOWN, CONTROL, BYTE) for p in pieces
            ),
            "unescaped or trailing space marks": trainer.get(24)
            or not normalizer.get(5, True),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"The model is not supported: {', '.join(reasons)}")
        return cls(
            pieces,
            is_bpe=trainer.get(3) == _BPE,
            adds_prefix=bool(normalizer.get(3, True)),
            squeezes_spaces=bool(normalizer.get(4, True)),
            has_bytes=n_byte_pieces > 0,
            rewrites=normalizer.get(2, b""),
        )


def _last_field_values(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _fields(message: bytes) -> dict[int, list]:
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag % 8 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag % 8 == 2
                else (4 if tag % 8 == 5 else 8, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[tag // 8].append(value)
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
