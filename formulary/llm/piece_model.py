"""Load the vocabulary from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

SPACE_MARK = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID = 41
_END_ID = 42
_UNKNOWN_SURFACE = 44
_BPE = 2
_CHARACTER_MAP = 2
_ADD_SPACE = 3
_COLLAPSE_SPACES = 4
_MARK_SPACES = 5


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary with byte fallback. Pieces use plain spaces instead of ``SPACE_MARK``."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: dict[int, int]
    surfaces: list[bytes]
    """Decoded bytes for each token ID."""
    begin_id: int
    end_id: int
    adds_space: bool
    """Whether a space is prepended to non-empty text."""

    @classmethod
    def read(cls, path: str | Path) -> Self:
        """Read a model file, raising ``ValueError`` if this package cannot reproduce the model's output exactly."""
        fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        if (
            trainer.get(_MODEL_TYPE) != _BPE
            or not trainer.get(_BYTE_FALLBACK)
            or trainer.get(_SPACE_AS_SUFFIX)
        ):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and leading spaces"
            )
        has_character_map = normalizer.get(_CHARACTER_MAP) or denormalizer.get(
            _CHARACTER_MAP
        )
        if (
            has_character_map
            or normalizer.get(_COLLAPSE_SPACES, True)
            or not normalizer.get(_MARK_SPACES, True)
        ):
            raise ValueError(f"{path} normalises text, which is not supported")

        ids, scores, byte_ids, surfaces = {}, {}, {}, []
        for piece_id, piece in enumerate(
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ):
            text = piece[_TEXT].decode().replace(SPACE_MARK, " ")
            piece_type = piece.get(_KIND, _NORMAL)
            if piece_type == _NORMAL:
                ids[text], scores[text] = (
                    piece_id,
                    struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0],
                )
                surfaces.append(text.encode())
            elif piece_type == _BYTE:
                surfaces.append(
                    bytes.fromhex(text.removeprefix("<0x").removesuffix(">"))
                )
                byte_ids[surfaces[-1][0]] = piece_id
            elif piece_type in (_UNKNOWN, _CONTROL):
                surfaces.append(
                    b""
                    if piece_type == _CONTROL
                    else trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
                )
            else:
                raise ValueError(
                    f"{path} has user-defined or unused pieces, which are not supported"
                )
        bos_eos_ids = trainer.get(_BEGIN_ID, 1), trainer.get(_END_ID, 2)
        return cls(
            ids,
            scores,
            byte_ids,
            surfaces,
            *bos_eos_ids,
            bool(normalizer.get(_ADD_SPACE, True)),
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a protobuf message. Values are integers or raw bytes."""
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
    value, shift = 0, 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
