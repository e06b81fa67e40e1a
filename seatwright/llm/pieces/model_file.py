"""Reading a SentencePiece model, which is a protocol buffer message."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass

# Model type and piece type enum values from the published protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

# Appending this to a model disables its character map, dummy prefix and whitespace removal.
IDENTITY_NORMALIZER_SPEC = bytes.fromhex("1a06 1200 1800 2000")

# Protobuf wire types, and the byte sizes of the fixed-width ones.
_VARINT, _LENGTH_PREFIXED = 0, 2
_FIXED_WIRE_TYPE_SIZES = {1: 8, 5: 4}


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("Not a SentencePiece model: a number doesn't end.")


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values keyed by field number."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            size = _FIXED_WIRE_TYPE_SIZES.get(wire_type)
            if wire_type == _LENGTH_PREFIXED:
                size, offset = _read_varint(message, offset)
            if size is None or offset + size > len(message):
                raise ValueError("Not a SentencePiece model: a field is malformed.")
            value = message[offset : offset + size]
            offset = offset + size
        fields[number].append(value)
    return fields


def _parse_singular_fields(*messages: bytes) -> dict[int, int | bytes]:
    return {
        number: values[-1] for number, values in _fields(b"".join(messages)).items()
    }


@dataclass(frozen=True)
class PieceModel:
    """A model's vocabulary and encoding settings. The three lists are indexed by piece id."""

    pieces: list[str]
    scores: list[float]
    types: list[int]
    model_type: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_whitespace: bool

    @classmethod
    def parse(cls, model_proto: bytes) -> PieceModel:
        """Parse a unigram or BPE model, raising ``ValueError`` for unsupported options."""
        fields = _fields(model_proto)
        pieces = [_parse_singular_fields(piece) for piece in fields[1]]
        trainer, normalizer, denormalizer = (
            _parse_singular_fields(*fields[n]) for n in (2, 3, 5)
        )
        model = cls(
            pieces=[piece[1].decode() for piece in pieces],
            scores=[struct.unpack("<f", piece.get(2, bytes(4)))[0] for piece in pieces],
            types=[piece.get(3, NORMAL) for piece in pieces],
            model_type=trainer.get(3, UNIGRAM),
            byte_fallback=bool(trainer.get(35, False)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(2, b""),
            add_dummy_prefix=bool(normalizer.get(3, True)),
            remove_extra_whitespace=bool(normalizer.get(4, True)),
        )
        unsupported = {
            "no unknown piece": UNKNOWN not in model.types,
            "word or character segmentation": model.model_type not in (UNIGRAM, BPE),
            "white space as a suffix": trainer.get(24, False),
            "unescaped white space": not normalizer.get(5, True),
            "denormalization rules": denormalizer.get(2),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"Unsupported SentencePiece model: {', '.join(reasons)}.")
        return model

    def of_type(self, *types: int) -> dict[str, int]:
        """Return a piece-to-id mapping for pieces of the given types."""
        return {
            piece: i for i, piece in enumerate(self.pieces) if self.types[i] in types
        }
