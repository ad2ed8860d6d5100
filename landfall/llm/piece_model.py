"""Load the vocabulary from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# SentencePiece's whitespace marker.
SPACE_MARK = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID, _END_ID, _UNKNOWN_TEXT = 41, 42, 44
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_TRIMS_SPACES = 4
_MARKS_SPACES = 5
_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A byte-pair encoding (BPE) model, with whitespace markers replaced by plain spaces.

    ``ids`` and ``scores`` cover the mergeable pieces, ``byte_ids`` provides the byte fallback for
    out-of-vocabulary characters, and ``surfaces[id]`` holds the decoded bytes of a token id.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    begin_id: int
    end_id: int
    adds_space: bool


def load_piece_model(path: str | Path) -> PieceModel:
    """Load a local model file. Executors receive the vocabulary with their tasks.

    The model must use BPE with byte fallback, no text normalization and no user-defined pieces.
    Unsupported models raise ``ValueError`` rather than producing subtly incorrect token ids.
    """
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    pieces = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    trainer, normalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(n, b"")))
        for n in (_TRAINER, _NORMALIZER)
    )
    _check_supported(
        trainer, normalizer, {piece.get(_TYPE, _NORMAL) for piece in pieces}
    )

    ids, scores, byte_ids, surfaces = {}, {}, {}, []
    for token_id, piece in enumerate(pieces):
        text = piece[_TEXT].decode().replace(SPACE_MARK, " ")
        piece_type = piece.get(_TYPE, _NORMAL)
        if piece_type == _NORMAL:
            ids[text] = token_id
            [scores[text]] = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
            surfaces.append(text.encode())
        elif piece_type == _BYTE:
            surfaces.append(bytes.fromhex(text[3:5]))
            byte_ids[surfaces[-1][0]] = token_id
        elif piece_type == _UNKNOWN:
            surfaces.append(trainer.get(_UNKNOWN_TEXT, " ⁇ ".encode()))
        else:
            surfaces.append(b"")
    return PieceModel(
        ids,
        scores,
        [byte_ids[byte] for byte in range(256)],
        surfaces,
        begin_id=trainer.get(_BEGIN_ID, 1),
        end_id=trainer.get(_END_ID, 2),
        adds_space=bool(normalizer.get(_ADDS_SPACE, True)),
    )


def _check_supported(trainer: dict, normalizer: dict, piece_types: set[int]) -> None:
    requirements = {
        "be byte-pair": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
        "fall back on bytes": trainer.get(_BYTE_FALLBACK),
        "put spaces before words": not trainer.get(_SPACE_AS_SUFFIX),
        "leave characters as they are": not normalizer.get(_CHARACTER_MAP),
        "keep all spaces": not normalizer.get(_TRIMS_SPACES, True),
        "mark spaces": normalizer.get(_MARKS_SPACES, True),
        "have no user-defined pieces": piece_types
        <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the model must {' and '.join(unmet)}")


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
