"""Read the vocabulary and options from a SentencePiece model file."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary indexed by token id. Normal pieces use a literal space for `SPACE_MARK`."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    algorithm: int
    adds_leading_space: bool
    trims_spaces: bool

    def ids_of(self, kind: int) -> dict[str, int]:
        return {
            piece: id_
            for id_, piece in enumerate(self.pieces)
            if self.kinds[id_] == kind
        }


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a model from a local file, defaulting to `DEFAULT_MODEL_FILE` in `$TOKENIZER_DIR`.

    Only the client reads the file. Tasks receive the vocabulary in their serialized closure.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    return parse_piece_model(Path(path).read_bytes())


def parse_piece_model(data: bytes) -> PieceModel:
    """Parse a serialized model, raising ValueError if it uses unsupported features."""
    entries = [
        dict(_iter_protobuf_fields(value))
        for number, value in _iter_protobuf_fields(data)
        if number == 1
    ]
    sections = dict(_iter_protobuf_fields(data))
    trainer, normalizer = (
        dict(_iter_protobuf_fields(sections.get(number, b""))) for number in (2, 3)
    )
    kinds = tuple(entry.get(3, NORMAL) for entry in entries)
    pieces = tuple(entry[1].decode().replace(SPACE_MARK, " ") for entry in entries)
    vocab = {piece for piece, kind in zip(pieces, kinds) if kind == NORMAL}
    unsupported = {
        "is neither unigram nor BPE": trainer.get(3, UNIGRAM) not in (UNIGRAM, BPE),
        "puts spaces at the ends of words": trainer.get(24, False),
        "has normalization rules": normalizer.get(2, b""),
        "doesn't mark spaces": not normalizer.get(5, True),
        "has user-defined or unused pieces": {USER_DEFINED, UNUSED} & set(kinds),
        "merges characters that it lacks": trainer.get(3) == BPE
        and set("".join(vocab)) - vocab,
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"This SentencePiece model {' and '.join(reasons)}.")
    return PieceModel(
        pieces=pieces,
        scores=tuple(
            struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
        ),
        kinds=kinds,
        algorithm=trainer.get(3, UNIGRAM),
        adds_leading_space=bool(normalizer.get(3, True)),
        trims_spaces=bool(normalizer.get(4, True)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, raw value) pairs from a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
