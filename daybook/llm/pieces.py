"""SentencePiece encoding and decoding of whole texts, without a shuffle.

Each task splits a batch of texts into words and tokenizes each distinct word once, using the
suffix-array matching in `piece_lattice`. Token ids match those of the SentencePiece library.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import (
    Kernel,
    map_arrays,
    lengths_to_offsets,
    iter_slices,
    to_struct_array,
    get_utf8_buffers,
)
from daybook.llm.columns import with_struct_fields
from daybook.llm.piece_lattice import Segmenter
from daybook.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)

# Bytes of text split into words per batch. Larger batches gain more from deduplicating words.
BATCH_BYTES = 8 << 20
# Maximum bytes of distinct words indexed by one suffix array.
INDEX_BYTES = 1 << 20
UNKNOWN_TEXT = " ⁇ "


def encode_pieces(
    df: DataFrame, model: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip` (whether the ids decode to the original text).

    Null text yields null in all three columns, and empty text yields no ids. Encoding is
    deterministic and never truncates. Control strings such as `</s>` are treated as plain text. As
    in SentencePiece, a literal space marker (U+2581) is read as a space, so it doesn't round-trip.
    """

    def create_kernel() -> Kernel:
        codec = PieceCodec(model)

        def encode(texts: pa.Array) -> pa.Array:
            ids = codec.encode(pc.replace_substring(texts, SPACE_MARK, " "))
            return to_struct_array(
                token_ids=ids,
                n_tokens=pc.list_value_length(ids).cast(pa.int64()),
                round_trip=pc.equal(codec.decode(ids), texts),
            )

        return encode

    schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    return with_struct_fields(
        df, map_arrays(F.col(text_col), schema, create_kernel, BATCH_BYTES)
    )


def decode_pieces(
    df: DataFrame,
    model: PieceModel,
    token_ids_col: str = "token_ids",
    into: str = "text",
) -> DataFrame:
    """Decode `token_ids_col` to text and store it in the column named by `into`.

    A null array yields null and an empty array yields an empty string. Control ids are skipped,
    null or out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 becomes U+FFFD.
    """
    decoded = map_arrays(
        F.col(token_ids_col), "string", lambda: PieceCodec(model).decode
    )
    return df.withColumn(into, decoded)


class PieceCodec:
    """Encodes and decodes Arrow arrays within one task."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._splits_at_spaces = not any(
            " " in piece.lstrip(" ") for piece in model.ids_of(NORMAL)
        )
        surfaces = list(map(_piece_to_bytes, model.pieces, model.kinds))
        # The second half of the lookup table holds each piece's start-of-text surface form.
        initial_surfaces = [
            (
                surface.removeprefix(b" ")
                if kind == NORMAL and model.adds_leading_space
                else surface
            )
            for surface, kind in zip(surfaces, model.kinds)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.binary())
        self._is_control = np.array(model.kinds) == CONTROL

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids. Byte fallback encodes a literal space marker as bytes."""
        raw, text_offsets = get_utf8_buffers(self._normalized(texts.fill_null("")))
        is_word_start = np.zeros(len(raw) + 1, bool)
        if self._splits_at_spaces:
            is_word_start[1:-1] = (raw[1:] == ord(" ")) & (raw[:-1] != ord(" "))
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(raw)
        ).dictionary_encode()

        word_tokens = self._segmented(words.dictionary).take(words.indices)
        offsets = word_tokens.offsets.take(np.searchsorted(word_offsets, text_offsets))
        return pa.ListArray.from_arrays(
            offsets, word_tokens.values, mask=texts.is_null()
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        vocab_size = len(self._model.pieces)
        unk_id = self._model.kinds.index(UNKNOWN)
        offsets = lengths_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        ids = token_ids.flatten().fill_null(unk_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, unk_id)

        starts, ends = offsets[:-1].copy(), offsets[1:]
        pending = np.flatnonzero(starts < ends)
        while len(pending := pending[self._is_control[ids[starts[pending]]]]):
            starts[pending] += 1
            pending = pending[starts[pending] < ends[pending]]
        ids[starts[starts < ends]] += vocab_size

        surfaces = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self._surfaces.take(ids), mask=token_ids.is_null()
        )
        joined = pc.binary_join(surfaces, b"")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            texts = [raw and raw.decode(errors="replace") for raw in joined.to_pylist()]
            return pa.array(texts, pa.string())

    @cached_property
    def _segmenter(self) -> Segmenter:
        return Segmenter(self._model)

    def _normalized(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        if self._model.trims_spaces:
            texts = pc.utf8_trim(pc.replace_substring_regex(texts, "  +", " "), " ")
        if self._model.adds_leading_space:
            prefixed = pc.binary_join_element_wise(" ", texts, "")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return texts

    def _segmented(self, words: pa.Array) -> pa.ListArray:
        empty = np.empty(0, np.int32)
        chunks = [
            (empty, empty),
            *map(self._segmenter.segment, iter_slices(words, INDEX_BYTES)),
        ]
        ids, counts = map(np.concatenate, zip(*chunks))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts).astype(np.int32), ids
        )


def _piece_to_bytes(piece: str, kind: int) -> bytes:
    """Return the bytes that a piece decodes to."""
    if kind == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return {NORMAL: piece, UNKNOWN: UNKNOWN_TEXT, CONTROL: ""}[kind].encode()
