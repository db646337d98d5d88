"""Encode conversations as token sequences with a loss mask, and decode them back to text.

Roles and texts are encoded as separate segments with special token ids inserted between them, so no
token crosses a turn boundary and no text can produce a marker id. Control strings inside texts are
also escaped, which keeps the rendered conversation unambiguous.

A conversation is always one logical sequence. Large conversations are split across several rows
and encoded in parallel; concatenating their ids and masks in order yields the same sequence.
"""

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import (
    Kernel,
    map_arrays,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)
from daybook.llm.columns import temp_column_name, with_struct_fields
from daybook.llm.piece_model import BYTE, CONTROL, PieceModel
from daybook.llm.pieces import PieceCodec
from daybook.llm.running import with_exclusive_prefix_sums
from daybook.operators.joins import join_per_key
from daybook.session import materialize

# Target size of one conversation part (one row), roughly 250,000 tokens.
PART_BYTES = 1 << 20
# Fixed overhead per turn, so that empty turns also count toward the part size.
TURN_BYTES = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Conversation layout: `begin`, followed by `turn`, role, `body`, text and `end` for each turn.

    Markers that aren't control pieces of the model get new ids after the vocabulary.
    `also_escaped` lists markers from other templates, which are escaped in texts as well.
    """

    begin: str = "<s>"
    turn: str = "<|turn|>"
    body: str = "<|text|>"
    end: str = "</s>"
    also_escaped: tuple[str, ...] = ("<unk>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)
    trains_on_end: bool = False

    def __post_init__(self):
        reserved = {"\\", *(control[:1] for control in self._controls)}
        is_ambiguous = any(
            len(c) < 2 or c[0] == "\\" or reserved & {*c[1:]} for c in self._controls
        )
        if is_ambiguous or len(set(self.markers)) < len(self.markers):
            raise ValueError(
                "Markers must differ, and none may hold a backslash or the start of one."
            )

    @property
    def markers(self) -> tuple[str, ...]:
        return self.begin, self.turn, self.body, self.end

    def marker_ids(self, model: PieceModel) -> list[int]:
        control_ids = model.ids_of(CONTROL)
        missing = [marker for marker in self.markers if marker not in control_ids]
        ids = control_ids | {
            marker: len(model.pieces) + i for i, marker in enumerate(missing)
        }
        return [ids[marker] for marker in self.markers]

    def escape(self, text: Column) -> Column:
        """Insert a backslash after the first character of each control string, escaped or not."""
        replaced = F.regexp_replace(text, f"({self._openings()})", r"$1\\")
        # Cheap pre-check to skip the regex: few texts contain a control string's first character.
        prechecks = (
            text.contains(char) for char in sorted({c[0] for c in self._controls})
        )
        return F.when(reduce(or_, prechecks), replaced).otherwise(text)

    def unescape(self, text: Column) -> Column:
        replaced = F.regexp_replace(text, rf"({self._openings()})\\", "$1")
        return F.when(text.contains("\\"), replaced).otherwise(text)

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.markers + self.also_escaped

    def _openings(self) -> str:
        return "|".join(
            rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in self._controls
        )


def format_conversations(
    turns: DataFrame,
    model: PieceModel,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Tokenize rows of `conv_id`, `turn`, `role` and `text` into `input_ids` and a `loss_mask`.

    The mask is true for exactly the text tokens of the trained roles. A conversation of up to
    `part_bytes` produces one row with `is_whole` set. Larger ones are split into rows of about that
    size, where `first_turn` is the number of preceding turns. Texts are never split, only the row
    with `first_turn` 0 has the begin marker, and the concatenated sequence is independent of
    `part_bytes`.

    Turn numbers are only used for ordering, with nulls last. Ties are broken by role and text, and
    duplicate rows become duplicate turns. A null role or text is treated as empty. Rows with a null
    `conv_id` form one conversation. Other columns are ignored, and empty input gives empty output.
    """
    if model.trims_spaces or not model.ids_of(BYTE):
        raise ValueError(
            "Only a model that keeps spaces and falls back to bytes is reversible."
        )
    marker_ids = template.marker_ids(model)

    def make_kernel() -> Kernel:
        codec = PieceCodec(model)
        return lambda parts: _encode_parts(
            parts, codec, marker_ids, template.trains_on_end
        )

    segments = F.transform(
        "turns",
        lambda turn: F.struct(
            template.escape(turn.role).alias("role"),
            template.escape(turn.text).alias("text"),
            turn.role.isin(*template.trained_roles).alias("trained"),
        ),
    )
    part = F.struct(segments.alias("turns"), (F.col("first_turn") == 0).alias("opens"))
    encoded = map_arrays(
        part, "input_ids array<int>, loss_mask array<boolean>", make_kernel
    )
    return with_struct_fields(_parts(turns, part_bytes), encoded).drop("turns")


def decode_conversations(
    df: DataFrame, model: PieceModel, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode the ids and mask produced by `format_conversations` into text columns.

    `turns` holds each role and text, and `loss_text` the text selected by the mask, both unescaped.
    `formatted` is the rendered text, including markers and escapes. All three are null if the ids
    or mask are null or differ in length. Ids before a row's first marker are ignored. A null id
    decodes to the unknown piece, and a null mask entry is false. Other columns are preserved.
    """
    marker_ids = template.marker_ids(model)
    segments_col = temp_column_name()

    def make_kernel() -> Kernel:
        codec = PieceCodec(model)
        return lambda parts: _decode_parts(parts, codec, marker_ids)

    def extract_texts(marker: str) -> Column:
        matching = F.filter(
            segments_col, lambda s: s.marker == template.markers.index(marker)
        )
        return F.transform(matching, lambda segment: template.unescape(segment.text))

    def concat_segments(render) -> Column:
        return F.array_join(F.transform(segments_col, render), "")

    markers = F.array(*map(F.lit, template.markers))
    return_type = "array<struct<marker:int,text:string,masked:string>>"
    segments = map_arrays(F.struct("input_ids", "loss_mask"), return_type, make_kernel)
    turns = F.zip_with(
        extract_texts(template.turn),
        extract_texts(template.body),
        lambda role, text: F.struct(role.alias("role"), text.alias("text")),
    )
    decoded_cols = {
        "turns": turns,
        "loss_text": concat_segments(lambda s: template.unescape(s.masked)),
        "formatted": concat_segments(lambda s: F.concat(markers[s.marker], s.text)),
    }
    return (
        df.withColumn(segments_col, segments)
        .withColumns(decoded_cols)
        .drop(segments_col)
    )


def _parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Group turns into parts by starting byte offset, with a sorted `turns` array per part."""
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    sized_df = turns.select(
        "conv_id",
        F.struct(
            F.col("turn").isNull().alias("is_unnumbered"), "turn", role, text
        ).alias("turn"),
        (F.octet_length(role).cast("long") + F.octet_length(text) + TURN_BYTES).alias(
            "weight"
        ),
    )
    sizes = sized_df.groupBy("conv_id").agg(
        F.sum("weight").alias("size"), F.count("*").alias("n")
    )
    large_df = sizes.filter((F.col("size") > part_bytes) & (F.col("n") > 1)).select(
        "conv_id", "n"
    )
    large_df = materialize(large_df)
    turn_list = F.sort_array(F.collect_list("turn")).alias("turns")

    def aggregate_unsplit(df: DataFrame) -> DataFrame:
        first_turn = F.lit(0).cast("long").alias("first_turn")
        return df.groupBy("conv_id").agg(
            first_turn, F.lit(True).alias("is_whole"), turn_list
        )

    if large_df.isEmpty():
        return aggregate_unsplit(sized_df)
    ranked_df = with_exclusive_prefix_sums(
        join_per_key(sized_df, large_df, ["conv_id"]),
        keys=["conv_id"],
        order=["turn"],
        values={"rank": F.lit(1), "start": F.col("weight")},
    )
    part = F.floor(F.col("start") / part_bytes).alias("part")
    split_df = ranked_df.groupBy("conv_id", part).agg(
        F.min("rank").alias("first_turn"),
        (F.count("*") == F.max("n")).alias("is_whole"),
        turn_list,
    )
    unsplit_df = join_per_key(sized_df, large_df, ["conv_id"], "left_anti")
    return aggregate_unsplit(unsplit_df).unionByName(split_df.drop("part"))


def _encode_parts(
    parts: pa.StructArray, codec: PieceCodec, marker_ids: list[int], trains_on_end: bool
) -> pa.Array:
    """Encode a batch's turns into one flat array, with six slots per turn at prefix-sum offsets."""
    turn_lists = parts.field("turns")
    is_first = parts.field("opens").to_numpy(zero_copy_only=False)
    turns = turn_lists.flatten()
    turn_offsets = lengths_to_offsets(turn_lists.value_lengths().to_numpy())
    roles = codec.encode(turns.field("role"))
    texts = codec.encode(turns.field("text"))
    begin, turn, role, body, text, end = range(6)
    lengths = np.ones((len(turns), 6), np.int64)
    lengths[:, begin] = np.isin(np.arange(len(turns)), turn_offsets[:-1][is_first])
    lengths[:, role], lengths[:, text] = roles.value_lengths(), texts.value_lengths()
    offsets = lengths_to_offsets(lengths.ravel())
    starts = offsets[:-1].reshape(lengths.shape)

    ids = np.empty(offsets[-1], np.int32)
    contents = {role: roles.flatten().to_numpy(), text: texts.flatten().to_numpy()}
    for slot, content in (
        contents | dict(zip((begin, turn, body, end), marker_ids))
    ).items():
        ids[concat_ranges(starts[:, slot], lengths[:, slot])] = content

    is_trained = turns.field("trained").to_numpy(zero_copy_only=False)
    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[starts[is_trained, text]] += 1
    mask_deltas[starts[is_trained, end] + trains_on_end] -= 1
    bounds = offsets[6 * turn_offsets].astype(np.int32)
    return to_struct_array(
        input_ids=pa.ListArray.from_arrays(bounds, ids),
        loss_mask=pa.ListArray.from_arrays(
            bounds, np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0
        ),
    )


def _decode_parts(
    parts: pa.StructArray, codec: PieceCodec, marker_ids: list[int]
) -> pa.Array:
    """Decode each part into segments of marker index, following text and mask-selected text."""
    lengths, mask_lengths = (pc.list_value_length(lists) for lists in parts.flatten())
    is_valid = pc.equal(lengths, mask_lengths).fill_null(False)
    valid = parts if is_valid.true_count == len(parts) else parts.filter(is_valid)
    ids = valid.field("input_ids").flatten().fill_null(-1).to_numpy()
    loss_mask = (
        valid.field("loss_mask")
        .flatten()
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )

    bounds = lengths_to_offsets(pc.if_else(is_valid, lengths, 0).to_numpy())
    is_text = ~np.isin(ids, marker_ids)
    marker_pos = np.flatnonzero(~is_text)
    starts = np.append(marker_pos, len(ids))
    offsets = np.searchsorted(marker_pos, bounds)
    prefix_lengths = np.minimum(starts[offsets[:-1]], bounds[1:]) - bounds[:-1]
    is_text[concat_ranges(bounds[:-1], prefix_lengths)] = False

    def decode_tokens(selected: np.ndarray) -> pa.Array:
        token_offsets = lengths_to_offsets(selected)[starts].astype(np.int32)
        return codec.decode(pa.ListArray.from_arrays(token_offsets, ids[selected]))

    segments = to_struct_array(
        marker=pc.index_in(ids[marker_pos], pa.array(marker_ids, pa.int32())),
        text=decode_tokens(is_text),
        masked=decode_tokens(is_text & loss_mask),
    )
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), segments, mask=pc.invert(is_valid)
    )
