"""Audit a chat template and tokenizer by hashing conversations after an encoding round trip."""

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from daybook.llm.batches import SLICE_BYTES, iter_slices
from daybook.llm.chat import (
    PART_BYTES,
    ChatTemplate,
    format_conversations,
    decode_conversations,
)
from daybook.llm.piece_model import PieceModel
from daybook.session import materialize

COUNTS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens")
DIGESTS = ("turns_sha256", "loss_sha256")


def audit_conversations(
    turns: DataFrame,
    model: PieceModel,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return one row per `conv_id` with the `COUNTS` and `DIGESTS` of its decoded ids and mask.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_sha256`
    hashes all text selected by the loss mask. The result is independent of `part_bytes`. Nulls,
    ties, duplicate rows and other columns are handled as in `format_conversations`, and empty input
    gives empty output.
    """
    formatted_df = format_conversations(turns, model, template, part_bytes)
    metrics_df = materialize(
        _compute_row_metrics(decode_conversations(formatted_df, model, template))
    )
    unsplit_df = metrics_df.where("is_whole").select("conv_id", *COUNTS, *DIGESTS)
    schema = to_arrow_schema(unsplit_df.schema)

    # Per-part digests can't be merged, so stream the parts through the hash in order.
    def hash_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in iter_slices(batch, SLICE_BYTES)
        )
        parts = (part for chunk in chunks for part in chunk.to_pylist())
        for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"]):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id} | _aggregate_part_metrics(conv_parts)], schema
            )

    sorted_parts_df = (
        metrics_df.where(~F.col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    return unsplit_df.unionByName(
        sorted_parts_df.mapInArrow(hash_parts, unsplit_df.schema)
    )


def _compute_row_metrics(decoded_df: DataFrame) -> DataFrame:
    """Compute per-row counts and digests. Split conversations keep their text to hash later."""
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    counts = (
        F.size("turns"),
        F.length("loss_text"),
        F.length("formatted"),
        F.size("input_ids"),
    )
    texts = F.array_join(lines, ""), F.col("loss_text")
    digests = (
        F.when(F.col("is_whole"), F.sha2(text, 256)).otherwise(text) for text in texts
    )
    return decoded_df.select(
        "conv_id",
        "first_turn",
        "is_whole",
        *(
            count.cast("long").alias(name)
            for name, count in zip(COUNTS, counts, strict=True)
        ),
        *(digest.alias(name) for name, digest in zip(DIGESTS, digests, strict=True)),
    )


def _aggregate_part_metrics(parts: Iterator[dict]) -> dict:
    counts, hashers = dict.fromkeys(COUNTS, 0), {
        name: hashlib.sha256() for name in DIGESTS
    }
    for part in parts:
        counts = {name: count + part[name] for name, count in counts.items()}
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
    return counts | {name: hasher.hexdigest() for name, hasher in hashers.items()}
