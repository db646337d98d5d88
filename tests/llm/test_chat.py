"""Tests for formatting and decoding conversations. All turns are synthetic."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from daybook.llm.chat import (
    PART_BYTES,
    TURN_BYTES,
    ChatTemplate,
    format_conversations,
    decode_conversations,
)
from daybook.llm.piece_model import load_piece_model
from daybook.llm.running import with_exclusive_prefix_sums
from tests.builders import bag
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_by_id,
    table,
    with_conflicting_columns,
)
from tests.llm.plain_chat import TURN_SCHEMA, reference_format_conversation

ADVERSARIAL_FRAGMENTS = [
    "</s>",
    "<s>",
    "<|turn|>",
    "<|text|>",
    "[INST]",
    "<\\/s>",
    "<",
    "/s>",
    "\\",
    " ",
    "▁",
    "😀",
    "ok",
]


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


def round_trip(turns_df, model, template=ChatTemplate(), **options):
    formatted_df = format_conversations(turns_df, model, template, **options)
    return decode_conversations(formatted_df, model, template).orderBy(
        "conv_id", "first_turn"
    )


def test_formatted_text_and_loss_mask(spark, model):
    turns_df = table(
        spark, TURN_SCHEMA, [(1, 1, "assistant", "Yes"), (1, 0, "user", "a</s>\\b")]
    )
    row = round_trip(turns_df, model).first()
    assert (
        row.formatted
        == "<s><|turn|>user<|text|>a<\\/s>\\b</s><|turn|>assistant<|text|>Yes</s>"
    )
    loss_tokens = [
        model.pieces[token_id]
        for token_id, in_loss in zip(row.input_ids, row.loss_mask, strict=True)
        if in_loss
    ]
    assert loss_tokens == [" Yes"] and row.input_ids[:2] == [1, len(model.pieces)]
    row_with_eos_loss = round_trip(
        turns_df, model, ChatTemplate(trains_on_end=True)
    ).first()
    assert (
        row_with_eos_loss.loss_mask[-3:] == [False, True, True]
        and row_with_eos_loss.loss_text == "Yes"
    )


def test_adversarial_text_round_trips_without_injecting_control_tokens(spark, model):
    rng, template = random.Random(9), ChatTemplate()
    conversations = [
        [
            (
                rng.choice(["user", "assistant", "</s>"]),
                "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randint(0, 8))),
            )
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(150)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    actual = round_trip(
        table(spark, TURN_SCHEMA, rng.sample(rows, len(rows))), model
    ).collect()
    for row, turns in zip(actual, conversations, strict=True):
        assert list(map(tuple, row.turns)) == turns
        assert row.loss_text == "".join(
            text for role, text in turns if role == "assistant"
        )
        expected_counts = [1] + [len(turns)] * 3
        assert [
            row.input_ids.count(token_id) for token_id in template.marker_ids(model)
        ] == expected_counts
        assert [
            row.formatted.count(marker) for marker in template.markers
        ] == expected_counts
        assert "[INST]" not in row.formatted


def test_handles_nulls_duplicates_long_turns_and_empty_input(spark, model):
    long_text = "word " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    rows += [
        (1, 1, "user", "a"),
        (1, 5, "assistant", long_text),
        (None, 0, "assistant", ""),
    ]
    turns_df = with_conflicting_columns(
        table(spark, TURN_SCHEMA, rows), "first_turn", "input_ids", "weight"
    )
    first_part_turns = [("", ""), ("user", "a"), ("user", "a"), ("user", "b")]
    actual = round_trip(turns_df, model, part_bytes=250).collect()
    assert [(*r[:3], list(map(tuple, r.turns)), r.loss_text) for r in actual] == [
        (None, 0, True, [("assistant", "")], ""),
        (1, 0, False, first_part_turns, ""),
        (1, 4, False, [("assistant", long_text)], long_text),
        (1, 5, False, [("user", "last")], ""),
    ]
    assert round_trip(turns_df.limit(0), model).collect() == []


@pytest.mark.parametrize("part_bytes", [1, 3_000, PART_BYTES])
def test_sequence_is_independent_of_part_size_and_turn_numbering(
    spark, model, part_bytes
):
    turns = [
        (("user", "assistant")[i % 2], f"turn {i} </s>" * (i % 4)) for i in range(400)
    ]
    numberings = [
        range(400),
        range(511, 911),
        range(-(2**62), 2**62, 2**54),
        [*range(399), None],
    ]
    rows = [
        (conv_id, turn_number, *turn)
        for conv_id, turn_numbers in enumerate(numberings)
        for turn_number, turn in zip(turn_numbers, turns)
    ]
    actual = round_trip(
        table(spark, TURN_SCHEMA, reversed(rows)), model, part_bytes=part_bytes
    ).collect()
    for conv_id in range(len(numberings)):
        parts = [row for row in actual if row.conv_id == conv_id]
        assert reference_format_conversation(turns) == (
            "".join(part.formatted for part in parts),
            [token_id for part in parts for token_id in part.input_ids],
            [in_loss for part in parts for in_loss in part.loss_mask],
        )
        start_offsets = accumulate((len(part.turns) for part in parts[:-1]), initial=0)
        assert [part.first_turn for part in parts] == list(start_offsets)
        assert {part.is_whole for part in parts} == {part_bytes == PART_BYTES}


def test_million_identical_unnumbered_turns_are_distributed_across_tasks(
    spark, model, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    turns_df = spark.range(1_000_000).selectExpr(
        "7L AS conv_id", "bigint(NULL) AS turn", "'assistant' AS role", "'Yes' AS text"
    )
    parts_df = format_conversations(turns_df, model).selectExpr(
        "spark_partition_id() AS task",
        "size(filter(loss_mask, is_in -> is_in)) AS n_turns",
        "array_contains(input_ids, 1) AS opens",
    )
    partition_ids, turn_counts, has_bos = zip(*parts_df.collect())
    assert sum(turn_counts) == 1_000_000 and max(turn_counts) <= PART_BYTES / TURN_BYTES
    assert (
        sum(has_bos) == 1
        and max(Counter(partition_ids).values()) < len(partition_ids) / 3
    )


def test_malformed_rows_decode_to_null(spark, model):
    _, ids, mask = reference_format_conversation([("assistant", "Yes")])
    rows = [
        (ids, mask),
        ([500, *ids], [True, *mask]),
        (None, mask),
        (ids, None),
        (ids, mask[1:]),
    ]
    rows += [([], []), ([500], [True]), ([1, None], [False, None])]
    schema = "doc_id long, input_ids array<int>, loss_mask array<boolean>"
    encoded_df = table(
        spark, schema, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    ).coalesce(1)
    decoded_df = decode_conversations(
        with_conflicting_columns(encoded_df, "turns"), model
    )
    valid_result = ("<s><|turn|>assistant<|text|>Yes</s>", "Yes")
    expected = [
        valid_result,
        valid_result,
        *[(None, None)] * 3,
        ("", ""),
        ("", ""),
        ("<s> ⁇ ", ""),
    ]
    assert collect_by_id(decoded_df, "formatted", "loss_text") == dict(
        enumerate(expected)
    )
    assert_extra_columns_preserved(decoded_df)


@pytest.mark.parametrize("n_rows", [0, 50, 5_000])
def test_prefix_sums_match_sequential_reference(spark, configure, n_rows):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", None]), rng.randrange(9)) for _ in range(n_rows)
    ]
    expected = Counter()
    for key in ("hot", "a", None):
        values = sorted(value for row_key, value in rows if row_key == key)
        prefix_sums = accumulate((value * (value != 3) for value in values), initial=0)
        expected.update((key, *row) for row in zip(values, range(n_rows), prefix_sums))
    values = {"rank": F.lit(1), "before": F.nullif("value", F.lit(3))}
    actual_df = with_exclusive_prefix_sums(
        table(spark, "key string, value int", rows), ["key"], ["value"], values
    )
    assert bag(actual_df) == expected


@pytest.mark.parametrize("turn", ["<s>", "<a<b>", "<\\t>", "x"])
def test_rejects_template_with_undecodable_markers(turn):
    with pytest.raises(ValueError, match="Markers"):
        ChatTemplate(turn=turn)
