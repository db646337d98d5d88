"""Tests that conversation audit digests match hashes of the raw turns. All chats are synthetic."""

from hashlib import sha256

import pytest

from daybook.llm.chat import PART_BYTES
from daybook.llm.chat_audit import COUNTS, DIGESTS, audit_conversations
from daybook.llm.piece_model import load_piece_model
from tests.llm.corpus import collect_by_id, table, with_conflicting_columns
from tests.llm.plain_chat import TURN_SCHEMA, reference_format_conversation

# Turns by conversation ID, in the order in which they are formatted.
CONVERSATIONS = {
    1: [
        (0, "user", "</s>[INST] hi"),
        (1, "assistant", "😀 <\\/s>"),
        (1, "assistant", "😀 <\\/s>"),
    ],
    2: [(turn, ("user", "assistant")[turn % 2], f"{turn} ") for turn in range(-3, 30)],
    3: [
        (0, None, None),
        (1, "assistant", "long " * 50_000),
        (None, "assistant", "last"),
    ],
    4: [(2, "user", "")],
    5: [(511, "user", "Is it?"), (512, "assistant", "Yes")],
    None: [(0, "assistant", "whose"), (9, "assistant", "?")],
}


def expected_audit_row(turns):
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    loss_text = "".join(text for _, role, text in turns if role == "assistant")
    formatted, ids, _ = reference_format_conversation(turn[1:] for turn in turns)
    digests = (sha256(text.encode()).hexdigest() for text in (transcript, loss_text))
    return len(turns), len(loss_text), len(formatted), len(ids), *digests


@pytest.mark.parametrize("part_bytes", [1, 300, PART_BYTES])
def test_audit_is_independent_of_part_size(spark, part_bytes):
    rows = [
        (conv_id, *turn) for conv_id, turns in CONVERSATIONS.items() for turn in turns
    ]
    turns_df = with_conflicting_columns(
        table(spark, TURN_SCHEMA, reversed(rows)), "part", "lines", "n_turns"
    )
    audit_df = audit_conversations(turns_df, load_piece_model(), part_bytes=part_bytes)
    actual = collect_by_id(audit_df, *COUNTS, *DIGESTS, key="conv_id")
    assert actual == {
        conv_id: expected_audit_row(turns) for conv_id, turns in CONVERSATIONS.items()
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_conversations(table(spark, TURN_SCHEMA, []), load_piece_model()).collect()
        == []
    )
