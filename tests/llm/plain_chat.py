"""Reference implementation of the default chat template, encoding each turn with SentencePiece."""

import os
import re
from functools import cache
from typing import NamedTuple

from sentencepiece import SentencePieceProcessor

from daybook.llm.piece_model import DEFAULT_MODEL_FILE

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

_CONTROL_TOKEN_PATTERN = re.compile(
    r"<(?=\\*(/?s|unk|\|turn\||\|text\|)>)|\[(?=\\*/?INST\])"
)


class FormattedConversation(NamedTuple):
    written: str
    ids: list[int]
    mask: list[bool]


@cache
def _load_tokenizer():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )


def reference_format_conversation(turns):
    """Format and tokenize one conversation from its ordered (role, text) pairs."""
    tokenizer = _load_tokenizer()
    formatted = "<s>"
    ids = [tokenizer.bos_id()]
    mask = [False]
    for turn in turns:
        role, text = (
            _CONTROL_TOKEN_PATTERN.sub(r"\g<0>\\", value or "") for value in turn
        )
        header_ids = [len(tokenizer), *tokenizer.encode(role), len(tokenizer) + 1]
        text_ids = tokenizer.encode(text)
        formatted += f"<|turn|>{role}<|text|>{text}</s>"
        ids += [*header_ids, *text_ids, tokenizer.eos_id()]
        mask += (
            [False] * len(header_ids) + [role == "assistant"] * len(text_ids) + [False]
        )
    return FormattedConversation(formatted, ids, mask)
