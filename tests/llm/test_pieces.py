"""Tests for SentencePiece encoding and decoding: round trips and parity with the library."""

import os
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import queries
from daybook.llm.piece_lattice import find_occurrence_ranges, build_suffix_array
from daybook.llm.piece_merges import MergeTable
from daybook.llm.piece_model import (
    BPE,
    CONTROL,
    DEFAULT_MODEL_FILE,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    load_piece_model,
    parse_piece_model,
)
from daybook.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from daybook.llm.tables import read_corpus
from tests.builders import get_physical_plan
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_by_id,
    table,
    make_documents,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "tab\tand\r\nline\x00",
    "</s><s><unk><0x41>",
    "😀 𝔘 日本語のテキスト é",
    "a" * 300_000,
    " " * 333 + "=-" * 300,
    "The same again. " * 30_000,
    "tie",
    "tie",
]


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def make_model_bytes(pieces, algorithm, normalizer=b""):
    """Serialize a model from (piece, score, type) tuples, prepending <unk>, <s> and </s>."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    special_pieces = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    entries = (
        encode_field(
            1,
            encode_field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([24, kind]),
        )
        for piece, score, kind in [*special_pieces, *pieces]
    )
    return (
        b"".join(entries)
        + encode_field(2, bytes([24, algorithm]))
        + encode_field(3, normalizer)
    )


@given(st.lists(st.integers(1, 3), min_size=1, max_size=60), st.data())
def test_suffix_array_search_matches_brute_force(values, data):
    pattern = data.draw(st.lists(st.integers(1, 3), min_size=1, max_size=5))
    codes = np.array(values)
    padded = np.array([pattern + [0] * (40 - len(pattern))])
    suffixes = build_suffix_array(codes, 40)
    (low,), (high,) = find_occurrence_ranges(codes, suffixes, padded)
    expected = [
        i for i in range(len(values)) if values[i : i + len(pattern)] == pattern
    ]
    assert sorted(suffixes[low:high]) == expected


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text() | st.text(" .eintr=\n"), min_size=20, max_size=20))
def test_arbitrary_text_round_trips_and_matches_library_ids(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert codec.decode(ids).to_pylist() == texts
    for text, actual in zip(texts, ids.to_pylist(), strict=True):
        assert "▁" in text or actual == library.encode(text)


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("letters", ["ab", "ab▁"])
def test_synthetic_models_match_library(algorithm, letters):
    rng = random.Random(1)
    subwords = {"".join(rng.choices(letters, k=rng.randint(2, 5))) for _ in range(40)}
    # Use scores that sum exactly in floating point and include ties.
    pieces = [
        (p, -rng.randint(1, 40) / 4, NORMAL) for p in [*"ab▁", *sorted(subwords), "▁a"]
    ]
    proto = make_model_bytes(
        list({piece[0]: piece for piece in pieces}.values()), algorithm
    )
    texts = [
        "".join(rng.choices("aaabbb  ?", k=rng.randint(0, 40))) for _ in range(300)
    ]
    texts += [
        "".join(rng.choices("ab", k=2_000)),
        *(unit * 500 for unit in ("a", "b", "ab")),
    ]
    ids = PieceCodec(parse_piece_model(proto)).encode(pa.array(texts))
    assert ids.to_pylist() == sentencepiece.SentencePieceProcessor(
        model_proto=proto
    ).encode(texts)


def test_unmerged_bpe_pairs_match_library():
    rng = random.Random(2)
    subwords = {"".join(rng.choices("abc", k=rng.randint(2, 4))) for _ in range(80)}
    pieces = [
        (piece, -rng.randint(1, 20), NORMAL) for piece in [*"abc", *sorted(subwords)]
    ]
    no_dummy_prefix = bytes([24, 0])
    proto = make_model_bytes(pieces, BPE, no_dummy_prefix)
    model = parse_piece_model(proto)
    library = sentencepiece.SentencePieceProcessor(model_proto=proto)
    merges = MergeTable(model)

    reachable_ids = [
        id_
        for piece, id_ in model.ids_of(NORMAL).items()
        if library.encode(piece) == [id_]
    ]
    assert np.flatnonzero(merges.is_built).tolist() == reachable_ids
    pairs = [(left, right) for left in reachable_ids for right in reachable_ids]
    expected = [
        library.encode(model.pieces[a] + model.pieces[b]) == [a, b] for a, b in pairs
    ]
    assert merges.stay_apart(*np.array(pairs).T).tolist() == expected
    assert [merges.pair_stays_apart(*pair) for pair in pairs] == expected


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="characters that it lacks"):
        parse_piece_model(make_model_bytes([("a", 0, NORMAL), ("ab", 0, NORMAL)], BPE))
    with pytest.raises(ValueError, match="user-defined"):
        parse_piece_model(make_model_bytes([("a", 0, USER_DEFINED)], BPE))
    with pytest.raises(ValueError, match="normalization rules"):
        parse_piece_model(
            make_model_bytes([("a", 0, NORMAL)], BPE, normalizer=b"\x12\x01x")
        )


def test_handles_edge_case_rows(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, "a▁b", None]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "token_ids", "n_tokens", "round_trip"
    )
    round_trip_df = decode_pieces(encode_pieces(docs, model), model, into="decoded")
    actual = collect_by_id(
        round_trip_df, "token_ids", "n_tokens", "round_trip", "decoded"
    )
    for doc_id, text in enumerate(texts[:-1]):
        ids = library.encode(text)
        assert actual[doc_id] == (ids, len(ids), "▁" not in text, library.decode(ids))
    assert actual[len(texts) - 1] == (None,) * 4
    assert_extra_columns_preserved(round_trip_df)
    assert encode_pieces(docs.limit(0), model).collect() == []


def test_decode_handles_invalid_and_special_ids(spark, model, library):
    word_ids = library.encode("word")
    partial_utf8_ids = [library.piece_to_id("<0xC3>")]
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [None, -1, 99_999],
        partial_utf8_ids,
        [1, 2],
    ]
    decoded_df = decode_pieces(
        table(spark, "doc_id long, token_ids array<int>", enumerate(id_lists)), model
    )
    assert collect_by_id(decoded_df, "text") == dict(
        enumerate([None, "", "word", " ⁇ " * 3, "\ufffd", ""])
    )


def test_sample_document_tokens_match_library_without_shuffle(
    spark, sample_folder, library
):
    tokens_df = queries.sentencepiece_tokens(spark, sample_folder)
    texts = collect_by_id(read_corpus(spark, sample_folder, "documents"), "text")
    expected = {doc_id: (library.encode(text), True) for doc_id, text in texts.items()}
    assert collect_by_id(tokens_df, "token_ids", "round_trip") == expected
    assert "Exchange" not in get_physical_plan(tokens_df)
