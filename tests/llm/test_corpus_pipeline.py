"""Tests for each stage of the corpus pipeline. The texts and the credential are synthetic."""

import random
from collections import Counter

import corpus_pipeline
from daybook.llm.piece_model import load_piece_model
from daybook.llm.pieces import decode_pieces
from daybook.session import materialize
from tests.builders import bag
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    make_random_words,
    table,
    with_conflicting_columns,
)

WORDS = {"north": make_random_words(1, 200), "south": make_random_words(2, 200)}


def test_each_stage_produces_expected_output(spark):
    def make_document(doc_id, lang, n_words=120):
        text = " ".join(random.Random(doc_id).choices(WORDS[lang], k=n_words))
        return doc_id, text, lang, f"source {doc_id % 3}", len(text)

    clean_rows = [
        make_document(doc_id, lang)
        for doc_id, lang in enumerate(["north", "south"] * 20)
    ]
    clean_rows.append(make_document(40, "north", 50_000))
    text_with_secret = make_document(50, "south")[1] + ' password = "not-a-real-one"'
    rows_with_nulls = [
        (50, text_with_secret, None, None, None),
        (None, *make_document(51, "north")[1:]),
    ]
    duplicate_rows = [
        clean_rows[0],
        (60, *clean_rows[1][1:]),
        (61, clean_rows[2][1] + " more", *clean_rows[2][2:]),
    ]
    unidentifiable_rows = [
        (70, None, "north", "source 0", 0),
        (71, "", None, None, 0),
        (72, "1 2", "south", "x", 3),
    ]
    docs_df = table(
        spark,
        DOCUMENT_SCHEMA,
        clean_rows + rows_with_nulls + duplicate_rows + unidentifiable_rows,
    )

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(
            stage(
                spark,
                with_conflicting_columns(docs_df, "score", "copies", "secrets"),
                "",
            )
        )
        stage_outputs.append(docs_df)
    identified_df, deduplicated_df, redacted_df, mixed_df, tokens_df = stage_outputs
    assert all(
        df.dtypes == table(spark, DOCUMENT_SCHEMA, []).dtypes
        for df in stage_outputs[:-1]
    )

    relabelled_row = (50, text_with_secret, "south", None, None)
    assert bag(identified_df) == Counter(
        [*clean_rows, relabelled_row, rows_with_nulls[1], *duplicate_rows]
    )
    assert bag(deduplicated_df) == Counter(
        [*clean_rows, relabelled_row, rows_with_nulls[1]]
    )
    redacted_text = text_with_secret.replace("not-a-real-one", "[SECRET]")
    assert bag(redacted_df) == Counter(
        [
            *clean_rows,
            (50, redacted_text, "south", None, len(redacted_text)),
            rows_with_nulls[1],
        ]
    )
    assert (
        set(bag(mixed_df)) <= set(bag(redacted_df)) and max(bag(mixed_df).values()) == 2
    )
    assert bag(decode_pieces(tokens_df, load_piece_model()), "doc_id", "text") == bag(
        mixed_df, "doc_id", "text"
    )
    assert set(collect_by_id(tokens_df, "round_trip").values()) == {True}


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, DOCUMENT_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens_df.collect() == [] and "token_ids" in tokens_df.columns
