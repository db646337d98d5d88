"""Tests for language identification, evaluated on held-out rows using synthetic languages."""

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from daybook.llm import language, queries
from daybook.llm.language import fit_language_dictionaries, identify_languages
from daybook.llm.tables import read_corpus
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_by_id,
    make_random_words,
    table,
    make_documents,
    with_conflicting_columns,
)

WORDS = {
    "north": make_random_words(1, 300),
    "south": make_random_words(2, 300),
    "east": make_random_words(3, 300),
}


def make_language_text(lang, n_words, seed=0):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=n_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (make_language_text(lang, 40, seed), lang)
        for lang, n in (("south", 60), ("north", 50))
        for seed in range(n)
    ]
    return table(
        spark,
        "text string, lang string",
        [*rows, (None, "mute"), (make_language_text("east", 99), None)],
    )


def test_fit_respects_size_limits_and_is_independent_of_partitioning(labelled):
    dictionaries = fit_language_dictionaries(labelled, sample_rows=3)
    assert list(dictionaries) == ["south", "north"]
    assert all(40 < len(content.split()) <= 3 * 40 for content in dictionaries.values())
    assert (
        fit_language_dictionaries(labelled.repartition(5), sample_rows=3)
        == dictionaries
    )
    truncated = fit_language_dictionaries(labelled, sample_rows=3, dictionary_bytes=100)
    assert truncated == {lang: content[-100:] for lang, content in dictionaries.items()}
    assert (
        fit_language_dictionaries(labelled, total_rows=9, total_bytes=300) == truncated
    )
    assert list(fit_language_dictionaries(labelled, total_rows=1)) == ["south"]


def test_identifies_600_languages(spark):
    vocabularies = {f"tongue {i}": make_random_words(100 + i, 40) for i in range(600)}
    rows = [
        (lang, " ".join(words), " ".join(words[::-3]))
        for lang, words in vocabularies.items()
    ]
    rows = table(spark, "lang string, text string, unseen string", rows)
    predictions_df = identify_languages(
        rows, fit_language_dictionaries(rows), text="unseen"
    )
    assert collect_by_id(predictions_df, "lang_pred", key="lang") == {
        lang: lang for lang in vocabularies
    }


def test_repeated_text_counts_towards_prediction(spark, labelled):
    mixed_text = " ".join(
        [make_language_text("north", 100)] * 100 + [make_language_text("south", 300)]
    )
    repeated_words = " ".join(
        word for word in make_language_text("north", 4).split() for _ in range(300)
    )
    predictions_df = identify_languages(
        make_documents(spark, [mixed_text, repeated_words]),
        fit_language_dictionaries(labelled),
    )
    assert set(collect_by_id(predictions_df, "lang_pred", "rejected").values()) == {
        ("north", False)
    }


def test_fit_reads_full_texts_and_counts_duplicates_once(spark):
    texts = ["copied"] * 30 + [
        "often " * 50_000 + "ending",
        "often " + "x" * 500,
        "12 34",
    ]
    df = table(spark, "text string, lang string", [(text, "north") for text in texts])
    (content,) = fit_language_dictionaries(
        df, sample_rows=20, dictionary_bytes=30
    ).values()
    assert content == b"xxxxxxxxx ending copied often "


@pytest.mark.parametrize("filler", ["copied", None])
def test_duplicate_and_null_texts_do_not_affect_sampling(spark, filler):
    rows = [(word, "north") for word in [*sorted(set(WORDS["north"])), filler]]
    distinct_df = table(spark, "text string, lang string", rows)
    filler_df = spark.range(50_000).select(F.lit(filler).cast("string"), F.lit("north"))
    dictionaries = fit_language_dictionaries(
        distinct_df.union(filler_df), sample_rows=20
    )
    assert len(dictionaries.get("north", b"").split()) == 20
    assert dictionaries == fit_language_dictionaries(distinct_df, sample_rows=20)


def test_every_label_reaches_requested_sample_size(spark):
    words = sorted(set(WORDS["north"]))
    rows = [(word, f"dialect {i % 30}") for i, word in enumerate(words)]
    df = table(spark, "text string, lang string", rows)
    dictionaries = fit_language_dictionaries(df, sample_rows=1)
    assert [len(content.split()) for content in dictionaries.values()] == [1] * 30
    assert (
        fit_language_dictionaries(df.withColumn("text", F.lit(None).cast("string")))
        == {}
    )


def test_handles_edge_case_rows(spark, labelled):
    # The language can only be identified by reading past the long numeric prefix.
    prefixed_text = "123 " * 50_000 + make_language_text("north", 30)
    texts = [
        make_language_text("north", 30).upper(),
        prefixed_text,
        make_language_text("east", 200),
        "q",
        "q",
        None,
        "",
        "12 ²!",
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "lang_pred", "score", "rejected"
    )
    predictions_df = identify_languages(docs, fit_language_dictionaries(labelled))
    actual = collect_by_id(predictions_df, "lang_pred", "score", "rejected")
    assert (
        actual[0] == actual[1]
        and actual[0][::2] == ("north", False)
        and 0.2 < actual[0][1] < 1
    )
    assert actual[2][2] and actual[3] == actual[4] == ("south", 0, True)
    assert actual[5] == actual[6] == actual[7] == ("und", 0, True)
    assert_extra_columns_preserved(predictions_df)

    empty_dictionaries = fit_language_dictionaries(labelled.limit(0))
    assert set(
        collect_by_id(
            identify_languages(docs, empty_dictionaries), "lang_pred"
        ).values()
    ) == {"und"}
    assert identify_languages(docs.limit(0), empty_dictionaries).collect() == []


def test_held_out_accuracy_on_sample_data(spark, sample_folder):
    labels = collect_by_id(read_corpus(spark, sample_folder, "documents"), "lang")
    actual = collect_by_id(
        queries.document_languages(spark, sample_folder),
        "held_out",
        "lang_pred",
        "rejected",
    )
    held_out = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    assert {doc_id for doc_id in labels if actual[doc_id][0]} == set(held_out)
    assert sum(
        actual[doc_id][1:] == (labels[doc_id], False) for doc_id in held_out
    ) > 0.98 * len(held_out)


def test_predictions_match_reference_implementation_on_sample_data(
    spark, sample_folder
):
    docs = collect_by_id(read_corpus(spark, sample_folder, "documents"), "lang", "text")
    train_docs = [
        doc for doc_id, doc in docs.items() if zlib.crc32(str(doc_id).encode()) % 3 != 1
    ]

    def tokenize(text):
        words = re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
        return [
            word for word, previous in zip(words, [None, *words]) if word != previous
        ]

    def build_compressor(lang):
        doc_freq = Counter(
            w
            for label, text in set(train_docs)
            if label == lang
            for w in set(tokenize(text))
        )
        ranked = sorted(doc_freq, key=lambda word: (-doc_freq[word], len(word), word))
        return language._create_compressor(
            (b" %b " % b" ".join(ranked[::-1]))[-(64 << 10) :]
        )

    def compressed_size(text, compressor):
        chunks = re.findall(rb".{1,1024}", b" %b " % b" ".join(tokenize(text)))
        return sum(
            len(compressor.compress(chunk)) - language.FRAME_BYTES for chunk in chunks
        )

    langs = [
        lang
        for lang, _ in Counter(sorted(lang for lang, _ in train_docs)).most_common()
    ]
    compressors = {lang: build_compressor(lang) for lang in langs}
    baseline = language._create_compressor(b"")
    actual = collect_by_id(
        queries.document_languages(spark, sample_folder), "lang_pred", "score"
    )
    for doc_id, (_, text) in docs.items():
        sizes = {
            lang: compressed_size(text, compressor)
            for lang, compressor in compressors.items()
        }
        best_lang = min(sizes, key=sizes.get)
        score = max(
            0,
            1
            - sizes.pop(best_lang)
            / min(compressed_size(text, baseline), *sizes.values()),
        )
        assert actual[doc_id] == (
            (best_lang, score) if any(map(str.isalpha, text)) else ("und", 0)
        )
