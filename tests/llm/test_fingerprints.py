"""Tests for SpotSigs signatures and fingerprint classes against brute-force pairwise comparison."""

import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from daybook.llm import queries, queries_sql, spotsigs
from daybook.llm.prefix_filter import filter_active_postings, assign_tiles
from tests.builders import bag, get_physical_plan
from tests.llm.alike_texts import (
    reference_components,
    make_edited_copies,
    make_templated_texts,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_matches_corpus_sql,
    collect_by_id,
    table,
    make_documents,
    with_conflicting_columns,
)


def reference_spot_signatures(text, chain=2, distance=1):
    words = re.findall(r"[^\W_]+", (text or "").lower())

    def iter_chains(is_anchor, is_content):
        for i, word in enumerate(words):
            if is_anchor(word):
                following = [token for token in words[i + 1 :] if is_content(token)]
                yield word, following[distance - 1 :: distance][:chain], bool(following)

    stopwords = set(spotsigs.COMMON_WORDS)
    signatures = {
        (a, *c)
        for a, c, has_content in iter_chains(
            stopwords.__contains__, lambda w: w not in stopwords
        )
        if has_content
    }
    return (
        signatures
        or {(a, *c) for a, c, _ in iter_chains(bool, bool)}
        or ({text} if text else set())
    )


@pytest.mark.parametrize(("chain", "distance"), [(2, 1), (3, 2)])
def test_signatures_and_jaccard_similarity_match_brute_force(spark, chain, distance):
    rng = random.Random(8)
    vocabulary = ["the", "The", "of", "und", "cat", "dog,", "é", "7", "\n"]
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 25))) for _ in range(200)
    ]
    texts += [None, "", "?!", "?!", "!?", "the of", "the of"]
    pairs_df = table(
        spark,
        "doc_id long, a string, b string",
        [(n, *p) for n, p in enumerate(zip(texts, texts[1:]))],
    )
    signatures_df = pairs_df.withColumns(
        {
            side: spotsigs.spot_signatures(F.col(side), chain=chain, distance=distance)
            for side in "ab"
        }
    )
    similarity_df = signatures_df.withColumns(
        {
            "n": F.size("a"),
            "likeness": spotsigs.pruned_jaccard(F.col("a"), F.col("b"), 0.5),
        }
    )
    for doc_id, (n, similarity) in collect_by_id(
        similarity_df, "n", "likeness"
    ).items():
        a, b = (
            reference_spot_signatures(text, chain, distance)
            for text in texts[doc_id : doc_id + 2]
        )
        exact = len(a & b) / len(a | b) if a | b else 1.0
        assert n == len(a) and similarity == (
            0 if 2 * min(n, len(b)) < max(n, len(b)) else exact
        )
    assert "Python" not in get_physical_plan(similarity_df)


def test_long_text_is_fingerprinted_without_truncation(spark):
    text = " ".join(f"the w{i}" for i in range(100_000))
    count_df = make_documents(spark, [text]).select(
        F.size(spotsigs.spot_signatures(F.col("text")))
    )
    assert count_df.first()[0] == 100_000


@pytest.mark.parametrize("block_rows", [128, 8])
def test_fingerprint_classes_match_brute_force(spark, written_plans, block_rows):
    texts = [
        *make_edited_copies(),
        *make_templated_texts(60, lambda i: i),
        None,
        None,
        "",
        "?!",
        "?!",
    ]
    expected = reference_components(
        [reference_spot_signatures(text) for text in texts], Fraction(8, 10)
    )
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "class_id"
    )
    classes_df = spotsigs.assign_fingerprint_classes(docs, 0.8, block_rows=block_rows)
    actual = collect_by_id(classes_df, "class_id", "fingerprint")
    assert not any(
        re.search("Python|Arrow|Cartesian|NestedLoop", plan) for plan in written_plans
    )
    assert {
        doc_id: class_id for doc_id, (class_id, _) in actual.items()
    } == expected | {None: None}
    assert actual[None][1] == actual[0][1] != actual[1][1]
    assert spotsigs.assign_fingerprint_classes(docs.limit(0)).collect() == []


def test_long_posting_list_uses_bounded_tiles_and_skips_intra_cluster_pairs(spark):
    postings = spark.range(20_000).selectExpr(
        "1L AS list",
        "id",
        "9 AS size",
        "9 AS left",
        "least(id, 150) AS label",
        "0.01D AS weight",
    )
    tiled_df = assign_tiles(filter_active_postings(postings, 0.8), 0.8)
    tile_sizes = bag(tiled_df, "tile").values()
    assert max(tile_sizes) < 3 * 100 and sum(tile_sizes) < 4 * 20_000


def test_compares_each_row_with_next_row_and_alternate_version(spark):
    texts = [
        None,
        "",
        *make_templated_texts(200, lambda i: i),
        "the long text " * 20_000,
    ]
    ids = [-(2**63), *(3**35 * n + 1 for n in range(-99, len(texts) - 101)), 2**63 - 1]
    rows = [*zip(ids, texts), (ids[5], texts[5]), (None, "the nameless one")]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows[::-1]), "near_next"
    )
    paired_df = spotsigs.compare_with_next(docs)
    similarity_df = spotsigs.compare_with_version(paired_df, "copy", F.col("next_text"))

    def compute_jaccard(text, other):
        a = reference_spot_signatures(text and text[:9_000])
        b = reference_spot_signatures(other and other[:9_000])
        return len(a & b) / len(a | b) if a | b else 1.0

    pairs = [
        *zip(ids, texts, texts[1:] + texts[:1]),
        *((n, text, text) for n, text in rows[-2:]),
    ]
    assert bag(similarity_df, "doc_id", "next_text", "near_next", "near_copy") == {
        (doc_id, other, *[compute_jaccard(text, other)] * 2): 1
        for doc_id, text, other in pairs
    }
    assert_extra_columns_preserved(paired_df.withColumn("signatures", F.lit("extra")))
    assert spotsigs.compare_with_next(docs.limit(0)).collect() == []


def test_fingerprint_classes_match_sql_on_sample_data(spark, sample_folder):
    actual_df = queries.fingerprint_groups(spark, sample_folder)
    assert_matches_corpus_sql(
        actual_df, queries_sql.FINGERPRINT_CLASSES, sample_folder, "documents"
    )
