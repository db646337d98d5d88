"""Tests for MinHash deduplication and connected components against all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import queries, queries_sql
from daybook.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from daybook.llm.overlaps import TileSets
from daybook.llm.stars import find_star_components
from tests.builders import bag
from tests.llm.alike_texts import (
    reference_components,
    make_edited_copies,
    make_templated_texts,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_matches_corpus_sql,
    collect_by_id,
    make_random_words,
    reference_component_labels,
    table,
    make_documents,
    with_conflicting_columns,
)


def reference_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def test_star_components_handle_chain_hub_and_self_loops(spark):
    chain = random.Random(5).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(150, leaf) for leaf in range(100, 200)],
        (7, 7),
        (300, 300),
    ]
    expected = reference_component_labels(
        {node for edge in edges for node in edge}, edges
    )
    actual = collect_by_id(
        find_star_components(table(spark, "a long, b long", edges * 2)),
        "component_id",
        key="key",
    )
    assert actual == {
        node: min_id for node, min_id in expected.items() if node != min_id
    }


@pytest.mark.parametrize("block_rows", [512, 8])
def test_minhash_matches_brute_force_regardless_of_block_size(spark, block_rows):
    words = make_random_words(6, 30_000)
    texts = [
        *make_edited_copies(),
        *[None, None, "", " \n", "One two", "one\tTWO ", "two one", "É", "é"],
        # One pair exactly at the Jaccard threshold (17/20) and one just below it.
        *[
            " ".join(words[:22]),
            " ".join(words[:19]),
            " ".join(words[100:123]),
            " ".join(words[100:119]),
        ],
        *[" ".join(words), " ".join(words[:29_000]), " ".join(words[:15_000])],
    ]
    shingle_sets = [reference_shingles(text, 3) for text in texts]
    expected = reference_components(shingle_sets, Fraction(85, 100))
    minhash = MinHash(words=3, threshold=0.85, block_rows=block_rows)
    actual = collect_by_id(
        find_near_duplicates(make_documents(spark, texts), minhash),
        "n_shingles",
        "component_id",
        "kept",
    )
    assert actual == {
        n: (len(shingle_sets[n]), label, label == n) for n, label in expected.items()
    }


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=12),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_tile_candidate_filter_has_no_false_negatives(sets, threshold):
    elements = np.array([x for shingles in sets for x in shingles])
    sizes = np.array(list(map(len, sets)))
    tile = TileSets(elements, sizes, threshold)
    for i, shingles in enumerate(sets):
        is_similar = [
            Fraction(len(shingles & other), len(shingles | other)) >= threshold
            for other in sets
        ]
        assert tile.are_alike(i, np.arange(len(sets))).tolist() == is_similar
        is_similar[i] = False
        assert tile.candidates[i, is_similar].all()


@pytest.mark.parametrize("block_rows", [512, 16])
def test_minhash_scales_linearly_on_templated_documents(spark, monkeypatch, block_rows):
    minhash = MinHash(words=3, threshold=0.85, block_rows=block_rows)
    original_init = TileSets.__init__
    original_are_alike = TileSets.are_alike

    def count_operations(n_texts):
        n_loaded = spark.sparkContext.accumulator(0)
        n_compared = spark.sparkContext.accumulator(0)
        monkeypatch.setattr(
            TileSets,
            "__init__",
            lambda *args: n_loaded.add(len(args[2])) or original_init(*args),
        )
        monkeypatch.setattr(
            TileSets,
            "are_alike",
            lambda *args: n_compared.add(len(args[2])) or original_are_alike(*args),
        )
        # Pairwise similarity is 74%, and every tenth text has a true near-duplicate.
        texts = make_templated_texts(n_texts)
        texts += [f"{text} more" for text in texts[::10]]
        actual = collect_by_id(
            find_near_duplicates(make_documents(spark, texts), minhash), "component_id"
        )
        assert [actual[n] for n in range(len(texts))] == [
            *range(n_texts),
            *range(0, n_texts, 10),
        ]
        return np.array([n_loaded.value, n_compared.value])

    small_counts = count_operations(100)
    large_counts = count_operations(400)
    assert (
        (small_counts > 0).all()
        and (large_counts < 5 * small_counts).all()
        and (large_counts < 3 * 400).all()
    )


def test_clusters_dissimilar_to_first_document_and_near_threshold_pairs(spark):
    first, *seeds = make_templated_texts(3)
    texts = [first, *(f"{seed} more{n}" for n in range(60) for seed in seeds)]
    texts += make_templated_texts(90, own_words=lambda i: i % 45)[3:]
    expected = reference_components(
        [reference_shingles(t, 3) for t in texts], Fraction(85, 100)
    )
    minhash = MinHash(words=3, threshold=0.85, block_rows=40)
    assert (
        collect_by_id(
            find_near_duplicates(make_documents(spark, texts), minhash), "component_id"
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group_with_edge_case_rows(spark):
    text = " ".join(make_random_words(7, 100))
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (None, text),
    ]
    rows += [(8, None), (9, None), (10, "b"), (10, "a")]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert bag(deduplicated_df, "doc_id", "text") == {
        (None, text): 2,
        **dict.fromkeys([(3, text + " more"), (8, None), (9, None), (10, "a")], 1),
    }
    assert_extra_columns_preserved(deduplicated_df)
    assert bag(find_near_duplicates(docs), "doc_id", "component_id", "kept") == {
        **{(3, 3, True): 2, (5, 3, False): 1, (None, None, True): 2, (10, 10, True): 2},
        **{(8, 8, True): 1, (9, 9, True): 1},
    }
    assert find_near_duplicates(docs.limit(0)).collect() == []


def test_minhash_matches_sql_on_sample_documents(spark, sample_folder):
    duplicates_df = queries.duplicate_documents(spark, sample_folder)
    assert_matches_corpus_sql(
        duplicates_df, queries_sql.DUPLICATE_DOCUMENTS, sample_folder, "documents"
    )
