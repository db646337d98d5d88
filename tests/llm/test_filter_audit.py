"""Tests for the filter order audit against applying the filters sequentially."""

import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.llm import queries, queries_sql
from daybook.llm.filter_audit import (
    audit_filters,
    compute_shapley_sums,
    count_subset_survivors,
)
from daybook.llm.text_filters import compute_text_stats
from tests.builders import bag
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_matches_corpus_sql,
    make_random_words,
    table,
    with_conflicting_columns,
    write_tables,
)

METRIC_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_code_points",
    "n_capitals",
    "has_symbol",
    "is_repeat",
)


@pytest.mark.parametrize("n_filters", [1, 2, 5, 7])
def test_counts_passing_rows_for_every_filter_subset(n_filters):
    mask_counts = np.random.default_rng(n_filters).integers(0, 50, (3, 2**n_filters))
    masks = np.arange(2**n_filters)
    pass_counts = count_subset_survivors(mask_counts)
    assert np.array_equal(pass_counts, mask_counts @ (masks[:, None] & masks == 0))
    n_orders = len(list(permutations(range(n_filters))))
    assert np.array_equal(
        compute_shapley_sums(pass_counts).sum(axis=1),
        n_orders * mask_counts[:, 1:].sum(axis=1),
    )


def test_every_order_matches_row_by_row_filtering(spark):
    rng = random.Random(1)
    filter_names = ("short", "loud", "copy")
    rows = [
        (rng.choice(["en", "de", None]), *rng.choices([True, False, None], k=4))
        for _ in range(300)
    ]
    expected = {}
    for lang in ("en", "de", None):
        lang_rows = [
            ({n for n, f in zip(filter_names, r[1:]) if f}, r[4])
            for r in rows
            if r[0] == lang
        ]
        for order in permutations(filter_names):
            remaining = lang_rows
            for step, name in enumerate(order, 1):
                removed = [row for row in remaining if name in row[0]]
                remaining = [row for row in remaining if name not in row[0]]
                expected[lang, order, step, name] = [
                    len(remaining),
                    len(removed),
                    sum(name in failed for failed, _ in lang_rows) - len(removed),
                    sum(failed == {name} for failed, _ in lang_rows),
                    sum(bool(is_good) for _, is_good in removed),
                ]
    for (lang, _, _, name), counts in expected.items():
        counts.append(
            sum(c[1] for key, c in expected.items() if (key[0], key[3]) == (lang, name))
        )

    schema = "lang string, short boolean, loud boolean, copy boolean, good boolean"
    flagged_df = with_conflicting_columns(
        table(spark, schema, rows), "part", "mask", "marks", "step"
    )
    failures = {name: F.col(name) for name in filter_names}
    audit_df = audit_filters(
        flagged_df, failures, F.col("lang"), {"good_lost": F.col("good")}
    )
    assert {
        (r[0], tuple(r[1]), *r[2:4]): list(r[4:]) for r in audit_df.collect()
    } == expected
    assert audit_filters(flagged_df, failures, orders=[["copy", "short"]]).count() == 2
    assert audit_filters(flagged_df.limit(0), failures).collect() == []
    with pytest.raises(ValueError, match="repeats a filter"):
        audit_filters(flagged_df, failures, orders=[["copy", "copy"]])


def test_text_stats_handle_edge_case_rows(spark):
    rows = [
        (3, None),
        (2, ""),
        (5, "A a\x0bA\xa0É|"),
        (5, "A a\x0bA\xa0É|"),
        (None, ""),
    ]
    rows += [(6, "😀 " * 200_000), (None, "x"), (7, "x")]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), *METRIC_COLUMNS
    )
    stats_df = compute_text_stats(docs)
    assert bag(stats_df, "doc_id", *METRIC_COLUMNS) == {
        (3, 0, 0, 0, 0, False, True): 1,
        (2, 0, 0, 0, 0, False, False): 1,
        (None, 0, 0, 0, 0, False, False): 1,
        (5, 3, 3, 8, 2, True, False): 2,
        (6, 200_000, 1, 400_000, 0, False, False): 1,
        (None, 1, 1, 1, 0, False, False): 1,
        (7, 1, 1, 1, 0, False, False): 1,
    }
    assert_extra_columns_preserved(stats_df)
    assert compute_text_stats(docs.limit(0)).collect() == []


@pytest.mark.parametrize("n_rows", [None, 0])
def test_filter_interactions_match_sql_at_thresholds(spark, tmp_path, n_rows):
    words = list(dict.fromkeys(make_random_words(2, 200)))
    texts = [None, "", "Aaaaaaaaaa", "Aaaaaaaaa", "A😀😀😀😀😀😀😀😀", "a#", "a#"]
    texts += map(
        " ".join, [words[:99], words[:100], words[:80] + words[:20], words[:79] * 2]
    )
    texts += [" ".join(words[:79] + words[:21]), " ".join(words[:100])]
    rows = [(n, text, [None, "", "en"][n % 3]) for n, text in enumerate(texts)][:n_rows]
    labels = [(0, 1, 1), (1, None, 1), (6, 1, None), (12, 1, 0), (99, 1, 1)]
    folder = write_tables(
        tmp_path,
        documents=table(spark, "doc_id long, text string, lang string", rows),
        labels=table(spark, "doc_id long, quality int, toxic int", labels),
    )
    actual_df = queries.filter_interactions(spark, folder)
    assert_matches_corpus_sql(
        actual_df, queries_sql.FILTER_INTERACTIONS, folder, "documents", "labels"
    )


def test_filter_interactions_match_sql_on_sample_data(spark, sample_folder):
    actual_df = queries.filter_interactions(spark, sample_folder)
    sql = queries_sql.FILTER_INTERACTIONS
    assert_matches_corpus_sql(actual_df, sql, sample_folder, "documents", "labels")
