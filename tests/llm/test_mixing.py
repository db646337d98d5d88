"""Tests for source mixing: capped shares, min-cost flow allocation and document sampling."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle, product

import pytest
from pyspark.sql import functions as F

from daybook.llm import queries, queries_sql
from daybook.llm.flow import STEPS_PER_EPOCH, solve_word_allocation
from daybook.llm.mixing import mix_sources, explode_copies, cyclic_weights, word_count
from daybook.llm.quotas import capped_shares
from tests.builders import bag
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_matches_corpus_sql,
    collect_by_id,
    table,
    with_conflicting_columns,
    write_tables,
)

SIZED_DOCUMENT_SCHEMA = "doc_id long, sources array<string>, size long"


def run_mix_sources(docs, weights, **options):
    return mix_sources(docs, weights, F.col("sources"), F.col("size"), **options)


def reference_targets(sizes):
    """Allocate 150% of the total size by cyclic weights 3, 1, 2, redistributing excess over caps."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = dict(zip(names, cycle((3, 1, 2))))
    targets = dict.fromkeys(names, 0)
    excess = Fraction(3, 2) * sum(sizes.values())
    while excess:
        per_weight = excess / sum(weights.values())
        excess = 0
        for name in list(weights):
            targets[name] += per_weight * weights[name]
            if targets[name] >= 2 * sizes[name]:
                excess, targets[name] = (
                    excess + targets[name] - 2 * sizes[name],
                    2 * sizes[name],
                )
                del weights[name]
    return {name: float(target) for name, target in targets.items()}


@pytest.mark.parametrize(("total", "rest"), [(100, 50), (1_000, 99)])
def test_capped_shares_redistributes_excess(spark, total, rest):
    rows = [("a", 6, 10), ("b", 3, 40), ("c", 1, 99), ("d", 0, 99), ("e", None, 99)]
    df = table(spark, "name string, weight int, cap long", rows)
    shares_df = df.withColumn(
        "share", capped_shares(df, total, F.col("weight"), F.col("cap"))
    )
    assert collect_by_id(shares_df, "share", key="name") == {
        "a": 10,
        "b": 40,
        "c": rest,
        "d": 0,
        "e": 0,
    }


@pytest.mark.parametrize("seed", range(20))
def test_word_allocation_is_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = [("a",), ("a", "b"), ("b", "c")]
    sizes = {pattern: rng.randint(0, 3) for pattern in patterns}
    quotas = {source: rng.randint(0, 5) for source in "abc"}
    edges = [(pattern, source) for pattern in patterns for source in pattern]

    def score_allocation(allocation):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), n in zip(edges, allocation, strict=True):
            outflow[pattern] += n
            inflow[source] += n
        if any(outflow[p] > 2 * sizes[p] for p in patterns) or inflow - Counter(quotas):
            return -1, 0
        costs = (
            -(-STEPS_PER_EPOCH * n // sizes[p])
            for p in outflow
            for n in range(1, outflow[p] + 1)
        )
        return sum(allocation), -sum(costs)

    flow = solve_word_allocation(sizes, quotas, max_epochs=2)
    best_score = max(map(score_allocation, product(range(6), repeat=len(edges))))
    assert (
        score_allocation([flow[pattern][source] for pattern, source in edges])
        == best_score
    )


@pytest.mark.parametrize("shape", ["star", "chain"])
def test_large_connected_component_meets_all_quotas(shape):
    names = [str(i) for i in range(30_000)]
    neighbours = ["hub"] * len(names) if shape == "star" else names[1:] + names[:1]
    sizes = dict.fromkeys(zip(names, neighbours), 100)
    quotas = dict(zip(names, cycle((190, 20, 90)))) | {
        "hub": 80 * neighbours.count("hub")
    }
    inflow = Counter()
    for allocation in solve_word_allocation(sizes, quotas, max_epochs=2).values():
        assert sum(allocation.values()) <= 200
        inflow.update(allocation)
    assert inflow == Counter(quotas)


def test_overlapping_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(2)
    patterns = [["web"]] * 6 + [["books"], ["web", "books"], ["news", "books"], [None]]
    rows = [
        (n, rng.choice(patterns), int(rng.paretovariate(1.5) * 20))
        for n in range(3_000)
    ]
    docs = table(spark, SIZED_DOCUMENT_SCHEMA, rows)
    weights = {"web": 3, "books": 2, "news": 1, None: 1}
    mix = run_mix_sources(docs, weights, budget=1.2)
    sampled_rows = mix.documents.collect()

    sampled_words, (_, longest_doc_sources, max_size) = Counter(), max(
        rows, key=lambda row: row[2]
    )
    for row in sampled_rows:
        assert row.copies == len(row.credited) <= 2 and set(row.credited) <= set(
            row.sources
        )
        for source in row.credited:
            sampled_words[source] += row.size
    for source, _, target, routed in mix.sources.collect():
        # One document holds most of the words shared by news and books, and it can't be split.
        tolerance = max_size / 2 if source in longest_doc_sources else 0.01 * target
        assert (
            routed == round(target) and abs(sampled_words[source] - target) <= tolerance
        )
    copies = bag(mix.documents, "doc_id", "copies")
    assert (
        bag(
            run_mix_sources(docs.repartition(7), weights, budget=1.2).documents,
            "doc_id",
            "copies",
        )
        == copies
    )
    assert (
        bag(
            run_mix_sources(docs, weights, budget=1.2, seed=1).documents,
            "doc_id",
            "copies",
        )
        != copies
    )


@pytest.mark.parametrize("budget", [0.3, 0.5, 1.7])
def test_meets_budget_with_skewed_document_sizes(spark, budget):
    docs = table(
        spark,
        SIZED_DOCUMENT_SCHEMA,
        [(n, ["web"], 20 if n else 20_000) for n in range(3_001)],
    )
    mixed_df = run_mix_sources(docs, {"web": 1}, budget=budget).documents
    assert (
        abs(mixed_df.selectExpr("sum(size * copies)").first()[0] - budget * 80_000)
        <= 20
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *[(1, ["a", "a"], 5)] * 2,
        *[(None, ["a"], 7), (2, ["a"], None), (3, ["a"], 0), (4, None, 9), (5, [], 9)],
        *[(6, ["unweighted"], 9), (7, ["a"], 10**12)],
    ]
    docs = with_conflicting_columns(
        table(spark, SIZED_DOCUMENT_SCHEMA, rows), "copies", "credited"
    )
    mixed_df = run_mix_sources(docs, {"a": 1}, budget=5).documents
    assert bag(mixed_df, "doc_id", "copies") == {
        (1, 2): 2,
        **dict.fromkeys([(None, 2), (2, 0), (3, 0), (4, 0), (5, 0), (6, 0), (7, 2)], 1),
    }
    assert bag(explode_copies(mixed_df), "doc_id") == {(1,): 4, (None,): 2, (7,): 2}
    assert_extra_columns_preserved(mixed_df)
    empty_mix = run_mix_sources(docs.limit(0), cyclic_weights(1))
    assert empty_mix.documents.count() == empty_mix.sources.count() == 0


def test_scales_to_100k_sources(spark):
    docs = spark.range(200_000).selectExpr(
        "id AS doc_id", "array(string(id % 100000)) AS sources", "1 + id % 37 AS size"
    )
    sizes = Counter()
    for doc_id in range(200_000):
        sizes[str(doc_id % 100_000)] += 1 + doc_id % 37
    mix = run_mix_sources(docs, cyclic_weights(3, 1, 2), budget=1.5)
    targets = reference_targets(sizes)
    assert collect_by_id(mix.sources, "target", key="source") == pytest.approx(targets)
    totals_df = mix.documents.groupBy(F.col("sources")[0]).agg(
        F.expr("sum(size * copies)")
    )
    assert all(
        abs(n_words - targets[source]) <= 37 / 2 + 1
        for source, n_words in bag(totals_df)
    )


def test_connected_components_of_sources_are_solved_independently(spark):
    patterns = [["a"], ["a", "b"], ["b", "c"], ["d"]]
    rows = [
        (doc_id, [f"{name}{component}" for name in patterns[doc_id % 4]], 1)
        for component in range(50)
        for doc_id in range(400)
    ]
    weights = [(f"{name}{component}", 1) for component in range(50) for name in "abbcd"]
    weights = table(spark, "source string, weight int", weights)
    mix = run_mix_sources(
        table(spark, SIZED_DOCUMENT_SCHEMA, rows), weights, budget=1.25
    )
    sampled_words = bag(mix.documents.select(F.explode("credited")))
    expected = {"a": 100, "b": 200, "c": 100, "d": 100}
    assert sampled_words == {
        (f"{name}{n}",): n_words
        for n in range(50)
        for name, n_words in expected.items()
    }


def test_sizes_and_targets_with_null_source_match_brute_force(spark, tmp_path):
    rng = random.Random(3)
    sources = [None, "", "B", "a", "é", "\uffee", "😀", "mute"]
    rows = [
        (doc_id, source, None if source == "mute" else "w " * rng.randint(0, 30))
        for doc_id, source in enumerate(
            rng.choices(sources, [9, 1, 5, 2, 9, 1, 4, 1], k=1_000)
        )
    ]
    docs = table(spark, "doc_id long, source string, text string", rows)
    mixed_df = queries.source_mix(spark, write_tables(tmp_path, documents=docs))
    sizes, sampled_words = Counter(), Counter()
    actual = collect_by_id(mixed_df, "size", "source_size", "target", "taken")
    for doc_id, source, text in rows:
        sizes[source] += len((text or "").split())
        sampled_words[source] += actual[doc_id][3]
    targets = reference_targets(sizes)
    for doc_id, source, text in rows:
        expected = len((text or "").split()), sizes[source], targets[source]
        assert actual[doc_id][:3] == pytest.approx(expected)
    assert dict(sampled_words) == pytest.approx(targets, rel=0.01)


def test_word_count_splits_on_ascii_whitespace_only(spark):
    df = table(
        spark, "text string", [[None], [""], [" a\x0bb\xa0c\r\n"], ["w " * 50_000]]
    )
    assert sorted(bag(df.select(word_count(F.col("text")))).elements()) == [
        (0,),
        (0,),
        (2,),
        (50_000,),
    ]


def test_source_mix_meets_targets_on_sample_documents(spark, sample_folder):
    mixed_df = queries.source_mix(spark, sample_folder)
    assert_matches_corpus_sql(
        mixed_df, queries_sql.SOURCE_TARGETS, sample_folder, "documents"
    )
    rows = mixed_df.collect()
    source_stats = {row.source: (row.source_size, row.target) for row in rows}
    assert sum(target for _, target in source_stats.values()) == pytest.approx(
        1.5 * sum(r.size for r in rows)
    )
    targets_per_weight = set()
    for i, source in enumerate(sorted(source_stats)):
        source_rows, (source_size, target) = [
            row for row in rows if row.source == source
        ], source_stats[source]
        assert (
            source_size == sum(row.size for row in source_rows)
            and target <= 2 * source_size
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.01)
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        if target < 2 * source_size:
            targets_per_weight.add(round(target / (3, 1, 2)[i % 3], 3))
    assert len(targets_per_weight) == 1
