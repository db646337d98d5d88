"""Tests for near-duplicate embedding detection against brute-force pairwise comparison."""

import math
import os
import threading
from contextlib import contextmanager, suppress
from itertools import combinations, product

import numpy as np
import pytest

from daybook.llm import queries, queries_sql
from daybook.llm.embedding_dedup import (
    GraphSearch,
    find_embedding_duplicates,
    pair_shards,
)
from daybook.llm.hnsw import MAX_BEAM, Shard
from daybook.llm.waves import CheckpointManifest
from daybook.session import materialize
from tests.builders import bag
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_matches_corpus_sql,
    collect_by_id,
    reference_component_labels,
    table,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_near_duplicate_vectors(n_base, n_pairs, cluster_size):
    """Generate random vectors, neighbours on both sides of 0.95 similarity, and a dense cluster."""
    rng = np.random.default_rng(10)
    base = unit(rng.standard_normal((n_base, 48)))
    noise = unit(rng.standard_normal((n_pairs + cluster_size, 48)))
    neighbours = base[:n_pairs] + noise[:n_pairs] * rng.uniform(0.2, 0.4, (n_pairs, 1))
    noise_scales = rng.choice([0.1, 0.2], (cluster_size, 1))
    return rng.permutation(
        unit(np.vstack([base, neighbours, base[-1] + noise_scales * noise[n_pairs:]]))
    )


def test_audit_widens_beam_to_achieve_recall_on_held_out_queries():
    vectors = make_near_duplicate_vectors(4_000, 0, 300)
    shard = Shard.build(vectors, 0.95)
    assert [len(layer) for layer in shard.layers] == [16, 268, 4_300]
    beam = shard.audited_beam(shard.probes(seed=1), 1, recall=0.99)
    assert 1 < beam <= MAX_BEAM

    probes = shard.probes(seed=2)
    expected = set(zip(*np.nonzero(probes @ vectors.T >= 0.95)))
    actual = {
        pair
        for query_ids, nodes, is_complete in shard.matches(probes, beam)
        for pair in (product if is_complete else zip)(query_ids, nodes)
    }
    assert actual <= expected and len({query for query, _ in actual}) >= 0.97 * len(
        probes
    )


def test_default_audit_achieves_high_recall_at_threshold():
    search = GraphSearch()
    shard = Shard.build(make_near_duplicate_vectors(6_000, 0, 0), 0.95)
    beam = shard.audited_beam(shard.probes(seed=1), search.beam, search.recall)
    unseen = np.vstack([shard.probes(seed) for seed in range(2, 6)])
    assert sum(
        len(match.queries) for match in shard.matches(unseen, beam)
    ) > 0.998 * len(unseen)


def test_dense_cluster_links_are_counted_without_enumeration():
    noise = unit(np.random.default_rng(11).standard_normal((2_000, 48)))
    vectors = unit(np.eye(48)[0] + noise * np.linspace(0.01, 0.17, len(noise))[:, None])
    matches = list(Shard.build(vectors, 0.95).matches(vectors, beam=8))
    n_listed = sum(len(match.nodes) for match in matches if not match.is_complete)
    n_counted = sum(
        len(match.queries) * len(match.nodes) for match in matches if match.is_complete
    )
    assert (
        n_listed + n_counted
        == np.count_nonzero(vectors @ vectors.T >= 0.95)
        > 5 * n_listed
    )


@pytest.mark.parametrize(
    "search", [GraphSearch(min_shards=1), GraphSearch(shard_rows=400, min_shards=1)]
)
def test_recall_against_brute_force(spark, search):
    vectors = make_near_duplicate_vectors(1_200, 400, 200)
    is_linked = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)
    df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    actual = collect_by_id(
        find_embedding_duplicates(df, search), "n_links", "component_id", key="vec_id"
    )
    n_links, components = np.array([actual[vec_id] for vec_id in range(len(vectors))]).T

    true_links = is_linked.sum(axis=1)
    assert (n_links <= true_links).all() and np.mean(
        n_links[true_links > 0] / true_links[true_links > 0]
    ) > 0.98
    expected = reference_component_labels(
        range(len(vectors)), zip(*np.nonzero(np.triu(is_linked)))
    )
    assert all(
        expected[vec_id] == expected[label] for vec_id, label in enumerate(components)
    )
    assert np.mean(components == list(expected.values())) > 0.99


@pytest.mark.parametrize("n_shards", [1, 2, 7, 8])
def test_each_shard_pair_is_generated_once(spark, n_shards):
    shards = spark.range(n_shards).toDF("shard")
    pairs = bag(
        pair_shards(shards, n_shards, range(1, n_shards // 2 + 1)), "shard", "host"
    )
    assert sorted(map(sorted, pairs.elements())) == list(
        map(list, combinations(range(n_shards), 2))
    )


def test_each_shard_has_its_own_task_and_is_shuffled_once(spark, written_plans):
    find_embedding_duplicates(
        table(
            spark,
            VECTOR_SCHEMA,
            enumerate(make_near_duplicate_vectors(100, 10, 10).tolist()),
        )
    )
    cogroup_plans = [plan for plan in written_plans if "FlatMapCoGroupsInArrow" in plan]
    assert len(cogroup_plans) == 2
    for plan in cogroup_plans:
        assert (
            plan.count("shufflepartitionidpassthrough") == 2
            and "hashpartitioning" not in plan
        )


@contextmanager
def watching_disk(spark, folder):
    """Sample the bytes used by new shuffle files and new files in `folder` while the block runs."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    roots = [*block_manager.localDirsString(), folder]
    samples = []
    stop_event = threading.Event()

    def list_files():
        return {
            f"{path}/{name}"
            for root in roots
            for path, _, names in os.walk(root)
            for name in names
        }

    def poll_disk_usage(existing_files):
        while not stop_event.wait(0.02):
            with suppress(FileNotFoundError):
                samples.append(sum(map(os.path.getsize, list_files() - existing_files)))

    monitor_thread = threading.Thread(target=poll_disk_usage, args=[list_files()])
    monitor_thread.start()
    try:
        yield samples
    finally:
        stop_event.set()
        monitor_thread.join()


def test_disk_usage_is_bounded_regardless_of_shard_count(spark, tmp_path):
    vectors = make_near_duplicate_vectors(4_000, 300, 1_500)
    df = materialize(table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist())))
    n_true_links = np.count_nonzero(vectors @ vectors.T >= 0.95) - len(vectors)
    for n_shards in (8, 64):
        search = GraphSearch(min_shards=n_shards, guests=4)
        folder = f"{tmp_path}/{n_shards}"
        with watching_disk(spark, folder) as samples:
            labelled_df = find_embedding_duplicates(df, search, progress=folder)
        assert max(samples) < (search.guests + 4) * vectors.nbytes
        assert (
            0.999 * n_true_links
            <= labelled_df.selectExpr("sum(n_links)").first()[0]
            <= n_true_links
        )


def test_interrupted_job_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    df = table(
        spark,
        VECTOR_SCHEMA,
        enumerate(make_near_duplicate_vectors(200, 50, 50).tolist()),
    )
    store_calls = []
    original_store = CheckpointManifest.store

    def fail_on_third_store(manifest, name, *args, **kwargs):
        store_calls.append(name)
        if len(store_calls) == 3:
            raise InterruptedError
        original_store(manifest, name, *args, **kwargs)

    def run(df, folder):
        return bag(
            find_embedding_duplicates(df, progress=folder),
            "vec_id",
            "n_links",
            "component_id",
        )

    monkeypatch.setattr(CheckpointManifest, "store", fail_on_third_store)
    with pytest.raises(InterruptedError):
        run(df, str(tmp_path))
    resumed = run(df.repartition(3), str(tmp_path))
    assert store_calls == ["graphs", "0", "1", "1"] and resumed == run(df, None)
    assert (
        run(df.limit(1), str(tmp_path)) == {(0, 0, 0): 1}
        and store_calls[-3] == "graphs"
    )


def test_handles_edge_case_rows(spark):
    singletons = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-1.0, 0.0],
    ]
    rows = [(vec_id, vector) for vec_id, vector in enumerate(singletons)] + [
        (7, [0.0, 0.0]),
        (8, [1.0]),
    ]
    rows += [
        (10, [1.0, 0.0]),
        (11, [1.0, -0.0]),
        (11, [1.0, 0.0]),
        (12, [1e300, 1e299]),
        (13, [1e-320, 0.0]),
    ]
    rows += [(None, [1.0, 0.0]), (20, [1.0, 0.0, 0.0])]
    vectors = with_conflicting_columns(
        table(spark, VECTOR_SCHEMA, rows), "n_links", "component_id", "kept"
    )
    labelled_df = find_embedding_duplicates(vectors)
    assert bag(labelled_df, "vec_id", "n_links", "component_id", "kept") == {
        **{(vec_id, 0, vec_id, True): 1 for vec_id in (*range(9), 20, None)},
        **{
            (10, 4, 10, True): 1,
            (11, 4, 10, False): 2,
            (12, 4, 10, False): 1,
            (13, 4, 10, False): 1,
        },
    }
    assert_extra_columns_preserved(labelled_df)
    assert find_embedding_duplicates(vectors.limit(0)).collect() == []


def test_duplicate_embeddings_match_sql_on_sample_data(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    actual_df = queries.duplicate_embeddings(spark, folder)
    assert_matches_corpus_sql(
        actual_df, queries_sql.DUPLICATE_EMBEDDINGS, folder, "embeddings"
    )
