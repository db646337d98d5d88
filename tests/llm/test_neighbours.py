"""Tests for LSH nearest neighbour search against brute-force scoring."""

import math
import os

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm import queries, queries_sql
from daybook.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from daybook.llm.neighbours import HashSearch, find_nearest_neighbours, plan_probes
from daybook.llm.reranking import rerank
from daybook.llm.vectors import to_list_array
from tests.llm.corpus import run_corpus_sql, table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def collect_neighbours_by_query(neighbours_df):
    neighbours = {}
    for query_id, rank, vec_id, score in sorted(map(tuple, neighbours_df.collect())):
        neighbours.setdefault(query_id, []).append((vec_id, score))
        assert rank == len(neighbours[query_id])
    return neighbours


def reference_neighbours(vectors, query_id, k):
    scores = (vectors * vectors[query_id]).sum(axis=1)
    return [i for i in np.argsort(-scores, kind="stable").tolist() if i != query_id][:k]


def test_hadamard_transform_matches_matrix_multiplication():
    indices = np.arange(16)
    matrix = (-1.0) ** np.bitwise_count(indices[:, None] & indices) / 4
    columns = np.random.default_rng(1).standard_normal((16, 5))
    assert hadamard_transform(columns) == pytest.approx(matrix @ columns)


@pytest.mark.parametrize(("width", "bits"), [(48, 10), (20, 3), (64, 0)])
def test_probes_start_at_query_bucket_and_cover_all_buckets(width, bits):
    vectors = np.random.default_rng(2).standard_normal((50, width))
    lsh = CrossPolytopeLSH(width, bits)
    all_probes = lsh.probes(vectors, table=1, n_probes=5_000)
    assert np.array_equal(
        all_probes[:, 0], lsh.buckets(1e200 * vectors, range(2))[:, 1]
    )
    assert (np.sort(all_probes) == np.arange(2**bits)).all()
    assert np.array_equal(lsh.probes(vectors, table=1, n_probes=7), all_probes[:, :7])


def test_clustered_vectors_reach_target_recall_with_few_probes():
    rng = np.random.default_rng(3)
    query_vectors = rng.standard_normal((200, 64))
    neighbours = query_vectors + 0.5 * rng.standard_normal((200, 64))
    plan = plan_probes(
        query_vectors,
        np.arange(200),
        neighbours,
        CrossPolytopeLSH(64, 21),
        HashSearch(),
    )
    assert (
        plan.recall >= 0.96 and plan.tables * plan.probes < 2**plan.hashing.bits / 1_000
    )


@pytest.mark.parametrize("matrix_rows", [1, 32, 10_000])
@pytest.mark.parametrize("n_values", [1, 3, 1_000])
def test_rerank_matches_brute_force_over_probed_buckets(matrix_rows, n_values):
    rng = np.random.default_rng(6)
    vectors = (1 + rng.integers(n_values, size=(3_000, 6))) / 7
    ids = rng.permutation(3_000)
    buckets = np.minimum(rng.geometric(0.15, len(ids)), 63)
    probed = [np.flatnonzero(rng.random(64) < 0.6) for _ in range(200)]
    candidates = pa.table(
        {"id": ids, "vector": to_list_array(vectors), "bucket": 64 + buckets}
    )
    query_table = candidates[:200].append_column("probed", pa.array(probed))
    query_table = query_table.append_column("floor", pa.array([None, math.inf] * 100))

    expected = []
    for query in range(0, 200, 2):
        scores = np.cumsum(vectors * vectors[query], axis=1)[:, -1]
        order = np.lexsort((ids, -scores))
        top_k = order[np.isin(buckets[order], probed[query]) & (order != query)][:5]
        expected += [(ids[query], ids[i], scores[i]) for i in top_k]
    actual = rerank(
        candidates, query_table, k=5, width=6, shift=6, matrix_rows=matrix_rows
    )
    assert list(zip(*actual.to_pydict().values())) == expected


@pytest.mark.parametrize(
    "search", [HashSearch(), HashSearch(tile_rows=100, tables_at_once=3)]
)
def test_recall_with_varying_norms_dense_cluster_and_duplicates(spark, search):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((1_800, 40)) * rng.lognormal(0, 0.5, (1_800, 1))
    vectors[:600] = vectors[0] + 0.01 * rng.standard_normal((600, 40))
    vectors[600:700] = vectors[600]
    vectors = rng.permutation(vectors)
    df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    actual = collect_neighbours_by_query(
        find_nearest_neighbours(df, df.filter("vec_id % 3 = 0"), 10, search)
    )

    hits = 0
    for query in range(0, len(vectors), 3):
        ids, scores = map(list, zip(*actual[query]))
        assert len(set(ids)) == 10 and query not in ids
        assert scores == pytest.approx(vectors[ids] @ vectors[query], rel=1e-12)
        assert actual[query] == sorted(
            actual[query], key=lambda pair: (-pair[1], pair[0])
        )
        hits += len(set(ids) & set(reference_neighbours(vectors, query, 10)))
    assert hits / (10 * len(actual)) >= 0.9


def test_retries_queries_with_fewer_than_k_results(spark):
    vectors = np.random.default_rng(5).standard_normal((300, 32))
    df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    low_recall_search = HashSearch(tables=1, recall=0.01, bucket_rows=1)
    actual = collect_neighbours_by_query(
        find_nearest_neighbours(df, df.filter("vec_id < 30"), 10, low_recall_search)
    )
    assert {
        query: len(neighbours) for query, neighbours in actual.items()
    } == dict.fromkeys(range(30), 10)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (12, [1.0, 0.0]),
    ]
    rows += [(11, [1.0, 0.0]), (11, [1.0, 0.0]), (13, [-2.0]), (14, [0.0, 3.0, 4.0])]
    df = with_conflicting_columns(
        table(spark, VECTOR_SCHEMA, rows), "rank", "score", "query_id"
    )
    assert collect_neighbours_by_query(find_nearest_neighbours(df, df, k=20)) == {
        10: [(11, 1), (12, 1), (14, 0), (13, -2)],
        11: [(10, 1), (12, 1), (14, 0), (13, -2)],
        12: [(10, 1), (11, 1), (14, 0), (13, -2)],
        13: [(14, 0), (10, -2), (11, -2), (12, -2)],
        14: [(10, 0), (11, 0), (12, 0), (13, 0)],
    }
    single_row_df = df.filter("vec_id = 10")
    for rows, query_df in (
        (single_row_df, single_row_df),
        (df.limit(0), df),
        (df, df.limit(0)),
    ):
        result_df = find_nearest_neighbours(rows, query_df)
        assert (
            result_df.columns == ["query_id", "rank", "vec_id", "score"]
            and result_df.collect() == []
        )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_recall_on_sample_embeddings(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    expected = run_corpus_sql(
        queries_sql.TRUE_EMBEDDING_NEIGHBOURS, folder, "embeddings"
    )
    actual = queries.embedding_neighbours(spark, folder).toArrow()
    assert actual.schema.types == expected.schema.types and len(actual) == len(expected)
    matched = actual.join(
        expected, ["query_id", "vec_id"], join_type="inner", right_suffix="_true"
    )
    assert len(matched) >= 0.95 * len(expected)
    assert matched["score"].to_numpy() == pytest.approx(
        matched["score_true"].to_numpy(), abs=1e-14
    )
