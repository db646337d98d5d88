"""Test product quantization against a brute-force reference that uses Python integers."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import queries, queries_sql
from daybook.llm.orchard import OrchardIndex
from daybook.llm.vector_codes import decode_vectors, encode_vectors, fit_codebooks
from tests.builders import bag, get_physical_plan
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_matches_corpus_sql,
    collect_by_id,
    table,
    with_conflicting_columns,
    write_tables,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
POINTS = st.lists(
    st.tuples(st.integers(-3, 3), st.integers(-3, 3)), min_size=1, max_size=20
)


def find_nearest_centroid(centroids, point):
    distances = [
        sum((a - b) ** 2 for a, b in zip(centroid, point)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_product_quantization(vectors, n_parts, n_entries, rounds):
    """Return the codebooks and each vector's code and error. `vectors` must be sorted by ID."""
    subvector_dim = math.ceil(max(map(len, vectors)) / n_parts)
    scaled_vectors = [
        [math.floor(4096 * x) for x in vector] + [0] * n_parts * subvector_dim
        for vector in vectors
    ]
    codebooks, assignments = [], []
    for subspace in range(n_parts):
        subvectors = [
            scaled[subspace * subvector_dim : (subspace + 1) * subvector_dim]
            for scaled in scaled_vectors
        ]
        centroids = subvectors[:n_entries]
        for _ in range(rounds):
            labels = [
                find_nearest_centroid(centroids, subvector)[0]
                for subvector in subvectors
            ]
            for cluster in set(labels):
                members = [
                    subvector
                    for subvector, label in zip(subvectors, labels)
                    if label == cluster
                ]
                centroids[cluster] = [
                    sum(values) // len(members) for values in zip(*members)
                ]
        codebooks.append(centroids)
        assignments.append(
            [find_nearest_centroid(centroids, subvector) for subvector in subvectors]
        )
    encoded = [
        (bytes(label for label, _ in matches), sum(d for _, d in matches))
        for matches in zip(*assignments)
    ]
    return codebooks, [
        (code, error if error < 2**63 else None) for code, error in encoded
    ]


@settings(max_examples=300, deadline=None)
@given(POINTS, POINTS)
def test_nearest_search_is_exact_with_ties_and_duplicate_centroids(centroids, points):
    result = OrchardIndex(np.array(centroids)).nearest(np.array(points))
    assert list(zip(*result)) == [
        find_nearest_centroid(centroids, point) for point in points
    ]


def test_nearest_search_prunes_most_centroids_in_large_codebook():
    rng = np.random.default_rng(3)
    index = OrchardIndex(rng.integers(0, 4096, (256, 2)))
    index.nearest(rng.integers(0, 4096, (1_000, 2)))
    assert index.n_measured < 1_000 * 256 / 5


@pytest.mark.parametrize("magnitude", [1.0, 0.001, 1e12], ids=["plain", "ties", "huge"])
def test_edge_case_vectors_match_brute_force(spark, magnitude):
    rng = random.Random(4)
    vectors = [
        [rng.uniform(-magnitude, magnitude) for _ in range(7)] for _ in range(60)
    ]
    vectors = [vectors[0], vectors[0], *vectors, [], [0.0] * 7, [magnitude], vectors[5]]
    ids = [*range(-5, len(vectors) - 6), None]
    invalid_rows = [
        (-9, None),
        (-8, [1.0, None]),
        (-7, [math.nan]),
        (-6, [math.inf] * 20),
    ]
    df = table(
        spark,
        VECTOR_SCHEMA,
        rng.sample([*zip(ids, vectors), *invalid_rows], len(ids) + 4),
    )
    df = with_conflicting_columns(df, "code", "error").repartition(3)

    codebooks = fit_codebooks(df, n_parts=4, n_entries=5, rounds=3)
    expected_centroids, expected_codes = reference_product_quantization(
        vectors, n_parts=4, n_entries=5, rounds=3
    )
    encoded_df = encode_vectors(df, codebooks)
    assert codebooks.entries.tolist() == expected_centroids
    assert collect_by_id(encoded_df, "code", "error", key="vec_id") == dict(
        zip(ids, expected_codes)
    )
    assert_extra_columns_preserved(encoded_df)


def test_decodes_valid_codes_to_centroids_and_invalid_codes_to_null(spark):
    train_df = table(
        spark, VECTOR_SCHEMA, [(0, [0.5, -0.25]), (1, [1.0, 2.0]), (1, [1.0, 2.0])]
    )
    codebooks = fit_codebooks(train_df, n_parts=2)
    unseen_df = table(spark, VECTOR_SCHEMA, [(2, [0.5, 1.5]), (3, [1.0, 2.0, 3.0])])
    encoded_df = encode_vectors(train_df.union(unseen_df), codebooks)
    assert bag(encoded_df, "code", "error") == {
        (b"\0\0", 0): 1,
        (b"\1\1", 0): 2,
        (b"\0\1", 2048**2): 1,
        (None, None): 1,
    }
    assert "Exchange" not in get_physical_plan(encoded_df)
    codes = [None, b"\0\1", b"\0", b"\3\0", b"\1\0"]
    decoded_df = decode_vectors(
        table(spark, "vec_id long, code binary", enumerate(codes)), codebooks
    )
    expected = [None, [0.5, 2.0], None, None, [1.0, -0.25]]
    assert collect_by_id(decoded_df, "embedding", key="vec_id") == dict(
        enumerate(expected)
    )


@pytest.mark.parametrize("n_rows", [0, 1, 3, 40])
def test_embedding_codes_match_sql_with_few_rows_and_null_labels(
    spark, tmp_path, n_rows
):
    rng = random.Random(5)
    rows = [
        (n, [rng.gauss() for _ in range(16)] if n % 7 else None, [None, 1, 2][n % 3])
        for n in range(n_rows)
    ]
    schema = "vec_id long, embedding array<float>, label int"
    folder = write_tables(tmp_path, embeddings=table(spark, schema, rows))
    result_df = queries.embedding_codes(spark, folder)
    assert_matches_corpus_sql(
        result_df, queries_sql.EMBEDDING_CODES, folder, "embeddings"
    )


def test_embedding_codes_match_sql_on_sample_data(spark, sample_folder):
    result_df = queries.embedding_codes(spark, sample_folder)
    assert_matches_corpus_sql(
        result_df, queries_sql.EMBEDDING_CODES, sample_folder, "embeddings"
    )
