"""Approximate nearest neighbour search by inner product, using cross-polytope LSH.

1. Calibrate: find the exact neighbours of a sample of queries, then choose the finest buckets and
   the fewest probes that meet the target recall.
2. Hash every vector into each table and compute the buckets that each query probes.
3. Group adjacent buckets into cells. A task receives a cell's vectors and the queries that probe
   it, gathers each query's candidates and scores them exactly (`reranking`). Skewed cells are
   split into tiles, so no bucket is capped.

Queries are shuffled only to the cells they probe, so shuffle size doesn't grow with the product of
queries and vectors. Tables are searched in waves of a few at a time to bound disk usage, and each
wave emits only candidates that improve on a query's current neighbours.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from daybook.llm.batches import (
    map_arrays,
    lengths_to_offsets,
    iter_slices,
    to_struct_array,
)
from daybook.llm.cross_polytope import CrossPolytopeLSH
from daybook.llm.reranking import MAX_BATCH_ELEMENTS, top_k_indices, rerank
from daybook.llm.vectors import (
    is_finite_nonzero,
    to_list_array,
    to_padded_matrix,
    vector_column,
)
from daybook.llm.waves import materialize_with_cleanup
from daybook.operators.joins import join_per_key, might_be_in_keys, top_per_group
from daybook.schema import DOUBLE, INT, LONG, build_schema
from daybook.session import materialize, run_concurrently, small_frame

NEIGHBOURS_SCHEMA = build_schema(query_id=LONG, rank=INT, id=LONG, score=DOUBLE)

# Split even a small table into 2 ** MIN_CELL_BITS cells so that it is searched in parallel.
MIN_CELL_BITS = 2
PROBES_PER_TASK = 2 << 20
TASKS_PER_CORE = 16


@dataclass(frozen=True)
class HashSearch:
    """Settings for searching `tables` hash tables, `tables_at_once` per wave, at a target `recall`.

    Recall is measured on `audit_queries` queries against all vectors. Buckets hold `bucket_rows`
    vectors on average, or more if needed to meet the target within `max_probes` per table. In the
    worst case there is a single bucket and the search is exact. Each task receives up to roughly
    `tile_rows` vectors and the same number of queries.
    """

    tables: int = 8
    tables_at_once: int = 4
    recall: float = 0.96
    audit_queries: int = 256
    bucket_rows: int = 4
    max_probes: int = 512
    tile_rows: int = 32_768
    seed: int = 0


@dataclass(frozen=True)
class ProbePlan:
    """The number of tables and probes per table, with the `recall` measured during calibration."""

    hashing: CrossPolytopeLSH
    tables: int
    probes: int
    recall: float


def find_nearest_neighbours(
    df: DataFrame,
    queries: DataFrame,
    k: int = 10,
    search: HashSearch = HashSearch(),
    id_col: str = "vec_id",
    embedding_col: str = "embedding",
) -> DataFrame:
    """Return the approximate top `k` rows of `df` by inner product for each query.

    The output columns are `query_id`, `rank` (1-based), the neighbour's id, and `score`, the inner
    product in double precision. Ties are broken by the smaller id, and rows with the query's own id
    are excluded. Queries with fewer than `k` results are retried with coarser buckets, so a query
    returns fewer only if there are no more candidates.

    Ids must be integers. Rows with a null id are skipped, as are vectors that are null, empty or
    zero or that contain a null or non-finite value. Shorter vectors are zero-padded. Duplicate
    rows count once, and if several queries share an id, only the smallest vector is used.
    Other columns are ignored. The result is empty if either input is empty.
    """
    vectors = _filter_valid_vectors(df, id_col, embedding_col)
    query_vectors = (
        _filter_valid_vectors(queries, id_col, embedding_col)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    query_vectors = materialize(query_vectors)
    (n_vectors, width), (n_queries, query_width) = run_concurrently(
        df.sparkSession,
        *(
            side.agg(F.count("*"), F.max(F.size("vector"))).first
            for side in (vectors, query_vectors)
        ),
    )
    if not (n_vectors and n_queries and k > 0):
        return small_frame(df.sparkSession, [], NEIGHBOURS_SCHEMA).withColumnRenamed(
            "id", id_col
        )

    bits = max(0, round(math.log2(n_vectors / search.bucket_rows)))
    finest = CrossPolytopeLSH(max(width, query_width), bits, search.seed)
    plan, vectors = run_concurrently(
        df.sparkSession,
        partial(_calibrate_probe_plan, vectors, query_vectors, k, finest, search),
        partial(_limit_duplicate_vectors, vectors, k + 1),
    )
    top_k = _search_buckets(vectors, n_vectors, query_vectors, k, plan, search)
    while plan.hashing.bits:
        completed_ids = top_k.filter(F.col("rank") == k).select(
            F.col("query_id").alias("id")
        )
        if completed_ids.count() == n_queries:
            break
        coarser = replace(plan.hashing, bits=plan.hashing.bits // 2)
        plan = replace(plan, hashing=coarser, tables=plan.tables if coarser.bits else 1)
        retry_queries = query_vectors.join(completed_ids, "id", "left_anti")
        top_k = _search_buckets(
            vectors, n_vectors, retry_queries, k, plan, search, top_k
        )
    return top_k.select(*NEIGHBOURS_SCHEMA.names).withColumnRenamed("id", id_col)


def plan_probes(
    queries: np.ndarray,
    query_idx: np.ndarray,
    neighbours: np.ndarray,
    finest: CrossPolytopeLSH,
    search: HashSearch,
) -> ProbePlan:
    """Return the cheapest plan that recalls enough true `neighbours` of `queries[query_idx]`."""
    n_needed = math.ceil(search.recall * len(neighbours))
    tables = range(search.tables)
    for bits in range(finest.bits if n_needed else 0, 0, -1):
        lsh = replace(finest, bits=bits)
        min_probes = np.full(len(neighbours), np.inf)
        for table, buckets in zip(tables, lsh.buckets(neighbours, tables).T):
            probed = lsh.probes(queries, table, search.max_probes)
            hit_idx, probe_idx = np.nonzero(probed[query_idx] == buckets[:, None])
            min_probes[hit_idx] = np.minimum(min_probes[hit_idx], probe_idx + 1)
        if (probes := np.sort(min_probes)[n_needed - 1]) < np.inf:
            return ProbePlan(
                lsh, search.tables, int(probes), np.mean(min_probes <= probes)
            )
    return ProbePlan(replace(finest, bits=0), tables=1, probes=1, recall=1.0)


def _filter_valid_vectors(df: DataFrame, id_col: str, embedding_col: str) -> DataFrame:
    vector = vector_column(df, embedding_col).alias("vector")
    vectors = df.select(F.col(id_col).cast("long").alias("id"), vector)
    return vectors.filter(F.col("id").isNotNull() & is_finite_nonzero(F.col("vector")))


def _limit_duplicate_vectors(vectors: DataFrame, n: int) -> DataFrame:
    """Deduplicate rows and keep the `n` smallest ids per vector, since larger ids lose every tie.

    Only hashes are shuffled to detect duplicates, followed by just the likely duplicate rows.
    """
    digest = F.xxhash64("vector")
    counts = vectors.groupBy(digest.alias("digest")).count()
    duplicate_digests = materialize(counts.filter(F.col("count") > 1).select("digest"))
    if not (n_digests := duplicate_digests.count()):
        return vectors
    maybe_duplicate = might_be_in_keys(digest, duplicate_digests, n_digests)
    top_n = top_per_group(
        vectors.filter(maybe_duplicate).distinct(), ["vector"], ["id"], n
    )
    return vectors.filter(~maybe_duplicate).unionByName(top_n.drop("rank"))


def _calibrate_probe_plan(
    vectors: DataFrame,
    asking: DataFrame,
    k: int,
    finest: CrossPolytopeLSH,
    search: HashSearch,
) -> ProbePlan:
    """Calibrate on sampled queries, collecting only them and their exact top `k` to the driver."""
    id_hash = F.xxhash64("id", F.lit(search.seed))
    sample = asking.orderBy(id_hash, "id").limit(search.audit_queries).toArrow()
    width = finest.width
    query_ids = sample["id"].to_numpy()
    queries = to_padded_matrix(sample["vector"], width)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_scores = np.full((len(queries), k), -np.inf)
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_slices(batch, 4 * MAX_BATCH_ELEMENTS)
        ):
            ids = chunk["id"].to_numpy()
            scores = queries @ to_padded_matrix(chunk["vector"], width).T
            scores[query_ids[:, None] == ids] = -np.inf
            top_scores = np.partition(np.hstack([top_scores, scores]), -k, axis=1)[
                :, -k:
            ]
            query_idx, vector_idx = np.nonzero(
                (scores >= top_scores[:, :1]) & (scores > -np.inf)
            )
            best = top_k_indices(
                query_idx, scores[query_idx, vector_idx], ids[vector_idx], k
            )
            matches = chunk.take(vector_idx[best]).append_column(
                "owner", pa.array(query_idx[best])
            )
            yield matches.append_column(
                "score", pa.array(scores[query_idx, vector_idx][best])
            )

    schema = f"{vectors.schema.toDDL()}, owner long, score double"
    ground_truth = top_per_group(
        vectors.mapInArrow(score_batches, schema), ["owner"], [F.desc("score"), "id"], k
    )
    ground_truth = ground_truth.select("owner", "vector").toArrow()
    neighbours = to_padded_matrix(ground_truth["vector"], width)
    return plan_probes(
        queries, ground_truth["owner"].to_numpy(), neighbours, finest, search
    )


def _search_buckets(
    vectors: DataFrame,
    n_vectors: int,
    asking: DataFrame,
    k: int,
    plan: ProbePlan,
    search: HashSearch,
    top_k: DataFrame | None = None,
) -> DataFrame:
    """Return the best `k` matches per query from its probed buckets and any previous `top_k`."""
    lsh = plan.hashing
    # An average cell fills at most half a tile, so only skewed cells are split.
    cell_bits = max(
        MIN_CELL_BITS, math.ceil(math.log2(2 * n_vectors / search.tile_rows))
    )
    shift = max(0, lsh.bits - cell_bits)

    def hash_batch(batch: pa.Array) -> pa.Array:
        return to_list_array(
            lsh.buckets(to_padded_matrix(batch, lsh.width), range(plan.tables))
        )

    buckets = map_arrays(
        F.col("vector"), "array<long>", lambda: hash_batch, MAX_BATCH_ELEMENTS
    )
    index = materialize_with_cleanup(vectors.withColumn("buckets", buckets))
    members = index.select(
        "id", "vector", F.posexplode("buckets").alias("table", "bucket")
    )
    members = members.withColumn("cell", F.shiftright("bucket", shift))
    queries = _with_probes(asking, plan, shift)
    skewed_cells = _find_skewed_cells(
        members, queries.select(F.inline("visits")), search.tile_rows
    )

    for first_table in range(0, plan.tables, search.tables_at_once):
        wave_queries = queries.withColumn("floor", F.lit(None).cast("double"))
        if top_k is not None:
            min_scores = (
                top_k.filter(F.col("rank") == k)
                .select("query_id", "score")
                .toDF("id", "floor")
            )
            wave_queries = queries.join(min_scores, "id", "left")
        probes = wave_queries.select("id", "vector", "floor", F.inline("visits"))
        in_wave = F.col("table").between(
            first_table, first_table + search.tables_at_once - 1
        )
        tiles = _group_by_tile(
            members.filter(in_wave), skewed_cells, "row", "column"
        ).cogroup(_group_by_tile(probes.filter(in_wave), skewed_cells, "column", "row"))
        scored = tiles.applyInArrow(
            lambda tile_vectors, tile_queries: rerank(
                tile_vectors, tile_queries, k, lsh.width, shift
            ),
            "query_id long, id long, score double",
        )
        if top_k is not None:
            scored = scored.unionByName(top_k.drop("rank"))
        # A neighbour found in several tables has the same score in each, so its rows share a rank.
        rank = F.dense_rank().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        )
        top_k = materialize_with_cleanup(
            scored.withColumn("rank", rank).filter(F.col("rank") <= k).distinct()
        )
    return top_k


def _with_probes(asking: DataFrame, plan: ProbePlan, shift: int) -> DataFrame:
    """Add `visits`: each `table` and `cell` a query probes, with the `probed` bucket offsets."""

    def compute_probes(vectors: pa.Array) -> pa.Array:
        matrix = to_padded_matrix(vectors, plan.hashing.width)
        probed = [
            plan.hashing.probes(matrix, table, plan.probes)
            for table in range(plan.tables)
        ]
        buckets = np.sort(np.stack(probed, axis=1))
        cells = buckets >> shift
        is_cell_start = np.diff(cells, prepend=-1) != 0
        offsets = np.append(np.flatnonzero(is_cell_start), is_cell_start.size).astype(
            np.int32
        )
        local_buckets = (buckets - (cells << shift)).ravel().astype(np.int32)
        probes = to_struct_array(
            table=pa.array(np.nonzero(is_cell_start)[1], pa.int32()),
            cell=pa.array(cells[is_cell_start]),
            probed=pa.ListArray.from_arrays(offsets, local_buckets),
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_cell_start.sum(axis=(1, 2))).astype(np.int32), probes
        )

    def probe_batch(vectors: pa.Array) -> pa.Array:
        step = max(1, MAX_BATCH_ELEMENTS // (plan.probes + plan.hashing.width))
        starts = range(0, len(vectors), step)
        return pa.concat_arrays(
            [compute_probes(vectors[start : start + step]) for start in starts]
        )

    return_type = "array<struct<table:int,cell:long,probed:array<int>>>"
    probes = map_arrays(
        F.col("vector"), return_type, lambda: probe_batch, MAX_BATCH_ELEMENTS
    )
    # Size partitions by probe count, since a small query file can generate billions of probes.
    n_tasks = 1 + asking.count() * plan.tables * plan.probes // PROBES_PER_TASK
    max_tasks = TASKS_PER_CORE * asking.sparkSession.sparkContext.defaultParallelism
    return materialize_with_cleanup(
        asking.repartition(min(n_tasks, max_tasks), "id").withColumn("visits", probes)
    )


def _find_skewed_cells(
    members: DataFrame, probes: DataFrame, tile_rows: int
) -> DataFrame:
    """Return cells that need multiple tiles: `n_row` vector splits by `n_column` query splits."""
    sides = [
        side.select("table", "cell", F.lit(side is members).alias("is_member"))
        for side in (members, probes)
    ]
    split_counts = (
        F.ceil(F.greatest(F.count_if(condition), F.lit(1)) / tile_rows).alias(name)
        for name, condition in (
            ("n_row", F.col("is_member")),
            ("n_column", ~F.col("is_member")),
        )
    )
    grids = sides[0].union(sides[1]).groupBy("table", "cell").agg(*split_counts)
    return materialize(grids.filter(F.col("n_row") * F.col("n_column") > 1))


def _group_by_tile(
    df: DataFrame, skewed_cells: DataFrame, salt_axis: str, replica_axis: str
) -> GroupedData:
    """Group rows by tile, salting them on `salt_axis` and replicating them along `replica_axis`."""
    n_salts, n_replicas = (
        F.coalesce(f"n_{axis}", F.lit(1)) for axis in (salt_axis, replica_axis)
    )
    return (
        join_per_key(df, skewed_cells, ["table", "cell"], "left")
        .withColumn(salt_axis, F.pmod(F.xxhash64("id"), n_salts))
        .withColumn(
            replica_axis, F.explode(F.sequence(F.lit(0).cast("long"), n_replicas - 1))
        )
        .drop("n_row", "n_column")
        .groupBy("table", "cell", "row", "column")
    )
