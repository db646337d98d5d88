"""Find near-duplicate embeddings using one HNSW graph per shard.

Exact duplicates are collapsed first. The distinct vectors are hash-partitioned into shards of
bounded size, and each shard's graph (`hnsw`) is built once and persisted. Shards are then paired
round-robin: in each wave, every graph is queried with the vectors of the next few shards, until
every pair has been compared once. Tasks emit a link count and a union-find root per linked vector,
never the pairs, and the roots are merged into connected components. Links within a dense cluster
of near-duplicates follow from the triangle inequality and are counted without being enumerated.

Each wave's shuffle files are cleaned up before the next begins, and accumulated results are
periodically compacted to one row per vector. Disk usage is therefore a constant multiple of the
input regardless of the shard count, and an interrupted job can resume from its last wave.

Recall is audited against brute force twice: at graph build time, with probes at the threshold, and
in every task, with a sample of its real queries. The beam width is doubled until both audits pass.
"""

import math
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from daybook.llm.batches import lengths_to_offsets
from daybook.llm.columns import join_lookup, temp_column_name
from daybook.llm.hnsw import MAX_LINKS, VECTOR_BATCH_SIZE, Shard, union_sets
from daybook.llm.stars import find_star_components
from daybook.llm.vectors import (
    is_finite_nonzero,
    to_padded_matrix,
    normalize_rows,
    vector_column,
)
from daybook.llm.waves import CheckpointManifest, eager_shuffle_cleanup
from daybook.session import materialize, scratch, new_work_path

GRAPHS = "graphs"
# Compact the search results once they exceed this many rows per vector.
RESULTS_PER_VECTOR = 2


@dataclass(frozen=True)
class GraphSearch:
    """Sharded graph search that links vectors with a cosine similarity of at least `threshold`.

    Each shard is limited to about `shard_rows` vectors and `shard_numbers` vector elements, and
    there are at least `min_shards` shards. In each wave a graph is queried by `guests` other
    shards, so the wave shuffles the vectors `guests` + 1 times. Searches start with a beam width of
    `beam` and must reach `recall` in the audits.
    """

    threshold: float = 0.95
    recall: float = 0.999
    beam: int = 8
    shard_rows: int = 131_072
    shard_numbers: int = 8 << 20
    min_shards: int = 8
    guests: int = 2
    seed: int = 0

    def index_shard(self, rows: pa.Table) -> pa.Table:
        """Build a shard's graph and add `node`, `links`, `clump` (cluster) and audited `beam`."""
        rows = rows.sort_by([("draw", "ascending"), ("id", "ascending")]).drop_columns(
            "draw"
        )
        shard = Shard.build(_to_unit_vectors(rows), self.threshold)
        beam = shard.audited_beam(shard.probes(self.seed), self.beam, self.recall)

        # Each row stores a node's links for every layer it belongs to, from the bottom layer up.
        nodes = np.concatenate(
            [np.arange(len(layer)) for layer in reversed(shard.layers)]
        )
        links = np.concatenate(shard.layers[::-1])[np.argsort(nodes, kind="stable")]
        offsets = lengths_to_offsets(np.bincount(nodes) * MAX_LINKS).astype(np.int32)
        return (
            rows.append_column("node", pa.array(np.arange(len(rows), dtype=np.int32)))
            .append_column("links", pa.ListArray.from_arrays(offsets, links.ravel()))
            .append_column("clump", pa.array(shard.clump_of))
            .append_column("beam", pa.array(np.full(len(rows), beam, np.int32)))
        )

    def search_shard(
        self, indexed: pa.Table, queries: pa.Table, within: bool
    ) -> pa.Table:
        """Find links between `queries` and `indexed`, and also among `indexed` if `within` is set.

        Returns one row per linked vector, with its link count and its connected component's `root`.
        """
        indexed = indexed.sort_by("node")
        ids, copies = (
            np.concatenate([indexed[name], queries[name]]) for name in ("id", "copies")
        )
        acc = _LinkAccumulator(
            copies, np.zeros(len(ids), np.int64), np.arange(len(ids))
        )
        query_sets = [(0, indexed)] * within + [(len(indexed), queries)] * (
            len(queries) > 0
        )
        if len(indexed) and query_sets:
            shard = self._stored_shard(indexed)
            sample = query_sets[-1][1].sort_by(
                [("node", "descending"), ("id", "ascending")]
            )
            sample = _to_unit_vectors(sample[:VECTOR_BATCH_SIZE])
            beam = shard.audited_beam(sample, indexed["beam"][0].as_py(), self.recall)
            for offset, rows in query_sets:
                for query_indices, nodes, is_complete in shard.matches(
                    _to_unit_vectors(rows), beam
                ):
                    add_links = acc.add_all_pairs if is_complete else acc.add_pairs
                    add_links(offset + query_indices, nodes)
        results = pa.table({"id": ids, "n_links": acc.counts, "root": ids[acc.roots]})
        return results.filter(acc.counts > 0)

    def _stored_shard(self, rows: pa.Table) -> Shard:
        """Deserialize a shard from the output of `index_shard`, which must be sorted by `node`."""
        adjacency = rows["links"].combine_chunks()
        links = adjacency.flatten().to_numpy().reshape(-1, MAX_LINKS)
        heights = adjacency.value_lengths().to_numpy() // MAX_LINKS
        starts = lengths_to_offsets(heights)[:-1]
        layers = [
            links[starts[heights > level] + level]
            for level in reversed(range(heights[0]))
        ]
        return Shard(
            _to_unit_vectors(rows), layers, rows["clump"].to_numpy(), self.threshold
        )


@dataclass(frozen=True)
class _LinkAccumulator:
    """Link counts and union-find roots for a task's rows, with the indexed rows first.

    To avoid double counting, a pair only counts when the query has the higher row index.
    """

    copies: np.ndarray
    counts: np.ndarray
    roots: np.ndarray

    def add_pairs(self, queries: np.ndarray, nodes: np.ndarray) -> None:
        queries, nodes = queries[queries > nodes], nodes[queries > nodes]
        np.add.at(self.counts, queries, self.copies[nodes])
        np.add.at(self.counts, nodes, self.copies[queries])
        union_sets(self.roots, queries, nodes)

    def add_all_pairs(self, queries: np.ndarray, nodes: np.ndarray) -> None:
        """Link every query to every node in linear time. Both arrays must be sorted ascending."""
        prefix_sums = lengths_to_offsets(self.copies[nodes])
        suffix_sums = lengths_to_offsets(self.copies[queries[::-1]])[::-1]
        self.counts[queries] += prefix_sums[np.searchsorted(nodes, queries)]
        self.counts[nodes] += suffix_sums[np.searchsorted(queries, nodes, side="right")]
        members = np.concatenate([queries, nodes])
        union_sets(self.roots, members, np.full_like(members, nodes[0]))


def find_embedding_duplicates(
    df: DataFrame,
    search: GraphSearch = GraphSearch(),
    id_col: str = "vec_id",
    embedding_col: str = "embedding",
    progress: str | None = None,
) -> DataFrame:
    """Add `n_links`, `component_id` (the smallest id in the connected component) and `kept`.

    Pairs below the threshold are never linked, and identical vectors always are. Vectors that are
    null, empty or zero, or that contain a null or non-finite value, have no links, and vectors of
    different lengths are never linked. Ids must be integers. A row with a null id has no links or
    component and is kept. Duplicate rows count as separate, linked vectors.

    If `progress` is set to a shared directory, graphs and completed waves are checkpointed there.
    A later call resumes from them if the vectors and settings match, and starts over otherwise.
    """
    values = vector_column(df, embedding_col)
    row_id = F.col(id_col).cast("long")
    vector = F.when(row_id.isNotNull() & is_finite_nonzero(values), values)
    valid_df = df.select(vector.alias("vector"), row_id.alias("id")).dropna()
    with eager_shuffle_cleanup(df.sparkSession):
        graphs_df, results_df = _search_all_shards(valid_df, search, progress)
        linked_df = join_lookup(
            graphs_df,
            F.col("id"),
            _merge_search_results(results_df).withColumnRenamed("id", "key"),
        )
        lookup_df = linked_df.select(
            F.col("vector").alias("key"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "id").alias("component_id"),
        )
        lookup_df = materialize(lookup_df.filter(F.col("n_links") > 0))

    key = temp_column_name()
    labeled_df = join_lookup(
        df.withColumn(key, vector), F.col(key), lookup_df.hint("shuffle_hash")
    )
    component_id = F.coalesce("component_id", row_id)
    return labeled_df.drop(key).withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(row_id),
        }
    )


def pair_shards(df: DataFrame, n_shards: int, distances: range) -> DataFrame:
    """Replicate each row per distance, with target shard `host` = (`shard` + distance) % `n_shards`.

    Distances from 1 to half of `n_shards` cover every pair of shards exactly once.
    """
    distance = F.explode(F.array(*map(F.lit, distances)).cast("array<int>"))
    target = (F.col("shard") + F.col("distance")) % n_shards
    is_duplicate_pair = (2 * F.col("distance") == n_shards) & (target < F.col("shard"))
    return (
        df.withColumn("distance", distance)
        .filter(~is_duplicate_pair)
        .withColumn("host", target)
    )


def _search_all_shards(
    vectors_df: DataFrame, search: GraphSearch, progress: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct vectors with their graphs, and the search results from all waves."""
    spark = vectors_df.sparkSession
    n_rows, n_distinct, n_elements, checksum = vectors_df.agg(
        F.count("*"),
        F.approx_count_distinct(F.xxhash64("vector")),
        F.sum(F.size("vector")),
        F.sum(F.xxhash64("id", "vector").cast("decimal(38,0)")),
    ).first()
    job_id = sha256(repr((search, n_rows, checksum)).encode()).hexdigest()
    manifest = CheckpointManifest(
        spark, f"{progress}/{job_id}" if progress else new_work_path(spark, "waves")
    )

    shards_per_row = max(
        1 / search.shard_rows, (n_elements or 0) / max(n_rows, 1) / search.shard_numbers
    )
    n_shards = max(search.min_shards, math.ceil(n_distinct * shards_per_row))
    if GRAPHS not in manifest.names():
        manifest.store(GRAPHS, _build_shard_graphs(vectors_df, n_shards, search))
    graphs_df = manifest.read(GRAPHS)

    def list_completed_waves() -> list[str]:
        return [name for name in manifest.names() if name != GRAPHS]

    distances = range(1, n_shards // 2 + 1)
    n_waves = max(1, math.ceil(len(distances) / search.guests))
    for wave in range(max(map(int, list_completed_waves()), default=-1) + 1, n_waves):
        completed = list_completed_waves()
        if (
            len(completed) > 1
            and manifest.read(*completed).count() > RESULTS_PER_VECTOR * n_distinct
        ):
            with scratch(spark):
                manifest.store(
                    completed[-1],
                    _merge_search_results(manifest.read(*completed)),
                    replacing=completed,
                )
        paired_df = pair_shards(
            graphs_df, n_shards, distances[wave * search.guests :][: search.guests]
        )
        results_df = _search_shard_graphs(
            manifest.read(GRAPHS), paired_df, n_shards, search, within=wave == 0
        )
        manifest.store(str(wave), results_df)
    return graphs_df, manifest.read(*list_completed_waves())


def _build_shard_graphs(df: DataFrame, n_shards: int, search: GraphSearch) -> DataFrame:
    distinct_df = df.groupBy("vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    vec_hash = F.xxhash64("vector", F.lit(search.seed))
    shard = F.pmod(vec_hash, F.lit(n_shards)).cast("int")
    sharded_df = distinct_df.withColumns(
        {"dimensions": F.size("vector"), "shard": shard}
    )
    schema = (
        f"{sharded_df.schema.toDDL()}, node int, links array<int>, clump long, beam int"
    )
    shards = _group_by_shard(
        sharded_df.withColumn("draw", F.xxhash64(vec_hash)), "shard", n_shards
    )
    return shards.applyInArrow(lambda rows: search.index_shard(rows), schema)


def _group_by_shard(df: DataFrame, shard_col: str, n_shards: int) -> GroupedData:
    """Group with one partition per shard. Hash partitioning would distribute shards unevenly."""
    return df.repartitionById(n_shards, shard_col).groupBy("dimensions", shard_col)


def _search_shard_graphs(
    graphs_df: DataFrame,
    paired_df: DataFrame,
    n_shards: int,
    search: GraphSearch,
    within: bool,
) -> DataFrame:
    queries_df = paired_df.select(
        "dimensions", "host", "node", "id", "copies", "vector"
    )
    cogrouped = _group_by_shard(graphs_df, "shard", n_shards).cogroup(
        _group_by_shard(queries_df, "host", n_shards)
    )
    return cogrouped.applyInArrow(
        lambda indexed, queries: search.search_shard(indexed, queries, within),
        "id long, n_links long, root long",
    )


def _merge_search_results(df: DataFrame) -> DataFrame:
    """Compact results to one row per `id`, with the smallest id in its component as `root`."""
    components_df = find_star_components(
        df.select(F.col("id").alias("a"), F.col("root").alias("b"))
    )
    counts_df = df.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    joined_df = join_lookup(counts_df, F.col("id"), components_df)
    return joined_df.select(
        "id", "n_links", F.coalesce("component_id", "id").alias("root")
    )


def _to_unit_vectors(rows: pa.Table) -> np.ndarray:
    return normalize_rows(
        to_padded_matrix(rows["vector"], rows["dimensions"][0].as_py())
    )
