"""Connected components by iterative contraction, for graphs of any size or shape.

Each task computes the local components of its own edges. Local components that share a node form
a much smaller graph, which is contracted in the same way until no edges remain. Each local
component is represented by its node with the lowest hash. The hash changes at every level, so even
a long chain shrinks by a constant factor per iteration (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020).
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import join_per_key
from daybook.schema import build_schema
from daybook.session import materialize

# Approximate maximum number of edges a task merges at a time, which bounds its memory usage.
EDGES_PER_MERGE = 2_000_000

# Pickle this module by value, so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Add a `component` column to `nodes`, holding the representative node of each component.

    `nodes` must have a unique, non-null `node` column. `edges` are undirected, with endpoints `a`
    and `b`.
    """
    levels = []
    remaining_edges = edges.filter(F.col("a") != F.col("b"))
    while not levels or not remaining_edges.isEmpty():
        local_components = materialize(
            _merge_within_partitions(remaining_edges, len(levels), edges_per_merge)
        )
        parents = local_components.groupBy("node").agg(F.min("piece").alias("parent"))
        levels.append(parents)
        overlaps = join_per_key(local_components, parents, ["node"]).filter(
            F.col("piece") != F.col("parent")
        )
        remaining_edges = materialize(
            overlaps.select(
                F.col("piece").alias("a"), F.col("parent").alias("b")
            ).distinct()
        )

    # Resolving from the smallest level downwards keeps all but the last two joins small.
    roots = levels.pop()
    while levels:
        roots = _replace_with_parent(levels.pop(), "parent", roots)
    return _replace_with_parent(
        nodes.withColumn("component", F.col("node")), "component", roots
    )


def _replace_with_parent(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace the node in `column` with its parent, if it has one."""
    lookup = parents.select(
        F.col("node").alias(column), F.col("parent").alias("_parent")
    )
    joined = join_per_key(rows, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_parent", column)).drop("_parent")


def _merge_within_partitions(
    edges: DataFrame, level: int, edges_per_merge: int
) -> DataFrame:
    """Run union-find within partitions and return each `node` with its local components (`piece`)."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            n_edges += batch.num_rows
            if n_edges >= edges_per_merge:
                yield from _union_find(pa.Table.from_batches(buffer)).to_batches()
                buffer, n_edges = [], 0
        if n_edges:
            yield from _union_find(pa.Table.from_batches(buffer)).to_batches()

    bidirectional_edges = F.stack(
        F.lit(2), F.col("a"), F.col("b"), F.col("b"), F.col("a")
    )
    node_type = edges.schema["a"].dataType
    return (
        edges.select(bidirectional_edges.alias("a", "b"))
        # Co-locate each node's edges, while allowing Spark to split skewed partitions.
        .hint("rebalance", "a")
        .sortWithinPartitions("a")
        .select(
            "a",
            "b",
            *(
                F.xxhash64(endpoint, F.lit(level)).alias(f"{endpoint}_hash")
                for endpoint in "ab"
            ),
        )
        .mapInArrow(merge_partition, build_schema(node=node_type, piece=node_type))
    )


def _union_find(edges: pa.Table) -> pa.Table:
    """Run vectorised union-find over one batch of edges."""
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks).combine_chunks()
    encoded = pc.dictionary_encode(endpoints)
    nodes = encoded.dictionary
    indices = encoded.indices.to_numpy()
    hashes = np.empty(len(nodes), np.int64)
    hashes[indices] = np.concatenate(
        [edges["a_hash"].to_numpy(), edges["b_hash"].to_numpy()]
    )

    # Rank nodes by hash, so that the lowest-ranked node of a component is its representative.
    hash_order = np.argsort(hashes, kind="stable")
    hash_rank = np.argsort(hash_order)
    a, b = np.split(hash_rank[indices], 2)
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return pa.table({"node": nodes, "piece": nodes.take(hash_order[root[hash_rank]])})
