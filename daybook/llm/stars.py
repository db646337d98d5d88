"""Connected components using the alternating large-star/small-star algorithm.

Both steps preserve connectivity and move edges towards each component's smallest node, until every
component is a star (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Each
step is a per-node minimum and a join, so no task collects the neighbours of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import join_per_key
from daybook.session import materialize


def find_star_components(raw_edges: DataFrame) -> DataFrame:
    """Map each node (`key`) to the smallest node in its component (`component_id`).

    The smallest node itself gets no row. `raw_edges` has non-null endpoints `a` and `b`, in either
    order. Duplicate edges and self-loops are allowed.
    """
    oriented = raw_edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialize(oriented.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("key"), F.col("low").alias("component_id"))


def _smallest_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_per_key(edges, _smallest_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_per_key(edges, _smallest_neighbours(edges, "high"), ["high"])
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("n") > 1)).count() == 0
