"""Propagate trust and distrust scores over the host link graph.

A random surfer follows one of a host's outgoing links and continues with probability `damping`.
Trust is personalised PageRank: the expected visits to a host by surfers starting at the trusted
seeds (Gyöngyi, Garcia-Molina and Pedersen, 2004). Distrust propagates from the blocked seeds over
the reversed links with the same weights: it is the probability that the first seed reached by a
random walk from the host is blocked. Unlike dividing a seed's mass among its incoming links, this
is comparable across hosts, and a link farm cannot dilute its distrust by growing.

Arcs (directed edges) are written once to a bucketed table, so each iteration shuffles only scores.
To handle skew, the arcs of high-degree nodes are salted into slices across buckets, and the node's
score is replicated to each slice.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from daybook.functions.measures import total, totals
from daybook.llm.columns import temp_column_name
from daybook.llm.waves import CheckpointManifest, eager_shuffle_cleanup
from daybook.operators.joins import join_per_key
from daybook.session import materialize, overridden, new_work_path

SCORES = ("trust", "distrust")
# Round scores so that floating-point summation order can't push a host across a threshold.
DIGITS = 9
SLICE_ARCS = 100_000
MIN_BUCKET_ARCS = 5_000
MAX_BUCKET_ARCS = 8_000_000
MAX_STEPS_PER_WRITE = 8
# Every iteration uses the same query plan, so avoid replanning and recompiling it each time.
STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


def propagate_trust(
    seeds_df: DataFrame,
    links_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    slice_arcs: int = SLICE_ARCS,
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` that is a seed or appears in a link.

    In `seeds_df`, `trust` and `distrust` are the fractions of each host known to be good and bad.
    `links_df` must contain distinct (`source`, `target`) pairs. Links add distrust only to a host's
    unlabelled fraction, so it stays between 0 and 1. A fully trusted host starts with a trust of 1.

    Iteration stops when every host's increase is too small to add up to `tolerance` over all
    remaining iterations (a relative tolerance for scores above 1). Distrust is then underestimated
    by less than `tolerance`. Convergence is checked per host, so other seeds can't loosen the
    criterion and the number of iterations doesn't grow with graph size.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "The damping must be from 0 to below 1, and the tolerance above 0."
        )
    seeds_df = materialize(seeds_df)
    links_df = materialize(links_df)
    scores_df = seeds_df
    if links_df.count() and seeds_df.filter(F.greatest(*SCORES) > 0).count():
        with eager_shuffle_cleanup(seeds_df.sparkSession):
            scores_df = _propagate_scores(
                seeds_df, links_df, damping, tolerance * (1 - damping), slice_arcs
            )
    return scores_df.select(
        "host", *(F.round(name, DIGITS).alias(name) for name in SCORES)
    )


def _propagate_scores(
    seeds_df: DataFrame,
    links_df: DataFrame,
    damping: float,
    min_delta: float,
    slice_arcs: int,
) -> DataFrame:
    """Propagate both scores, giving each host an even node ID for trust and ID + 1 for distrust."""
    endpoints_df = links_df.select(F.explode(F.array("source", "target")).alias("host"))
    hosts_df = materialize(
        seeds_df.unionByName(endpoints_df, allowMissingColumns=True)
        .groupBy("host")
        .agg(*totals(*SCORES))
        .withColumn("node", 2 * F.monotonically_increasing_id())
    )
    node = F.col("node")
    initial_scores = F.stack(
        F.lit(2), node, F.col("trust"), node + 1, F.col("distrust")
    )
    seed_scores_df = materialize(
        hosts_df.select(initial_scores.alias("node", "total")).filter(
            F.col("total") > 0
        )
    )
    scores_df = _iterate_until_converged(
        seed_scores_df,
        materialize(_build_arcs(links_df, hosts_df, damping)),
        min_delta,
        slice_arcs,
    )

    score_sums = (
        total(F.when(node % 2 == parity, F.col("total")))
        for parity in range(len(SCORES))
    )
    host_scores_df = (
        scores_df.groupBy(node - node % 2).agg(*score_sums).toDF("node", *SCORES)
    )
    return materialize(
        hosts_df.select("host", "node")
        .join(host_scores_df, "node", "left")
        .fillna(0, SCORES)
    )


def _build_arcs(links_df: DataFrame, hosts_df: DataFrame, damping: float) -> DataFrame:
    """Build weighted `node` -> `to` arcs per link: forward for trust, reversed for distrust."""
    unlabelled_fraction = F.greatest(1 - F.col("trust") - F.col("distrust"), F.lit(0.0))
    sources_df = hosts_df.select("host", "node", unlabelled_fraction).toDF(
        "source", "start", "undecided"
    )
    targets_df = hosts_df.select("host", "node").toDF("target", "end")
    out_degrees_df = links_df.groupBy("source").count()
    links_with_degree_df = join_per_key(
        links_df, out_degrees_df.join(sources_df, "source"), ["source"]
    )
    src = F.col("start")
    dst = F.col("end")
    weight = damping / F.col("count")
    arc_pair = F.stack(
        F.lit(2), src, dst, weight, dst + 1, src + 1, weight * F.col("undecided")
    )
    arcs_df = join_per_key(links_with_degree_df, targets_df, ["target"]).select(
        arc_pair.alias("node", "to", "weight")
    )
    return arcs_df.filter(F.col("weight") > 0)


def _iterate_until_converged(
    seed_scores_df: DataFrame, arcs_df: DataFrame, min_delta: float, slice_arcs: int
) -> DataFrame:
    """Update each node's `total` until all increases are below `min_delta` (relative above 1)."""
    spark = seed_scores_df.sparkSession
    n_slices = F.coalesce("n_slices", F.lit(1))
    slice_counts_df = arcs_df.groupBy("node").agg(
        F.ceil(F.count("*") / slice_arcs).alias("n_slices")
    )
    skewed_nodes_df = materialize(slice_counts_df.filter(F.col("n_slices") > 1))
    max_slices = skewed_nodes_df.agg(F.max("n_slices")).first()[0]

    def with_salted_key(rows: DataFrame, salt: Column) -> DataFrame:
        if not max_slices:
            return rows.withColumnRenamed("node", "key")
        salted_df = rows.join(skewed_nodes_df, "node", "left").withColumn("slice", salt)
        join_key = F.col("node") * max_slices + F.col("slice")
        return salted_df.withColumn("key", join_key).drop("node", "n_slices", "slice")

    all_salts = F.explode(F.sequence(F.lit(0), n_slices - 1))
    max_delta = F.max(F.col("gain") / F.greatest("total", F.lit(1.0))).alias("gain")
    manifest = CheckpointManifest(spark, new_work_path(spark, "scores"))
    scores_df = seed_scores_df.withColumn("gain", F.col("total"))
    n_steps = 2
    with _bucketed_table(
        with_salted_key(arcs_df, F.pmod(F.xxhash64("to"), n_slices)), arcs_df.count()
    ) as bucketed_df:
        while True:
            for _ in range(n_steps):
                scores_df = _propagate_one_hop(
                    with_salted_key(scores_df, all_salts), bucketed_df, seed_scores_df
                )
            manifest.store(
                "scores", scores_df.observe(observation := Observation(), max_delta)
            )
            scores_df, n_steps = manifest.read("scores"), min(
                2 * n_steps, MAX_STEPS_PER_WRITE
            )
            if observation.get["gain"] < min_delta:
                return scores_df


@contextmanager
def _bucketed_table(rows: DataFrame, n_rows: int) -> Iterator[DataFrame]:
    """Yield `rows` as a table bucketed by `key`, dropping the required catalog entry on exit.

    Within the context, `STEP_SETTINGS` apply and shuffles use one partition per bucket.
    """
    spark = rows.sparkSession
    table_name = f"arcs{temp_column_name()}"
    parallelism = min(
        spark.sparkContext.defaultParallelism, 1 + n_rows // MIN_BUCKET_ARCS
    )
    n_buckets = max(parallelism, math.ceil(n_rows / MAX_BUCKET_ARCS))
    writer = rows.repartition(n_buckets, "key").write.bucketBy(n_buckets, "key")
    writer.saveAsTable(table_name, format="parquet", path=new_work_path(spark, "arcs"))
    settings = STEP_SETTINGS | {"spark.sql.shuffle.partitions": n_buckets}
    try:
        with overridden(spark, settings, force=True):
            yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _propagate_one_hop(
    scores_df: DataFrame, arcs_df: DataFrame, seed_scores_df: DataFrame
) -> DataFrame:
    """Propagate scores one hop and return each node's new `total` and its increase (`gain`)."""
    contributions_df = arcs_df.join(scores_df.hint("shuffle_hash"), "key").select(
        F.col("to").alias("node"),
        *((F.col(name) * F.col("weight")).alias(name) for name in ("total", "gain")),
    )
    combined_df = contributions_df.unionByName(
        seed_scores_df.withColumn("gain", F.lit(0.0))
    )
    return combined_df.groupBy("node").agg(*totals("total", "gain"))
