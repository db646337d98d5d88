"""Compare members of arbitrarily large groups in bounded tiles, without materializing pairs.

A tile is a few hundred members collected into a single row and processed by one task. Each member's
label is the smallest id it is known to be connected to, and comparing a tile only merges labels.

Members have an `id` and a `weight`, the fraction of a block's capacity they use. The `items` being
compared stay in a separate table, keyed by `id`, until the tiles are built.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import join_per_key
from daybook.session import materialize

# Maps a tile's array of members, each with a `label` and an `item`, to an array of merged labels.
Relabel = Callable[[Column], Column]

# A cluster with at least this many members in one block probably spans other blocks too.
MAX_SMALL_GROUP_SIZE = 8


def label_within_tiles(
    assignments: DataFrame, items: DataFrame, relabel: Relabel
) -> DataFrame:
    """Compare the members of each `tile` and return `assignments` with an updated `label`."""
    passthrough_cols = [
        name for name in assignments.columns if name not in ("tile", "label")
    ]
    tiles = (
        join_per_key(assignments, items.hint("shuffle_hash"), ["id"])
        .groupBy("tile")
        .agg(
            F.collect_list(F.struct(*passthrough_cols, "label", "item")).alias(
                "members"
            )
        )
    )
    relabelled = tiles.select(
        "tile",
        *(F.col("members")[name].alias(name) for name in passthrough_cols),
        relabel(F.col("members")).alias("label"),
    )
    return relabelled.select("tile", F.inline(F.arrays_zip(*passthrough_cols, "label")))


def label_in_blocks(
    members: DataFrame, items: DataFrame, relabel: Relabel
) -> DataFrame:
    """Add a `label` and the group's `n_blocks` to the members of each `group`, in linear time.

    Members are compared within their block and against the pivot, the group's smallest member. This
    is exhaustive for single-block groups. In larger groups, representatives of each block's large
    clusters are compared recursively, so near-duplicates end up with the same label. Other
    cross-block edges remain unresolved.
    """
    groups = members.groupBy("group").agg(
        F.min("id").alias("pivot"), F.ceil(F.sum("weight")).alias("n_blocks")
    )
    is_pivot = F.col("id") == F.col("pivot")
    n_blocks = F.col("n_blocks")
    hashed_block = F.array(F.pmod(F.xxhash64("id", "group"), n_blocks))
    blocks = F.when(
        is_pivot, F.sequence(F.lit(0).cast("long"), n_blocks - 1)
    ).otherwise(hashed_block)
    tile = F.struct("group", "pivot", "n_blocks", "block").alias("tile")
    assignments = (
        join_per_key(members, groups, ["group"])
        .withColumn("block", F.explode(blocks))
        .select(tile, "id", "weight", F.col("id").alias("label"))
    )
    tile_labels = label_within_tiles(assignments, items, relabel).select(
        "tile.*", "id", "weight", "label"
    )
    labelled = materialize(
        tile_labels.filter(~is_pivot | (F.col("block") == 0)).drop("block")
    )

    representatives = (
        labelled.filter(n_blocks > 1)
        .groupBy("group", "pivot", F.col("label").alias("leader"))
        .agg(F.count("*").alias("n"), F.min_by("weight", "id").alias("weight"))
        .filter(F.col("n") >= MAX_SMALL_GROUP_SIZE)
        .withColumnRenamed("leader", "id")
    )
    if not representatives.filter(~is_pivot).count():
        return labelled
    representative_labels = label_in_blocks(
        representatives.select("group", "id", "weight"), items, relabel
    )
    label_mapping = representative_labels.select("group", "id", "label").toDF(
        "group", "label", "merged"
    )
    relabelled = join_per_key(labelled, label_mapping, ["group", "label"], "left")
    return materialize(
        relabelled.withColumn("label", F.coalesce("merged", "label")).drop("merged")
    )


def labels_to_edges(labelled: DataFrame) -> DataFrame:
    """Return an edge (`a`, `b`) from each member to its label, excluding self-loops."""
    return (
        labelled.filter(F.col("id") != F.col("label"))
        .select("id", "label")
        .toDF("a", "b")
    )
