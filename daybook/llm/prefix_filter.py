"""Exact prefix filtering for Jaccard similarity joins, using only DataFrame functions.

Elements are ordered globally by ascending frequency. The overlap of two sets is bounded by the
number of elements each has from their first common element onward, so similar sets must share one
of their rarest elements (Xiao, Wang, Lin and Yu, 2008). Only these prefix elements are indexed.
Boilerplate elements sort last and produce no posting lists, however many sets contain them.

Sets in a posting list are then compared in tiles, each a pair of size-bounded blocks. Sets that
share many lists are compared only once, and no posting list is ever self-joined row by row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import join_per_key
from daybook.session import materialize

# Subtracted from the threshold in bound checks so that rounding never excludes a valid pair.
ROUNDING_TOLERANCE = 1e-9


def build_prefix_postings(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Return one (`list`, `id`) posting for each shared element in a set's prefix.

    Each posting also has the set's `size` and `left`, its element count from that element onward.
    """
    elements_df = sets_df.select(
        "id", F.size("elements").alias("size"), F.explode("elements").alias("list")
    )
    # Elements unique to one set sort first and cannot produce a candidate pair, so skip them.
    shared_counts_df = elements_df.groupBy("list").count().filter(F.col("count") > 1)
    sorted_df = (
        join_per_key(elements_df, shared_counts_df.hint("shuffle_hash"), ["list"])
        .repartition("id")
        .groupBy("id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "list")))["list"].alias(
                "lists"
            )
        )
        .withColumn("n_shared", F.size("lists"))
    )
    prefix_len = (
        F.col("n_shared") - F.ceil((threshold - ROUNDING_TOLERANCE) * F.col("size")) + 1
    )
    prefix = F.slice("lists", 1, F.greatest(prefix_len, F.lit(0)).cast("int"))
    postings_df = sorted_df.select(
        "id", "size", "n_shared", F.posexplode(prefix).alias("place", "list")
    )
    return postings_df.select(
        "list", "id", "size", (F.col("n_shared") - F.col("place")).alias("left")
    )


def filter_active_postings(postings_df: DataFrame, threshold: float) -> DataFrame:
    """Keep postings that could match a set with another `label`, and add each list's `length`."""
    list_stats_df = (
        postings_df.groupBy("list")
        .agg(F.count("*").alias("length"), *_bound_aggregates())
        .filter(F.col("lowest") < F.col("highest"))
    )
    active_df = join_per_key(postings_df, list_stats_df, ["list"]).filter(
        _is_link_candidate(threshold)
    )
    return active_df.select(*postings_df.columns, "length")


def assign_primary_lists(postings_df: DataFrame) -> DataFrame:
    """Assign each set its longest posting list as `home`, which groups similar sets together.

    Expects the output of `filter_active_postings`.
    """
    primary_list = F.max(F.struct("length", "list"))["list"].alias("home")
    return postings_df.groupBy("id", "label", "weight").agg(primary_list)


def assign_tiles(postings_df: DataFrame, threshold: float) -> DataFrame:
    """Return a (`tile`, `id`, `label`) row for each tile in which a set may have a match.

    Expects the output of `filter_active_postings`. A label large enough to fill a block (a `crowd`)
    gets dedicated blocks, which are never compared with each other. Other sets are grouped by their
    primary list. A set is assigned to a tile only if it shares a posting list with a set in the
    tile's other block that has a different label and is not pruned by the bounds.
    """
    sets_df = materialize(assign_primary_lists(postings_df))
    labels_df = sets_df.groupBy("label").agg((F.sum("weight") >= 1).alias("is_crowd"))
    keyed_df = join_per_key(
        sets_df, labels_df.filter("is_crowd"), ["label"], "left"
    ).select(
        "id",
        "weight",
        F.when(F.col("is_crowd"), F.col("label")).alias("crowd"),
        F.when(F.col("is_crowd").isNull(), F.col("home")).alias("home"),
    )
    block_counts_df = keyed_df.groupBy("crowd", "home").agg(
        F.ceil(F.sum("weight")).alias("n_blocks")
    )
    block = F.xxhash64("crowd", "home", F.pmod(F.xxhash64("id"), F.col("n_blocks")))
    blocks_df = join_per_key(keyed_df, block_counts_df, ["crowd", "home"]).select(
        "id", "crowd", block
    )
    assigned_df = materialize(
        postings_df.join(blocks_df.toDF("id", "own_crowd", "own_block"), "id")
    )

    # Prune by large label first, so that its sets are never joined with its own blocks.
    large_label = F.col("own_crowd").alias("crowd")
    block = F.col("own_block").alias("block")
    label_bounds_df = assigned_df.groupBy("list", large_label).agg(*_bound_aggregates())
    block_bounds_df = assigned_df.groupBy("list", large_label, block).agg(
        *_bound_aggregates()
    )
    probe_df = join_per_key(assigned_df, label_bounds_df, ["list"]).filter(
        _is_link_candidate(threshold)
    )
    joined_df = join_per_key(
        probe_df.select(*assigned_df.columns, "crowd"),
        block_bounds_df,
        ["list", "crowd"],
    )
    tile = F.xxhash64(F.least("own_block", "block"), F.greatest("own_block", "block"))
    return (
        joined_df.filter(_is_link_candidate(threshold))
        .select(tile.alias("tile"), "id", "label")
        .distinct()
    )


def _bound_aggregates() -> list[Column]:
    """Return aggregates for the label range and Jaccard upper bound of a group of postings."""
    return [
        F.min("label").alias("lowest"),
        F.max("label").alias("highest"),
        F.min("size").alias("least_size"),
        F.max("left").alias("most_left"),
    ]


def _is_link_candidate(threshold: float) -> Column:
    """Check whether a posting could match another label, given a group's `_bound_aggregates`."""
    max_overlap = F.least("left", "most_left")
    min_union = F.col("size") + F.col("least_size") - max_overlap
    has_other_label = (F.col("lowest") != F.col("label")) | (
        F.col("highest") != F.col("label")
    )
    return has_other_label & (
        max_overlap >= (threshold - ROUNDING_TOLERANCE) * min_union
    )
