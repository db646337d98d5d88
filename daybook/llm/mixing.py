"""Mix sources according to target weights, where a document may belong to several sources.

Documents are aggregated by pattern, the set of sources they belong to. A minimum-cost flow
allocates each pattern's words to the source quotas while minimizing repetition (`quotas`). Whole
documents are then sampled with a seeded hash in small buckets, each of which fills its own share
of the allocation. This spreads a source of any size across all tasks and avoids a global sort.
Sources and patterns are never collected to the driver, so there may be any number of them.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import map_arrays
from daybook.llm.columns import join_lookup, temp_column_name
from daybook.llm.quotas import capped_shares, allocate_to_targets
from daybook.llm.running import with_exclusive_prefix_sums
from daybook.operators.joins import join_per_key
from daybook.schema import DOUBLE, STRING, build_schema
from daybook.session import materialize, run_concurrently, small_frame

# A DataFrame of `source` and `weight`, an equivalent mapping, or a function that adds `weight`.
Weights = DataFrame | Mapping[str | None, float] | Callable[[DataFrame], DataFrame]

# To offset including or skipping a long document, a bucket needs several times as many words in
# other documents. Bucket size therefore scales with the pattern's longest document, within bounds.
LONGEST_DOCUMENTS_PER_BUCKET = 4
MIN_BUCKET_ROWS = 128
MAX_BUCKET_ROWS = 65_536


@dataclass(frozen=True)
class Mix:
    """Result of mixing: `documents` with their copy counts and `sources` with their allocations."""

    documents: DataFrame
    sources: DataFrame


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def cyclic_weights(*weights: float) -> Weights:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_exclusive_prefix_sums(
            sources, [], [F.asc_nulls_last("source")], {"weight": F.lit(1)}
        )
        weight = F.lit(list(map(float, weights)))[F.col("weight") % len(weights)]
        return ranked.withColumn("weight", weight)

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    sources: Column,
    size: Column,
    budget: float = 1.0,
    max_epochs: int = 2,
    id_col: str = "doc_id",
    seed: int = 0,
) -> Mix:
    """Sample `budget` times the total corpus size, split across sources by weight.

    `sources` is an array of names and `size` is a word or token count. Each target is capped at
    `max_epochs` times its source's size, and the excess is redistributed by weight. Documents gain
    the columns `copies` (at most `max_epochs`) and `credited` (the source of each copy).
    `Mix.sources` has `source`, `source_size`, `target` and `routed`, the number of words allocated.
    `routed` falls below `target` only when overlapping sources compete for the same documents.
    Documents are never split, so one that is larger than the rest of its pattern can make a source
    miss its target by up to half the document's size per epoch.

    Null is treated as a regular source. Missing weights default to 0, and multiple weights for one
    source are summed. Documents with no sources or with a null or zero size get no copies. Rows
    with the same id (including null), sources and size are sampled as one unit. The result does
    not depend on row order or partitioning.
    """
    source_names = F.coalesce(
        sources.cast("array<string>"), F.array().cast("array<string>")
    )
    key = F.struct(
        F.col(id_col).alias("id"),
        F.sort_array(F.array_distinct(source_names)).alias("pattern"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    )
    key_col = temp_column_name()
    keyed = docs.withColumn(key_col, key)
    counts = keyed.groupBy(F.col(key_col).alias("key")).count()
    units = materialize(
        counts.select("key", (F.col("key.size") * F.col("count")).alias("words"))
    )

    patterns = materialize(
        units.groupBy("key.pattern").agg(F.sum("words").alias("size"), _bucket_count())
    )
    targets = _compute_source_targets(patterns, weights, budget, max_epochs)
    flow = allocate_to_targets(patterns.select("pattern", "size"), targets, max_epochs)

    allocations = F.sort_array(F.collect_list(F.struct("source", "words"))).alias(
        "given"
    )
    plans = (
        flow.filter(F.col("words") > 0)
        .groupBy("pattern")
        .agg(allocations)
        .join(patterns, "pattern")
    )
    routed = flow.groupBy("source").agg(F.sum("words").alias("routed"))
    by_source = join_per_key(
        targets.select("source", "source_size", "target"), routed, ["source"]
    )
    plans, by_source = run_concurrently(
        docs.sparkSession, lambda: materialize(plans), lambda: materialize(by_source)
    )
    sampled = _sample_units(units.filter(F.col("words") > 0), plans, seed)
    mixed = join_lookup(keyed, F.col(key_col), sampled.hint("shuffle_hash")).drop(
        key_col
    )
    credited = F.coalesce("credited", F.array().cast("array<string>"))
    return Mix(
        mixed.withColumns({"credited": credited, "copies": F.size(credited)}), by_source
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode `Mix.documents` into one row per copy, dropping `copies` and `credited`."""
    copy_col = temp_column_name()
    return mixed.withColumn(copy_col, F.explode("credited")).drop(
        copy_col, "copies", "credited"
    )


def _compute_source_targets(
    patterns: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Return each `source` with its `source_size`, `target` and whether it `overlaps` another."""
    sources = (
        patterns.withColumn("source", F.explode("pattern"))
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.bool_or(F.size("pattern") > 1).alias("overlaps"),
        )
    )
    if isinstance(weights, Mapping):
        schema = build_schema(source=STRING, weight=DOUBLE)
        weights = small_frame(patterns.sparkSession, weights.items(), schema)
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
        weighted = materialize(
            join_per_key(sources, source_weights, ["source"], "left")
        )
    else:
        weighted = materialize(weights(sources))
    total = budget * (patterns.agg(F.sum("size")).first()[0] or 0)
    target = capped_shares(
        weighted, total, F.col("weight"), max_epochs * F.col("source_size")
    )
    return weighted.withColumn("target", target)


def _bucket_count() -> Column:
    n_units = F.count("*")
    max_words = F.greatest(F.max("words"), F.lit(1))
    n_by_size = F.floor(F.sum("words") / max_words / LONGEST_DOCUMENTS_PER_BUCKET)
    n_preferred = F.least(n_by_size, F.floor(n_units / MIN_BUCKET_ROWS))
    return F.greatest(n_preferred, F.ceil(n_units / MAX_BUCKET_ROWS)).alias("n_buckets")


def _compute_epoch_shares(
    allocations: list[dict], size: int
) -> list[list[tuple[str | None, float]]]:
    """Split a pattern's allocations into a list of (source, cumulative share) pairs per epoch."""
    epochs, offset = [], 0
    for source, remaining in map(dict.values, allocations):
        while remaining:
            if offset % size == 0:
                epochs.append([])
            chunk_size = min(remaining, size - offset % size)
            offset = offset + chunk_size
            remaining = remaining - chunk_size
            epochs[-1].append((source, (offset % size or size) / size))
    return epochs


def _sample_units(units: DataFrame, plans: DataFrame, seed: int) -> DataFrame:
    """Sample units by bucket, returning each `key` and the sources of its copies (`credited`)."""

    def sample_batch(buckets: pa.Array) -> pa.Array:
        assignments = [
            _sample_bucket(
                bucket["units"], _compute_epoch_shares(bucket["given"], bucket["size"])
            )
            for bucket in buckets.to_pylist()
        ]
        return pa.array(assignments, pa.list_(pa.list_(pa.string())))

    key_hash = F.xxhash64("key", F.lit(seed))
    unit = F.struct("words", F.xxhash64(key_hash).alias("draw"), "key")
    grouped = (
        join_lookup(
            units,
            F.col("key.pattern"),
            plans.withColumnRenamed("pattern", "key"),
            "inner",
        )
        .groupBy("key.pattern", "size", "given", F.pmod(key_hash, F.col("n_buckets")))
        .agg(F.sort_array(F.collect_list(unit), asc=False).alias("units"))
    )
    keyless_units = F.transform("units", lambda unit: unit.dropFields("key")).alias(
        "units"
    )
    credited = map_arrays(
        F.struct("size", "given", keyless_units),
        "array<array<string>>",
        lambda: sample_batch,
    )
    sampled = grouped.select(
        F.col("units.key").alias("key"), credited.alias("credited")
    )
    return sampled.select(F.inline(F.arrays_zip("key", "credited")))


def _sample_bucket(
    units: list[dict], epochs: list[list[tuple[str | None, float]]]
) -> list[list]:
    """Sample a bucket's units, which must be sorted largest first, for each source in each epoch.

    Each unit is selected with probability (words still needed) / (words remaining), so all units
    have about the same inclusion probability. The small units at the end correct any overshoot or
    shortfall.
    """
    total_words = sum(unit["words"] for unit in units)
    assignments: list[list] = [[] for _ in units]
    for epoch in epochs:
        available = list(range(len(units)))
        sampled_words = 0
        for source, cumulative_share in epoch:
            remaining = total_words - sampled_words
            skipped = []
            for i in available:
                words = units[i]["words"]
                needed = cumulative_share * total_words - sampled_words
                overshoot = words - needed
                shortfall = needed - (remaining - words)
                is_drawn = (units[i]["draw"] / 2**64 + 0.5) * remaining < needed
                if (
                    is_drawn
                    if overshoot <= 0 and shortfall <= 0
                    else overshoot < shortfall
                ):
                    assignments[i].append(source)
                    sampled_words += words
                else:
                    skipped.append(i)
                remaining -= words
            available = skipped
    return assignments
