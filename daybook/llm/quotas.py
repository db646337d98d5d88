"""Split a word budget across any number of sources and allocate document words to each quota."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.columns import join_lookup
from daybook.llm.flow import solve_word_allocation
from daybook.llm.stars import find_star_components
from daybook.operators.joins import join_per_key
from daybook.session import materialize


def capped_shares(df: DataFrame, total: float, weight: Column, cap: Column) -> Column:
    """Return each row's weighted share of `total`, redistributing any excess over `cap`.

    Uses water-filling. The driver tracks only the water level (the share per unit of weight).
    Each pass over `df` raises the level by redistributing the excess from capped rows.
    """
    weight = F.greatest(weight.cast("double"), F.lit(0.0))
    level = 0.0
    cap_level = F.try_divide(cap, weight)
    while True:
        is_uncapped = cap_level > level
        capped_total, uncapped_weight, min_cap_level = df.agg(
            F.sum(F.when(~is_uncapped, cap)),
            F.sum(F.when(is_uncapped, weight)),
            F.min(F.when(is_uncapped, cap_level)),
        ).first()
        if uncapped_weight:
            level = max(level, (total - (capped_total or 0)) / uncapped_weight)
        if not uncapped_weight or level <= min_cap_level:
            return F.when(cap_level <= level, cap).otherwise(level * weight)


def allocate_to_targets(
    patterns: DataFrame, targets: DataFrame, max_epochs: int
) -> DataFrame:
    """Allocate `words` from each `pattern` to each `source` in it using minimum-cost flow.

    `patterns` holds each pattern's `size`. `targets` holds each source's `target` and whether it
    `overlaps` another source. The network splits into connected components (`family`) of sources
    that share documents. An isolated source is allocated its target directly. Every other
    component is solved in a single task, which loads one row per pattern and no documents.
    """
    quotas = targets.select(
        "source", "overlaps", F.bround("target").cast("long").alias("words")
    )
    isolated = quotas.filter(~F.col("overlaps"))
    isolated_flow = isolated.select(
        F.array("source").alias("pattern"), "source", "words"
    )
    overlapping = quotas.filter("overlaps")
    if not overlapping.count():
        return isolated_flow

    # Hash collisions are harmless: the colliding sources are just solved in the same task.
    first_source = F.get("pattern", 0)
    pairs = patterns.select(
        first_source.alias("first"), F.explode("pattern").alias("other")
    )
    edges = pairs.select(F.xxhash64("first").alias("a"), F.xxhash64("other").alias("b"))
    demands = join_lookup(
        overlapping, F.xxhash64("source"), find_star_components(edges)
    ).select(
        "source",
        "words",
        F.coalesce("component_id", F.xxhash64("source")).alias("family"),
    )
    keyed_patterns = patterns.withColumn("source", first_source).filter(
        F.size("pattern") > 0
    )
    supplies = materialize(
        join_per_key(keyed_patterns, demands.drop("words"), ["source"])
    )

    def solve_component(supply: pa.Table, demand: pa.Table) -> pa.Table:
        sizes = dict(
            zip(map(tuple, supply["pattern"].to_pylist()), supply["size"].to_pylist())
        )
        sorted_patterns = sorted(
            sizes, key=lambda pattern: [(name is None, name or "") for name in pattern]
        )
        word_targets = dict(
            zip(demand["source"].to_pylist(), demand["words"].to_pylist())
        )
        allocation = solve_word_allocation(
            {pattern: sizes[pattern] for pattern in sorted_patterns},
            word_targets,
            max_epochs,
        )
        arcs = [
            (pattern, *arc)
            for pattern, flows in allocation.items()
            for arc in flows.items()
        ]
        fields = {
            "pattern": pa.list_(pa.string()),
            "source": pa.string(),
            "words": pa.int64(),
        }
        return pa.Table.from_struct_array(pa.array(arcs, pa.struct(fields)))

    components = supplies.groupBy("family").cogroup(demands.groupBy("family"))
    solved_flow = components.applyInArrow(
        solve_component, "pattern array<string>, source string, words long"
    )
    return materialize(isolated_flow.unionByName(solved_flow))
