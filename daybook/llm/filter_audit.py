"""Measure how many rows each filter removes under any ordering of the filters.

The input is scanned once and aggregated by a bitmask of the filters each row fails. Every metric is
derived from this small histogram. A Gray-code traversal visits each subset of the filters by
toggling one at a time, and records how many rows pass it. Each step of an ordering adds one filter
to a subset, so the rows it removes are the difference between two recorded counts.
"""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import map_arrays, to_struct_array
from daybook.llm.columns import with_struct_fields
from daybook.llm.vectors import to_list_array

# With more filters, a count summed over all permutations could overflow 64 bits.
MAX_FILTERS = 10

_STEPS = "array<struct<filter_order:array<string>,step:int,filter:string,number:int,before:int>>"


def audit_filters(
    df: DataFrame,
    failures: Mapping[str, Column],
    part: Column | None = None,
    marks: Mapping[str, Column] | None = None,
    orders: Iterable[Sequence[str]] | None = None,
) -> DataFrame:
    """Return one row per `part`, `filter_order` and 1-based `step`, with its `filter` and counts.

    `failures` maps each filter name to its failure condition. `orders` lists sequences of filter
    names and defaults to all permutations. Counts are grouped by `part` and include zeros:

    - `kept`: rows remaining after the step, and `removed`: rows dropped by the step;
    - `redundant`: rows that fail this filter but were dropped by an earlier step;
    - `unique_fails`: rows that fail only this filter;
    - one column per entry in `marks`: removed rows that match that condition;
    - `shapley`: rows removed by this filter, summed over all permutations of all filters. Divide by
      the number of permutations to get the filter's Shapley value, its share of all removed rows.

    Null conditions are treated as false, and a null `part` forms its own group. Duplicate rows are
    counted individually, other columns are ignored, and empty input gives empty output.
    """
    names, marks = list(failures), marks or {}
    if not 1 <= len(names) <= MAX_FILTERS:
        raise ValueError(f"An audit takes 1 to {MAX_FILTERS} filters.")
    steps = F.from_json(
        F.lit(json.dumps(_steps(names, orders or permutations(names)))), _STEPS
    )
    stats_df = _compute_subset_stats(
        df, list(failures.values()), F.lit("") if part is None else part, marks
    )

    applied = F.col("before")
    filter_bit = F.call_function("shiftleft", F.lit(1), F.col("number"))

    def count_removed(subset: Column, metric_index: int = 0) -> Column:
        survivors = F.col("survivors")[metric_index]
        return survivors[subset] - survivors[subset + filter_bit]

    return stats_df.select("part", "survivors", "shapley", F.inline(steps)).select(
        "part",
        "filter_order",
        "step",
        "filter",
        F.col("survivors")[0][applied + filter_bit].alias("kept"),
        count_removed(applied).alias("removed"),
        (count_removed(F.lit(0)) - count_removed(applied)).alias("redundant"),
        count_removed(2 ** len(names) - 1 - filter_bit).alias("unique_fails"),
        *(count_removed(applied, i).alias(name) for i, name in enumerate(marks, 1)),
        F.col("shapley")[F.col("number")].alias("shapley"),
    )


def count_subset_survivors(counts: np.ndarray) -> np.ndarray:
    """Convert counts per failure mask to surviving rows per filter subset, along the last axis.

    Tracks how many active filters each mask fails. A mask's rows are subtracted from the running
    total when that number rises from 0, and added back when it returns to 0.
    """
    masks = np.arange(counts.shape[-1])
    active_failures = np.zeros(len(masks), np.int8)
    survivors, subset = np.empty_like(counts), 0
    survivors[..., subset] = total = counts.sum(axis=-1)
    for step in range(1, len(masks)):
        toggled = step & -step
        subset ^= toggled
        delta = 1 if subset & toggled else -1
        failing = masks[masks & toggled > 0]
        was_passing = active_failures[failing] == 0
        active_failures[failing] += delta
        changed = failing[was_passing | (active_failures[failing] == 0)]
        survivors[..., subset] = total = total - delta * counts[..., changed].sum(
            axis=-1
        )
    return survivors


def compute_shapley_sums(survivors: np.ndarray) -> np.ndarray:
    """Sum each filter's removals over all orders, given survivors per subset on the last axis."""
    subsets = np.arange(survivors.shape[-1])
    n_filters = len(subsets).bit_length() - 1
    # Number of permutations that start with a given subset of this size, then a given filter.
    n_orders = np.array(
        [
            math.factorial(size) * math.factorial(n_filters - 1 - size)
            for size in range(n_filters)
        ]
    )
    sums = []
    for filter_bit in 1 << np.arange(n_filters):
        applied = subsets[subsets & filter_bit == 0]
        removed = survivors[..., applied] - survivors[..., applied + filter_bit]
        sums.append(removed @ n_orders[np.bitwise_count(applied)])
    return np.stack(sums, axis=-1)


def _compute_subset_stats(
    df: DataFrame, failures: Sequence[Column], part: Column, marks: Mapping[str, Column]
) -> DataFrame:
    """Compute each `part`'s `survivors` per subset (total and per mark) and `shapley` sums."""
    n_metrics = 1 + len(marks)
    n_masks = 2 ** len(failures)

    def compute_stats(parts: pa.ListArray) -> pa.Array:
        cells = parts.flatten()
        histogram = np.zeros((len(parts), n_metrics, n_masks), np.int64)
        part_indices = np.repeat(
            np.arange(len(parts)), parts.value_lengths().to_numpy()
        )
        counts = cells.field("tallies").flatten().to_numpy().reshape(-1, n_metrics)
        histogram[part_indices, :, cells.field("mask").to_numpy()] = counts
        survivors = count_subset_survivors(histogram)
        return to_struct_array(
            survivors=to_list_array(survivors),
            shapley=to_list_array(compute_shapley_sums(survivors[:, 0])),
        )

    mask = sum(
        F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(failures)
    )
    flagged_df = df.select(
        part.alias("part"),
        mask.alias("mask"),
        F.array(F.lit(True), *marks.values()).alias("marks"),
    )
    counts = F.array(*(F.count_if(F.col("marks")[i]) for i in range(n_metrics)))
    parts_df = (
        flagged_df.groupBy("part", "mask")
        .agg(counts.alias("tallies"))
        .groupBy("part")
        .agg(F.collect_list(F.struct("mask", "tallies")).alias("cells"))
    )
    # Keep batches small: even a part with a single mask expands to a count for every subset.
    schema = "survivors array<array<long>>, shapley array<long>"
    return with_struct_fields(
        parts_df, map_arrays(F.col("cells"), schema, lambda: compute_stats, 32 << 10)
    )


def _steps(names: Sequence[str], orders: Iterable[Sequence[str]]) -> list[dict]:
    """List each order's steps with the filter index (`number`) and prior filter mask (`before`)."""
    steps = []
    for order in map(list, orders):
        if len(set(order) & set(names)) < len(order):
            raise ValueError(
                f"The order {order} repeats a filter or names an unknown one."
            )
        applied = 0
        for step, name in enumerate(order, 1):
            index = names.index(name)
            steps.append(
                dict(
                    filter_order=order,
                    step=step,
                    filter=name,
                    number=index,
                    before=applied,
                )
            )
            applied += 1 << index
    return steps
