"""Approximate aggregations that use mergeable sketches to avoid large shuffles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import SECONDS_PER_DAY, month_start
from daybook.functions.measures import total, totals
from daybook.operators.ranges import BOUNDS, join_range_totals, distinct_ranges
from daybook.schema import STRING, build_schema

# 2^14 HyperLogLog registers: 8 KB per sketch and a standard error of about 0.8%.
PRECISION_BITS = 14

# A date range is covered by aligned blocks of 1, 4, 16, ... days, up to 4^5 (almost 3 years).
_BLOCK_FACTOR = 4
_BLOCK_LENGTHS = tuple(_BLOCK_FACTOR**level for level in range(6))


def distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of a column's non-null values, hashed first because sketches skip ""."""
    value = F.col(column)
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), PRECISION_BITS
    )


def _merged_estimate(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def daily_sketches(events: DataFrame) -> DataFrame:
    """Compute the row count and an HLL sketch of `data_id` for each day."""
    return (
        events.filter(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(F.count("*").alias("n_rows"), distinct_sketch("data_id").alias("ids"))
    )


def _covering_blocks(first_day: Column, last_day: Column) -> Column:
    """Decompose an inclusive range of day numbers into maximal aligned blocks."""

    def is_in_range(block: Column, length: int) -> Column:
        return (block * length >= first_day) & ((block + 1) * length - 1 <= last_day)

    def select_blocks(length: int) -> Column:
        low = F.ceil(first_day / length)
        high = F.floor((last_day + 1) / length) - 1
        if length == _BLOCK_LENGTHS[-1]:
            blocks = F.filter(
                F.sequence(low, high), lambda block: is_in_range(block, length)
            )
        else:
            # Only blocks near either end can have a parent block that extends beyond the range.
            margin = _BLOCK_FACTOR - 1
            candidates = F.array_union(
                F.sequence(low, low + margin), F.sequence(high - margin, high)
            )
            blocks = F.filter(
                candidates,
                lambda block: is_in_range(block, length)
                & ~is_in_range(F.floor(block / _BLOCK_FACTOR), length * _BLOCK_FACTOR),
            )
        return F.transform(
            blocks,
            lambda block: F.struct(F.lit(length).alias("length"), block.alias("block")),
        )

    return F.concat(*map(select_blocks, _BLOCK_LENGTHS))


def estimate_ranges(requests: DataFrame, sketches: DataFrame) -> DataFrame:
    """Compute each request's exact row count and approximate distinct ids from `daily_sketches`.

    Days are merged into blocks first, so a one-year range merges about a dozen sketches. Both join
    sides are small, but merging is expensive, so both are repartitioned across all cores.
    """
    n_partitions = requests.sparkSession.sparkContext.defaultParallelism
    blocks = (
        sketches.withColumn("length", F.explode(F.array(*map(F.lit, _BLOCK_LENGTHS))))
        .withColumn("block", F.floor(F.unix_date("event_date") / F.col("length")))
        .repartition(n_partitions, "length", "block")
        .groupBy("length", "block")
        .agg(total("n_rows").alias("n_rows"), F.hll_union_agg("ids").alias("ids"))
    )
    first_day, last_day = (F.unix_date(bound).cast("long") for bound in BOUNDS)
    ranges = distinct_ranges(requests).repartition(n_partitions, *BOUNDS)
    range_blocks = ranges.select(
        *BOUNDS, F.inline(_covering_blocks(first_day, last_day))
    )
    range_totals = (
        range_blocks.join(blocks, ["length", "block"])
        .groupBy(*BOUNDS)
        .agg(
            total("n_rows").alias("n_rows"),
            _merged_estimate("ids").alias("approx_events"),
        )
    )
    return join_range_totals(requests, range_totals)


def distinct_by_province(events: DataFrame) -> DataFrame:
    """Estimate distinct events, places and initiators per province and month, with subtotals.

    A null `admin1` or `month` marks a subtotal; input rows missing either are excluded. Subtotals
    merge the province-month sketches, so each event is sketched once.
    """
    metric_sources = {
        "approx_events": "data_id",
        "approx_locations": "location",
        "approx_actors": "actor1",
    }
    sketches = (
        events.dropna(subset=["admin1", "event_date"])
        .groupBy("admin1", month_start(F.col("event_date")).alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                distinct_sketch(column).alias(name)
                for name, column in metric_sources.items()
            ),
        )
    )
    estimates = sketches.cube("admin1", "month").agg(
        total("n_rows").alias("n_rows"),
        *(_merged_estimate(name).alias(name) for name in metric_sources),
    )
    # A cube of empty input returns no rows, so add a placeholder to guarantee a grand total.
    grand_total_row = events.sparkSession.range(1).select()
    padded = estimates.unionByName(grand_total_row, allowMissingColumns=True)
    return padded.groupBy("admin1", "month").agg(*totals("n_rows", *metric_sources))


def upload_lag_quantiles(
    events: DataFrame,
    quantiles: Mapping[str, float] = {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate upload lag quantiles per event type, in seconds from the start of the event date.

    Each value is an observed lag, with a relative rank error of at most 1 / `accuracy`.
    """
    lag = (
        F.unix_seconds("upload_date")
        - F.unix_date("event_date").cast("long") * SECONDS_PER_DAY
    )
    lag_quantiles = F.percentile_approx(lag, list(quantiles.values()), accuracy)
    summary = (
        events.dropna(subset=["event_date", "upload_date"])
        .groupBy("event_type")
        .agg(F.count("*").alias("n_rows"), lag_quantiles.alias("lags"))
    )
    quantile_cols = [
        F.col("lags")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return summary.select("event_type", "n_rows", *quantile_cols)


def frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    min_support: float = 0.004,
    max_error: float = 0.0005,
) -> DataFrame:
    """Find value combinations of string `columns` with an estimated share >= `min_support`.

    Counts come from a fixed-size frequent-items sketch and are off by at most `max_error` times
    `total_rows`, so only combinations that close to the threshold can be misclassified.
    """
    # A sketch tracking n items has an error of at most 3.5 / n of the row count.
    max_items_tracked = max(int(4 / max_error), int(2 / min_support))
    item = F.to_json(F.struct(*columns))
    top_k = F.call_function(
        "approx_top_k", item, F.lit(int(2 / min_support)), F.lit(max_items_tracked)
    )
    summary = df.agg(top_k.alias("top"), F.count("*").alias("total_rows"))
    parsed_item = F.from_json("item", build_schema(**dict.fromkeys(columns, STRING)))
    return (
        summary.select(F.inline("top"), "total_rows")
        .filter(F.col("count") >= F.col("total_rows") * min_support)
        .select(
            parsed_item.alias("value"),
            F.col("count").alias("approx_rows"),
            "total_rows",
        )
        .select("value.*", "approx_rows", "total_rows")
    )
