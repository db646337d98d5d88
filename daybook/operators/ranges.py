"""Aggregate over many date ranges at once without joining every range to every day or event.

Events are first pre-aggregated into date spans, whose count is bounded by the calendar rather than
the data volume. `sum_spans_in_ranges` then sums the spans contained in each range using one
aggregation and one window.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.defaults import FIRST_PUBLISHED_DAY, PUBLICATION_LAG_DAYS
from daybook.functions.dates import freshness_label, lagged_date, utc_day
from daybook.functions.measures import (
    ADDITIVE_HEADLINE_METRICS,
    HEADLINE_METRICS,
    additive_headline_metrics,
    totals,
)
from daybook.operators.joins import join_per_key

BOUNDS = ("start_date", "end_date")

# Bit width at which any date, and the day before it, can be encoded as a positive day number.
_DAY_BITS = 33


def distinct_ranges(requests: DataFrame) -> DataFrame:
    """Return the non-empty date ranges in `requests`, deduplicated."""
    return (
        requests.filter(F.col("start_date") <= F.col("end_date"))
        .select(*BOUNDS)
        .distinct()
    )


def join_range_totals(requests: DataFrame, range_totals: DataFrame) -> DataFrame:
    """Join each `request_id` to its range's metrics, filling unmatched ranges with zeros."""
    metric_cols = [name for name in range_totals.columns if name not in BOUNDS]
    joined = join_per_key(requests, range_totals, BOUNDS, "left")
    return joined.select("request_id", *metric_cols).fillna(0, subset=metric_cols)


def _prefix_buckets(day: Column, bit: int, offset: int = 0) -> Column:
    """Return one bucket id for each bit of the day number that equals `bit`.

    The id is the prefix of higher-order bits, with a leading 1 to encode the prefix length.
    """
    day_number = F.unix_date(day).cast("long") + (3 << (_DAY_BITS - 1)) + offset
    prefixes = F.transform(
        F.sequence(F.lit(0), F.lit(_DAY_BITS - 1)),
        lambda shift: F.call_function("shiftright", day_number, shift),
    )
    matching = F.filter(prefixes, lambda prefix: prefix % 2 == bit)
    return F.transform(matching, lambda prefix: F.shiftright(prefix, 1))


def sum_spans_in_ranges(
    ranges: DataFrame, spans: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum `measures` over the spans contained in each range, and return their latest `last_day`.

    `ranges` has distinct `start_date` and `end_date` pairs; `spans` has `first_day` and `last_day`.
    The larger of two numbers has a 1 at their most significant differing bit, so a span shares
    exactly one bucket with each range that starts on or before its first day, and none with the
    others. Within a bucket, a running sum ordered by last day applies the end bound. Most of a
    range's buckets come from high-order bits common to all realistic dates. These contain no spans
    and are dropped before the window, where each would be a skewed partition holding every range.
    """
    span_rows = (
        spans.withColumn(
            "bucket", F.explode(_prefix_buckets(F.col("first_day"), bit=1))
        )
        .groupBy("bucket", F.col("last_day").alias("day"))
        .agg(*totals(*measures), F.max("last_day").alias("last_day"))
    )
    range_rows = _bucket_ranges(ranges, span_rows)
    bucket_window = Window.partitionBy("bucket").orderBy("day")
    running_totals = {name: F.sum(name).over(bucket_window) for name in measures}
    return (
        span_rows.unionByName(range_rows, allowMissingColumns=True)
        .withColumns(
            running_totals | {"last_day": F.max("last_day").over(bucket_window)}
        )
        .filter(F.col("start_date").isNotNull())
        .unionByName(ranges.select(*BOUNDS), allowMissingColumns=True)
        .groupBy(*BOUNDS)
        .agg(*totals(*measures), F.max("last_day").alias("last_day"))
    )


def _bucket_ranges(ranges: DataFrame, span_rows: DataFrame) -> DataFrame:
    """Explode each range into its buckets that contain a span. The calendar bounds their count."""
    span_buckets = span_rows.agg(F.collect_set("bucket")).scalar()
    buckets = _prefix_buckets(F.col("start_date"), bit=0, offset=-1)
    exploded = ranges.select(*BOUNDS, F.explode(buckets).alias("bucket"))
    return exploded.filter(F.array_contains(span_buckets, F.col("bucket"))).withColumn(
        "day", F.col("end_date")
    )


def _single_day_spans(events: DataFrame, *measures: Column) -> DataFrame:
    dated_events = events.filter(F.col("event_date").isNotNull())
    daily_totals = dated_events.groupBy(F.col("event_date").alias("first_day")).agg(
        *measures
    )
    return daily_totals.withColumn("last_day", F.col("first_day"))


def _distinct_id_spans(events: DataFrame) -> DataFrame:
    """Build spans whose `total_events` sum to the distinct id count within any range.

    Each date of an id contributes +1, and each span between its successive dates contributes -1.
    An id with k dates in a range has k - 1 such spans in it, so it is counted once.
    """
    day = F.col("event_date")
    id_days = events.filter(day.isNotNull()).select("data_id", day).distinct()
    prev_day = F.lag(day).over(Window.partitionBy("data_id").orderBy(day))
    pair_counts = (
        id_days.select(day, prev_day.alias("previous")).groupBy(day, "previous").count()
    )
    deltas = F.stack(F.lit(2), day, F.col("count"), F.col("previous"), -F.col("count"))
    spans = pair_counts.select(
        day.alias("last_day"), deltas.alias("first_day", "total_events")
    )
    return spans.filter(F.col("first_day").isNotNull())


def kpis_for_ranges(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Compute exact values of the six headline metrics for each request's date range."""
    daily_spans = _single_day_spans(
        events, F.lit(1).cast("long").alias("total_days"), *additive_headline_metrics()
    )
    spans = daily_spans.select(
        "first_day", "last_day", "total_days", *ADDITIVE_HEADLINE_METRICS
    ).unionByName(_distinct_id_spans(events), allowMissingColumns=True)
    range_totals = sum_spans_in_ranges(
        distinct_ranges(requests), spans, HEADLINE_METRICS
    )
    return join_range_totals(requests, range_totals.drop("last_day"))


def published_windows(
    requests: DataFrame,
    events: DataFrame,
    min_date: date = FIRST_PUBLISHED_DAY,
    lag_days: int = PUBLICATION_LAG_DAYS,
) -> DataFrame:
    """Return the dashboard's default date range and its summary for each UTC day with requests."""
    as_of = utc_day(F.col("requested_at"))
    ranges = requests.select(
        F.lit(min_date).alias("start_date"),
        lagged_date(as_of, lag_days).alias("end_date"),
    ).distinct()
    daily_spans = _single_day_spans(
        events.filter(F.col("event_date") >= min_date), F.count("*").alias("n_rows")
    )
    as_of = F.date_add("end_date", lag_days)
    return sum_spans_in_ranges(ranges, daily_spans, ["n_rows"]).select(
        as_of.alias("as_of"),
        F.col("start_date").alias("window_start"),
        F.col("end_date").alias("window_end"),
        freshness_label(as_of, lag_days).alias("freshness_label"),
        "n_rows",
        F.col("last_day").alias("latest_event_date"),
    )
