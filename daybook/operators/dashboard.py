"""Datasets for the dashboard's table, KPIs, maps and charts.

Except for `range_query`, these functions expect events already filtered to the selected date range.
None of them deduplicates rows, so a day loaded twice inflates every metric except distinct counts.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.defaults import SIDES
from daybook.functions.dates import format_day, utc_day
from daybook.functions.display import event_label, marker_size
from daybook.functions.measures import (
    additive_headline_metrics,
    total,
    total_days,
    total_events,
)
from daybook.functions.text import quoted
from daybook.operators.filters import actor_filter, actor_matches, date_range_filter
from daybook.schema import EVENT_COLUMNS

# The raw table shows the columns in alphabetical order, with `event_date` last.
TABLE_COLUMNS = (*sorted(set(EVENT_COLUMNS) - {"event_date"}), "event_date")


def project_events(events: DataFrame) -> DataFrame:
    """Select the raw table's 31 columns, dropping any fields added to the feed later."""
    return events.select(*TABLE_COLUMNS)


def order_by_date(events: DataFrame) -> DataFrame:
    """Sort events by date, then id.

    Rows with equal sort keys go to one partition, so a tiebreaker prevents skew when a day has many
    null ids. It is the file row index, or a hash of the row if the source isn't file-based. Both
    are deterministic, so later filters can still be pushed down to the scan.
    """
    try:
        tiebreaker = events.metadataColumn("_metadata")["row_index"]
        return events.orderBy("event_date", "data_id", tiebreaker)
    except AnalysisException:
        return events.orderBy(
            "event_date", "data_id", F.xxhash64(*map(quoted, events.columns))
        )


def format_dates(events: DataFrame) -> DataFrame:
    """Format the event date and the UTC upload date as yyyy-MM-dd."""
    return events.withColumns(
        {
            "event_date": format_day(F.col("event_date")),
            "upload_date": format_day(utc_day(F.col("upload_date"))),
        }
    )


def range_query(events: DataFrame, start: date, end: date) -> DataFrame:
    """Build the raw table of events from `start` through `end`, sorted by date."""
    # With `notes` last, the other strings have similar offsets in every row and compress better.
    columns = sorted(EVENT_COLUMNS, key=lambda name: name == "notes")
    in_range = date_range_filter(events, start, end).select(*columns)
    return format_dates(project_events(order_by_date(in_range)))


def kpi_summary(events: DataFrame) -> DataFrame:
    """Compute the six headline KPIs as one row in a single scan. Empty input yields all zeros."""
    return events.agg(total_days(), total_events(), *additive_headline_metrics())


def map_points(events: DataFrame) -> DataFrame:
    """Return one map point per event with its category, marker size and details."""
    return events.select(
        "data_id",
        "latitude",
        "longitude",
        "event_type",
        marker_size(F.col("fatalities")).alias("marker_size"),
        "actor1",
        "actor2",
        "event_date",
        "notes",
        "source",
        "fatalities",
    )


def with_labels(points: DataFrame) -> DataFrame:
    """Add hover text to events or map points as a `label` column."""
    return points.withColumn("label", event_label())


def distinct_dates(events: DataFrame) -> DataFrame:
    """Return the distinct event dates."""
    return events.select("event_date").distinct()


def timelapse_frames(events: DataFrame) -> DataFrame:
    """Return map points with a `frame` number, the 1-based dense rank of their event date.

    Only the distinct dates are ranked. Their count is bounded by the date range, so they can be
    broadcast and the points are never shuffled.
    """
    days = F.sort_array(F.collect_set("event_date"))
    indexed_days = events.agg(days.alias("days")).select(
        F.posexplode("days").alias("index", "day")
    )
    frames = indexed_days.select((F.col("index") + 1).alias("frame"), "day")
    points = map_points(events)
    with_frames = points.join(F.broadcast(frames), F.col("event_date") == F.col("day"))
    return with_frames.select("frame", *points.columns)


def daily_fatalities_by_type(events: DataFrame) -> DataFrame:
    """Sum reported fatalities for each combination of date and event type in the data."""
    return events.groupBy("event_date", "event_type").agg(
        total("fatalities").alias("fatalities")
    )


def daily_actor_counts(events: DataFrame, pattern: str) -> DataFrame:
    """Count rows per day with a non-null id and a matching initiator. Omits days with no match."""
    matched = actor_filter(events, pattern)
    return matched.groupBy("event_date").agg(F.count("data_id").alias("n_events"))


def align_series(days: DataFrame, series: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join `daily_actor_counts` results to `days`, one column per label, filling gaps with 0."""
    for label, counts in series.items():
        days = days.join(
            counts.withColumnRenamed("n_events", label), "event_date", "left"
        )
    return days.fillna(0, subset=list(series))


def actor_comparison(events: DataFrame, sides: Mapping[str, str] = SIDES) -> DataFrame:
    """Count the events initiated by each side in `sides` for every event date.

    Patterns are evaluated independently, so a name that matches two counts for both.
    """
    counts = [
        F.struct(
            F.lit(label).alias("actor"),
            F.count(F.when(actor_matches(pattern), F.col("data_id"))).alias("n_events"),
        )
        for label, pattern in sides.items()
    ]
    daily_counts = events.groupBy("event_date").agg(F.array(*counts).alias("sides"))
    return daily_counts.select("event_date", F.inline("sides"))
