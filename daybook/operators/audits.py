"""Data quality checks for the event table: duplicate loads, missing days and duplicate reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.measures import total
from daybook.operators.filters import date_range_filter
from daybook.schema import EVENT_COLUMNS, EVENT_ID
from daybook.session import materialize

# Natural key: reports that match on all of these columns describe the same incident.
REPORT_KEY = ("event_date", "admin1", "location", "event_type", "notes")


def audit_duplicate_loads(events: DataFrame) -> DataFrame:
    """Report exact duplicate rows per day and how much they inflate the fatality count.

    A `min_copies` of 2 or more means that every row is duplicated, so the day was loaded again.
    """
    copies = F.col("copies")
    fatalities = F.col("fatalities").cast("long")
    return (
        events.groupBy(*EVENT_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy("event_date")
        .agg(
            total(copies).alias("n_rows"),
            F.count("*").alias("n_distinct"),
            total(fatalities * copies).alias("fatalities"),
            total(fatalities * (copies - 1)).alias("excess_fatalities"),
            F.min(copies).alias("min_copies"),
        )
    )


def coverage_gaps(events: DataFrame, start: date, end: date) -> DataFrame:
    """Find runs of missing days from `start` through `end`, with the adjacent days' row counts.

    Daily counts are collected into a sorted array, bounded at one element per day. A gap lies
    between any two adjacent elements that are more than a day apart.
    """
    day_before = start - timedelta(days=1)
    day_after = end + timedelta(days=1)
    # Always include the days just outside the range, so that leading and trailing gaps are found.
    boundary_rows = events.sparkSession.range(1).select(
        F.explode(F.array(F.lit(day_before), F.lit(day_after))).alias("event_date"),
        F.lit(0).alias("n_rows"),
    )
    rows = date_range_filter(events, day_before, day_after).select(
        "event_date", F.lit(1).alias("n_rows")
    )
    daily_counts = (
        rows.unionByName(boundary_rows)
        .groupBy("event_date")
        .agg(total("n_rows").alias("n_rows"))
    )
    days = daily_counts.agg(
        F.sort_array(F.collect_list(F.struct("event_date", "n_rows"))).alias("days")
    )
    next_days = F.slice("days", 2, F.size("days"))
    adjacent_pairs = days.select(
        F.inline(F.arrays_zip(F.col("days").alias("low"), next_days.alias("high")))
    )
    return adjacent_pairs.select(
        F.date_add("low.event_date", 1).alias("gap_start"),
        F.date_sub("high.event_date", 1).alias("gap_end"),
        (F.datediff("high.event_date", "low.event_date") - 1).alias("n_days"),
        F.col("low.n_rows").alias("rows_before"),
        F.col("high.n_rows").alias("rows_after"),
    ).filter(F.col("n_days") > 0)


def find_suspected_duplicate_reports(events: DataFrame) -> DataFrame:
    """Find reports with the same date, location, type and notes under two or more event ids.

    Duplicates are rare, so reports with a unique hash are filtered out first, which shuffles only
    a few bytes per event. Only the remaining candidates are compared on their full notes.
    """
    reports = events.dropna(subset=[EVENT_ID, "event_date", "notes"]).select(
        *REPORT_KEY, EVENT_ID, F.xxhash64(*REPORT_KEY).alias("report_hash")
    )
    candidates = reports.groupBy("report_hash").count().filter(F.col("count") > 1)
    return (
        reports.join(
            materialize(candidates.select("report_hash")), "report_hash", "left_semi"
        )
        .groupBy(*REPORT_KEY)
        .agg(
            F.count_distinct(EVENT_ID).alias("n_ids"),
            F.min(EVENT_ID).alias("first_event_id"),
            F.max(EVENT_ID).alias("last_event_id"),
        )
        .filter(F.col("n_ids") > 1)
    )
