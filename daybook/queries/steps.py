"""Individual ingest and dashboard steps, exposed as standalone queries for validating a new feed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.defaults import HEADLINE_TYPES, SIDES
from daybook.functions import dates, display, measures, parsing
from daybook.operators import dashboard, filters, joins, normalize
from daybook.queries.scenario import (
    END,
    START,
    incidents,
    read_published_events,
    records,
    responses,
    updates,
)
from daybook.session import materialize
from daybook.sources import day_table
from daybook.sources.tables import read_table, get_table_path


def _select_raw_and_converted(
    raw_df: DataFrame, convert: Callable[[Column], Column], *fields: str
) -> DataFrame:
    """Select `record_id` and the raw and converted values of each field."""
    converted_cols = [convert(F.col(field)).alias(f"{field}_value") for field in fields]
    return raw_df.select("record_id", *fields, *converted_cols)


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rename the raw record columns to match the event table."""
    return normalize.rename_columns(records(spark, folder))


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Replace empty strings in the raw records with null."""
    return normalize.blank_to_null(records(spark, folder))


def parse_date(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw record's event date."""
    return _select_raw_and_converted(
        records(spark, folder), parsing.parse_date, "event_date"
    )


def cast_int(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each raw record's fatality count and code fields to integers."""
    fields = [
        name
        for name, convert in normalize.CONVERSIONS.items()
        if convert is parsing.cast_int
    ]
    return _select_raw_and_converted(records(spark, folder), parsing.cast_int, *fields)


def cast_double(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each raw record's latitude and longitude to doubles."""
    return _select_raw_and_converted(
        records(spark, folder), parsing.cast_double, "latitude", "longitude"
    )


def extract_year(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the year from each raw record's `year` field."""
    return _select_raw_and_converted(
        records(spark, folder), parsing.extract_year, "year"
    )


def epoch_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Format each raw record's publication timestamp as a UTC string."""
    return _select_raw_and_converted(
        records(spark, folder), parsing.epoch_to_text, "timestamp"
    )


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Union the stored events with the typed updates. Only the updates have a `record_id`."""
    return joins.union_by_name(incidents(spark, folder), updates(spark, folder))


def lagged_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event date to load for each response, using its fetch date as the run date."""
    run_date = dates.utc_day(F.col("fetched_at"))
    return responses(spark, folder).select(
        "response_id",
        run_date.alias("run_date"),
        dates.lagged_date(run_date).alias("event_date"),
    )


def freshness_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return the "last updated" label shown for each dashboard request."""
    label = dates.freshness_label(dates.utc_day(F.col("requested_at")))
    return read_table(spark, folder, "range_requests").select(
        "request_id", label.alias("label")
    )


def format_day(spark: SparkSession, folder: str) -> DataFrame:
    """Format each event's `event_date` and `upload_date` as date strings."""
    return dashboard.format_dates(incidents(spark, folder)).select(
        "data_id", "event_date", "upload_date"
    )


def marker_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's fatality count and marker size."""
    size = display.marker_size(F.col("fatalities")).alias("marker_size")
    return incidents(spark, folder).select("data_id", "fatalities", size)


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the event table by path."""
    return day_table.table_scan(spark, get_table_path(folder, "incidents"))


def cached_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of total fatalities per date and event type from one cached slice."""
    columns = ("event_date", "event_type", "fatalities")
    with filters.cached_slice(
        incidents(spark, folder), START, END, columns
    ) as events_df:
        (fatality_total,) = events_df.agg(measures.total_fatalities()).first()
        daily_df = materialize(dashboard.daily_fatalities_by_type(events_df))
    return daily_df.withColumn(
        "share", F.try_divide("fatalities", F.lit(fatality_total))
    )


def project_events(spark: SparkSession, folder: str) -> DataFrame:
    """Project all events to the columns of the dashboard's raw data table."""
    return dashboard.project_events(incidents(spark, folder))


def order_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Sort all events by date."""
    return dashboard.order_by_date(incidents(spark, folder))


def date_range_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events in the default date range."""
    return read_published_events(spark, folder)


def category_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return all battle events."""
    return filters.category_filter(incidents(spark, folder), HEADLINE_TYPES["battles"])


def actor_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return all events whose initiating actor's name contains "Russia"."""
    return filters.actor_filter(incidents(spark, folder), SIDES["Russia"])


def distinct_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct event dates in the default date range."""
    return dashboard.distinct_dates(read_published_events(spark, folder))


def daily_actor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per day for the actor "Ukraine" in the default date range."""
    return dashboard.daily_actor_counts(
        read_published_events(spark, folder), SIDES["Ukraine"]
    )


def total_days(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct event dates in the default date range."""
    return read_published_events(spark, folder).agg(measures.total_days())


def total_events(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct IDs in the default date range."""
    return read_published_events(spark, folder).agg(measures.total_events())


def total_fatalities(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the fatalities in the default date range."""
    return read_published_events(spark, folder).agg(measures.total_fatalities())


def count_explosions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the explosion and remote violence events in the default date range."""
    return read_published_events(spark, folder).agg(
        measures.count_of_type("explosions")
    )


def count_battles(spark: SparkSession, folder: str) -> DataFrame:
    """Count the battle events in the default date range."""
    return read_published_events(spark, folder).agg(measures.count_of_type("battles"))


def count_civilian_violence(spark: SparkSession, folder: str) -> DataFrame:
    """The violence against civilians in the default range."""
    return read_published_events(spark, folder).agg(
        measures.count_of_type("civilian_violence")
    )
