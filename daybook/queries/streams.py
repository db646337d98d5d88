"""Queries that run a streaming job over all available input and return its stored output."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from daybook.session import new_work_path
from daybook.sources.tables import SCHEMAS, get_table_path
from daybook.streaming.records import DistinctRecords, NewestVersions
from daybook.streaming.responses import IncrementalIngest, RequestTracker
from daybook.streaming.runner import read_parquet_stream
from daybook.streaming.totals import ActorWeeks, DailyFatalities, HeadlineNumbers


def _read_table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_parquet_stream(spark, get_table_path(folder, name), SCHEMAS[name])


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the typed records of every usable response, appending each exactly once."""
    job = IncrementalIngest(spark, new_work_path(spark, "ingest"))
    job.run(_read_table_stream(spark, folder, "feed_pages"))
    return job.events.read()


def stream_new_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ingested values of fields that the feed added while the stream was running."""
    job = IncrementalIngest(
        spark, new_work_path(spark, "ingest"), f"ingested_{uuid.uuid4().hex}"
    )
    job.run(_read_table_stream(spark, folder, "feed_pages"))
    return job.new_values()


def stream_request_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's completion status and, if incomplete, the next page to fetch."""
    job = RequestTracker(spark, new_work_path(spark, "requests"))
    job.run(_read_table_stream(spark, folder, "feed_pages"))
    return job.status.read()


def stream_distinct_records(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the weekly updates by dropping redelivered records."""
    job = DistinctRecords(spark, new_work_path(spark, "distinct"))
    job.run(_read_table_stream(spark, folder, "feed_records"))
    return job.events.read()


def stream_upsert_events(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the weekly updates and return the latest version of each event."""
    job = NewestVersions(spark, new_work_path(spark, "newest"))
    job.run(_read_table_stream(spark, folder, "feed_records"))
    return job.events.read()


def stream_kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the six KPIs over the weekly updates."""
    job = HeadlineNumbers(spark, new_work_path(spark, "headline"))
    job.run(_read_table_stream(spark, folder, "feed_records"))
    return job.read()


def stream_daily_fatalities(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate row counts and fatalities by date and event type."""
    job = DailyFatalities(spark, new_work_path(spark, "fatalities"))
    job.run(_read_table_stream(spark, folder, "incidents"))
    return job.read()


def stream_actor_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate event counts and fatalities by actor over sliding seven-day windows."""
    job = ActorWeeks(spark, new_work_path(spark, "weeks"))
    job.run(_read_table_stream(spark, folder, "incidents"))
    return job.read()
