"""Feed pagination, record parsing and data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from daybook.defaults import FIRST_RUN
from daybook.functions.dates import days_between
from daybook.operators import validation
from daybook.plans.batches import record_faults
from daybook.plans.daily_load import LoadSettings
from daybook.queries.scenario import LAST_RUN_DATE, records, responses, updates
from daybook.session import materialize, new_work_path
from daybook.sources import envelope, paging
from daybook.sources.tables import repartition_if_needed


def _repartitioned_responses(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_needed(responses(spark, folder), "response_id")


def feed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return every page requested by the scheduled runs, with its outcome."""
    days = map(LoadSettings().day_of, days_between(FIRST_RUN, LAST_RUN_DATE))
    return paging.scan_feed_pages(responses(spark, folder), days)


def feed_paginate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pagination progress of each request, across all countries."""
    return paging.get_request_progress(
        materialize(paging.get_page_sizes(_repartitioned_responses(spark, folder)))
    )


def page_status(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each saved response as unusable, empty, partial or full."""
    return envelope.classify_pages(_repartitioned_responses(spark, folder))


def unusable_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return unusable responses with the failure reason for each."""
    unusable = envelope.get_unusable_responses(_repartitioned_responses(spark, folder))
    return unusable.select(
        "response_id", "request_date", "page", "http_status", "problem"
    )


def feed_fault_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize unusable responses by date and problem to flag outages or format changes."""
    return record_faults(responses(spark, folder), new_work_path(spark, "faults"))


def envelope_unnest(spark: SparkSession, folder: str) -> DataFrame:
    """Explode all usable responses into records, leaving values as strings."""
    return envelope.explode_records(_repartitioned_responses(spark, folder))


def feed_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the feed's fields, including how often each is blank and when it first appeared."""
    return validation.feed_field_census(_repartitioned_responses(spark, folder))


def normalize_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return all weekly update records cast to their target types."""
    return updates(spark, folder)


def conversion_loss_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values lost to type conversion in each weekly update."""
    return validation.conversion_loss_profile(records(spark, folder))
