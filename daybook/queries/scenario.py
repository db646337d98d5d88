"""Shared dates and input datasets for the predefined queries."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.filters import date_range_filter, published_range
from daybook.operators.normalize import typed_updates
from daybook.session import new_work_path
from daybook.sources.store import EventStore
from daybook.sources.tables import read_table

# The dashboard's as-of date, which gives a default range of 2022-02-24 to 2023-01-09.
DASHBOARD_DATE = date(2023, 1, 20)
START, END = published_range(DASHBOARD_DATE)

# The most recent scheduled run date.
LAST_RUN_DATE = date(2023, 2, 10)

# In the rollback scenario, updates from this date onwards mistakenly overwrite their partitions.
FIRST_LATE_UPDATE_DATE = date(2023, 1, 1)

# Models are trained on data before this date and evaluated on the rest.
HOLDOUT_START_DATE = date(2022, 11, 1)


def incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored event table."""
    return read_table(spark, folder, "incidents")


def read_published_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the events in the dashboard's default date range."""
    return date_range_filter(incidents(spark, folder), START, END)


def responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the saved feed responses."""
    return read_table(spark, folder, "feed_pages")


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw weekly update records."""
    return read_table(spark, folder, "feed_records")


def updates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the weekly updates and parse them into typed columns."""
    return typed_updates(records(spark, folder))


def create_empty_store(spark: SparkSession) -> EventStore:
    """Create an empty store in a work directory with a unique catalog name."""
    return EventStore(
        spark, new_work_path(spark, "store"), name=f"events_{uuid.uuid4().hex}"
    )


def create_incidents_store(spark: SparkSession, folder: str) -> EventStore:
    """Create a store seeded with a copy of `incidents`. The source table is never modified."""
    store = create_empty_store(spark)
    with store.events.in_small_splits():
        store.events.append(incidents(spark, folder), store.events.by_day_if_scattered)
    return store
