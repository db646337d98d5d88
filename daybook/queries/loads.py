"""Event table ingestion queries. Each runs a job against a new store and reports on its output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.defaults import FIRST_RUN
from daybook.functions.dates import is_in_dates
from daybook.functions.measures import row_and_fatality_aggregates
from daybook.functions.text import quoted
from daybook.operators.normalize import typed_events
from daybook.plans import batches, daily_load, report
from daybook.plans.resume import resume
from daybook.queries.scenario import (
    LAST_RUN_DATE,
    create_empty_store,
    incidents,
    records,
    responses,
    create_incidents_store,
)
from daybook.session import new_work_path
from daybook.sources.tables import read_table

# The run date that loads the feed's highest-volume day.
BUSIEST_RUN = date(2023, 1, 15)

# Feed records may contain additional fields from this date onwards.
NEW_FIELDS_SINCE = date(2022, 12, 15)

# The month to reload, and the last month included in the initial catalog registration.
NOVEMBER = date(2022, 11, 1), date(2022, 11, 30)


def daily_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the same run date twice to exercise idempotency, and return the event table."""
    store = create_empty_store(spark)
    for _ in range(2):
        daily_load.ingest_day(responses(spark, folder), store, BUSIEST_RUN)
    return store.events.read()


def scheduled_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Execute all scheduled runs against an empty table and return each run's outcome."""
    return daily_load.catch_up(
        responses(spark, folder), create_empty_store(spark), FIRST_RUN, LAST_RUN_DATE
    )


def backfill_missing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing partitions and return each scheduled date's status and row count."""
    store = create_incidents_store(spark, folder)
    runs = daily_load.backfill(
        responses(spark, folder), store, FIRST_RUN, LAST_RUN_DATE
    )
    return runs.drop("n_rejected")


def resume_unfinished_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Retry the runs that the scheduler log shows as unfinished and return their outcomes."""
    attempts = read_table(spark, folder, "task_attempts")
    store = create_incidents_store(spark, folder)
    return resume(attempts, responses(spark, folder), store, FIRST_RUN, LAST_RUN_DATE)


def feed_to_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end pipeline (feed, table, catalog, report) and return the headline KPIs."""
    _, published_report = report.feed_to_dashboard(
        responses(spark, folder),
        create_empty_store(spark),
        LAST_RUN_DATE,
        new_work_path(spark, "report"),
    )
    return published_report.headline


def replace_days(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite November partitions from the weekly updates and return the table's daily totals."""
    table = create_incidents_store(spark, folder).events
    replaced_dates = batches.overwrite_date_range(
        table, typed_events(records(spark, folder)), *NOVEMBER
    )
    daily_totals = (
        table.read().groupBy("event_date").agg(*row_and_fatality_aggregates())
    )
    return daily_totals.withColumn(
        "replaced", is_in_dates("event_date", replaced_dates)
    )


def catalog_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily totals for a table registered at the end of November and refreshed later."""
    store = create_empty_store(spark)
    events = incidents(spark, folder)
    is_after_cutoff = F.coalesce(F.col("event_date") > NOVEMBER[1], F.lit(False))
    store.events.append(events.filter(~is_after_cutoff))
    store.refresh_catalog()
    store.events.append(events.filter(is_after_cutoff))
    added_dates = store.refresh_catalog(changed=())
    daily_totals = spark.sql(
        """
        SELECT event_date, count(*) AS n_rows, coalesce(sum(fatalities), 0) AS fatalities
        FROM IDENTIFIER(:name)
        GROUP BY event_date
        """,
        args={"name": store.name},
    )
    return daily_totals.withColumn("added", is_in_dates("event_date", added_dates))


def evolve_table_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load pages across a feed schema change and count each column's non-null and null values."""
    store = create_empty_store(spark)
    pages = responses(spark, folder)
    is_after_schema_change = F.col("request_date") >= NEW_FIELDS_SINCE
    for batch in (
        pages.filter(~is_after_schema_change),
        pages.filter(is_after_schema_change),
    ):
        batches.append_responses(store, batch)
    events = store.read_by_name()
    counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(quoted(name)).alias("n_filled"),
            (F.count("*") - F.count(quoted(name))).alias("n_null"),
        )
        for name in events.columns
    ]
    return events.agg(F.array(*counts).alias("columns")).select(F.inline("columns"))


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the weekly updates, load the valid records and return the quarantined ones."""
    store = create_empty_store(spark)
    batches.validate_and_append(store, records(spark, folder))
    return store.quarantine.read().select("record_id", "batch_date", "reasons")
