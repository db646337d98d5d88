"""Queries that merge revisions, deduplicate the event table, and audit revisions and duplicates."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.measures import row_and_fatality_aggregates, totals
from daybook.operators import audits, normalize, versions
from daybook.operators.joins import join_sparse
from daybook.operators.spellings import VOCABULARIES
from daybook.plans import maintenance, merge, weekly
from daybook.queries.scenario import (
    END,
    FIRST_LATE_UPDATE_DATE,
    START,
    incidents,
    records,
    create_incidents_store,
    updates,
)
from daybook.schema import (
    EVENT_COLUMNS,
    EVENT_ID,
    EVENT_SCHEMA,
    LONG,
    concat_schemas,
    build_schema,
)
from daybook.session import materialize, new_work_path
from daybook.sources.day_table import DayTable
from daybook.sources.versioned_table import VersionedTable


def merge_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the weekly updates and return the event table with each row's `origin`."""
    store = create_incidents_store(spark, folder)
    changes = merge.merge_revisions(store, records(spark, folder))
    merged = join_sparse(store.events.read(), changes, EVENT_ID, changes.count())
    return merged.select(
        *EVENT_COLUMNS, F.coalesce("origin", F.lit("kept")).alias("origin")
    )


def refresh_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored summary by date and type, before and after merging the weekly updates."""
    store = create_incidents_store(spark, folder)
    merge.build_summary(store)

    def read_summary(suffix: str) -> DataFrame:
        renames = {"n_rows": f"rows_{suffix}", "fatalities": f"fatalities_{suffix}"}
        return store.summary.read().withColumnsRenamed(renames)

    summary_before = materialize(read_summary("before"))
    merge.merge_revisions(store, records(spark, folder))
    return (
        summary_before.unionByName(read_summary("after"), allowMissingColumns=True)
        .groupBy("event_date", "event_type")
        .agg(
            *totals(
                "rows_before", "rows_after", "fatalities_before", "fatalities_after"
            )
        )
    )


def weekly_update_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each weekly update and return its record counts by outcome and published totals."""
    store = create_incidents_store(spark, folder)
    reports_path = new_work_path(spark, "reports")
    return weekly.apply_updates(store, records(spark, folder), date.max, reports_path)


def rollback_load(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back a partition overwrite, redo it as an append and return daily totals per version."""
    is_late = F.col("batch_date") >= FIRST_LATE_UPDATE_DATE
    late_events = normalize.typed_events(records(spark, folder).filter(is_late))
    table = VersionedTable(spark, new_work_path(spark, "versioned"))
    table.append(incidents(spark, folder))
    last_good_version = table.append(
        normalize.typed_events(records(spark, folder).filter(~is_late))
    )
    table.replace(late_events)
    table.restore(last_good_version)
    table.append(late_events)

    snapshots = (
        table.read(n).withColumn("version", F.lit(n))
        for n in range(1, table.latest() + 1)
    )
    by_version_and_date = reduce(DataFrame.union, snapshots).groupBy(
        "version", "event_date"
    )
    n_rows, fatalities = row_and_fatality_aggregates()
    return by_version_and_date.agg(
        n_rows, F.count_distinct("data_id").alias("n_ids"), fatalities
    )


def standardize_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's categories and actors from a table copy with canonical spellings."""
    table = maintenance.standardize(
        incidents(spark, folder), new_work_path(spark, "standardized")
    )
    return table.read().select("data_id", "event_date", *VOCABULARIES, "n_changed")


def deduplicate_event_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deduplicated copy of the event table, keeping the latest row per event."""
    schema = concat_schemas(EVENT_SCHEMA, build_schema(n_copies=LONG))
    deduplicated = DayTable(spark, new_work_path(spark, "repaired"), schema)
    maintenance.repair(incidents(spark, folder), deduplicated)
    return deduplicated.read()


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every published version of each event in the weekly updates."""
    return versions.revision_history(updates(spark, folder))


def totals_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Return point-in-time monthly totals as of each weekly update."""
    return versions.monthly_totals_as_of_batch(
        normalize.normalize_events(records(spark, folder))
    )


def late_arrival_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Count late-arriving events missed by loading each date once at a 7, 8, 10 or 11 day lag."""
    return versions.late_arrival_loss(updates(spark, folder))


def feed_store_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the event table with the feed to identify missing, stale and current events."""
    return versions.reconcile(incidents(spark, folder), updates(spark, folder))


def double_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report exact duplicate rows and the resulting fatality overcount for each date."""
    return audits.audit_duplicate_loads(incidents(spark, folder))


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find date intervals within the published range for which the table has no rows."""
    return audits.coverage_gaps(incidents(spark, folder), START, END)


def suspected_double_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Find suspected duplicate reports recorded under more than one event ID."""
    return audits.find_suspected_duplicate_reports(incidents(spark, folder))
