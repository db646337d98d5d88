"""Upsert feed revisions into the event table and keep the daily summary in sync."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import is_in_dates, month_start
from daybook.functions.measures import row_and_fatality_aggregates
from daybook.operators import joins
from daybook.operators.validation import validate_records
from daybook.operators.versions import PRECEDENCE, get_latest_versions
from daybook.plans.batches import quarantine
from daybook.schema import EVENT_ID
from daybook.session import materialize, run_concurrently
from daybook.sources.day_table import Day, DayTable
from daybook.sources.id_index import IdIndex
from daybook.sources.store import EventStore

# To be merged, a record only needs an event id (merge key) and a valid date (partition key).
MERGE_RULES = ("no_id", "bad_date")


@dataclass(frozen=True)
class UpsertPlan:
    """The changes an upsert will make to a table.

    Attributes:
        changes: Each changed event id, with `origin` set to 'inserted' or 'updated'.
        added: Each changed event id, with the date of its new row.
        days: The date partitions to rewrite.
        rows: The full new contents of those partitions.
    """

    changes: DataFrame
    added: DataFrame
    days: set[Day]
    rows: DataFrame


def plan_upsert(
    table: DayTable,
    index: IdIndex,
    records: DataFrame,
    newer_by: Sequence[str],
    precedence: Sequence[str] = PRECEDENCE,
) -> UpsertPlan:
    """Plan an upsert of typed `records` into `table`.

    Materialize `records` first, as they are read several times.

    Each event's latest record by `precedence` is inserted if the event is not in the table. It
    replaces all of the event's existing rows, across partitions, if it is newer than every one of
    them on the `newer_by` columns, which must be a subset of `precedence`.

    The index prunes the lookup to partitions containing any of the events, and only the id and
    `newer_by` columns are read from them. Full rows are read only for changed partitions, and
    unchanged rows are not shuffled.
    """
    table.recover()
    # Break ties on event_date so these versions and the full rows selected later agree on the date.
    order_cols = (*precedence, "event_date")
    latest_versions = materialize(
        records.groupBy(EVENT_ID)
        .agg(
            F.max(F.struct(*order_cols)).alias("newest"),
            F.count("*").alias("n_records"),
        )
        .select(EVENT_ID, "newest.*", "n_records"),
        table.spark,
    )
    stored_versions = (
        table.read(index.days_holding(latest_versions))
        .join(latest_versions.select(EVENT_ID), EVENT_ID, "left_semi")
        .groupBy(EVENT_ID)
        .agg(
            F.max(F.struct(*newer_by)).alias("stored_version"),
            # Wrap the date in a struct so collect_set keeps nulls.
            F.collect_set(F.struct("event_date")).alias("stored_days"),
        )
    )
    is_new = F.col("stored_version").isNull()
    is_newer = F.struct(*newer_by) > F.col("stored_version")
    target_day = F.array(F.struct("event_date"))
    merge_actions = materialize(
        latest_versions.join(stored_versions, EVENT_ID, "left").select(
            EVENT_ID,
            F.when(is_new, "inserted").when(is_newer, "updated").alias("origin"),
            F.when(is_new, target_day)
            .otherwise(F.concat(target_day, "stored_days"))
            .alias("days"),
            "event_date",
            "n_records",
        )
    )
    changes = merge_actions.filter(F.col("origin").isNotNull())
    ids_per_day = dict(
        changes.select(F.inline("days")).groupBy(table.by).count().collect()
    )
    days = set(ids_per_day)
    n_changed = sum(ids_per_day.values())
    new_rows = _latest_changed_records(records, merge_actions, order_cols, n_changed)
    new_rows = new_rows.drop(*set(precedence) - set(table.schema.names))
    unshuffled, *shuffled = joins.anti_join_parts(
        table.read_every_column(days), changes.select(EVENT_ID), n_changed
    )
    rows = joins.union_by_name(
        unshuffled, table.by_day(joins.union_by_name(*shuffled, new_rows))
    )
    index_entries = changes.select(EVENT_ID, "event_date")
    return UpsertPlan(changes.select(EVENT_ID, "origin"), index_entries, days, rows)


def _latest_changed_records(
    records: DataFrame,
    merge_actions: DataFrame,
    order_cols: Sequence[str],
    n_changed: int,
) -> DataFrame:
    """Return the latest record for each inserted or updated event.

    Above the broadcast threshold, changed events with only one record bypass the shuffle.
    """
    changed_ids = merge_actions.filter(F.col("origin").isNotNull()).select(EVENT_ID)

    def select_latest(candidates: DataFrame) -> DataFrame:
        return get_latest_versions(candidates, order_cols).join(
            changed_ids, EVENT_ID, "left_semi"
        )

    if n_changed <= joins.MAX_BROADCAST_KEYS:
        return select_latest(records)
    ids_to_check = merge_actions.filter(
        F.col("origin").isNull() | (F.col("n_records") > 1)
    ).select(EVENT_ID)
    needs_check = joins.might_be_in_keys(
        F.col(EVENT_ID), ids_to_check, ids_to_check.count()
    )
    return select_latest(records.filter(needs_check)).unionByName(
        records.filter(~needs_check)
    )


def merge_revisions(store: EventStore, records: DataFrame) -> DataFrame:
    """Upsert raw weekly update records and return each changed id with its `origin`."""
    return upsert_records(store, records, newer_by=["upload_date"])


def upsert_records(
    store: EventStore, records: DataFrame, newer_by: Sequence[str]
) -> DataFrame:
    """Upsert raw records into the event table, quarantining those without an id or a valid date."""
    valid, invalid = validate_records(records, MERGE_RULES)

    def build_plan() -> UpsertPlan:
        typed_records = materialize(valid.drop("batch_date"), store.spark)
        return plan_upsert(store.events, store.ids, typed_records, newer_by)

    with store.events.tuned():
        plan, _ = run_concurrently(
            store.spark, build_plan, lambda: quarantine(store, invalid)
        )
        apply_upsert(store, plan)
    return plan.changes


def apply_upsert(store: EventStore, plan: UpsertPlan) -> None:
    """Rewrite the changed partitions, and update the id index and any existing summary.

    The summary is refreshed from the staged rows before they replace the old ones. If the job fails
    between those steps, a rerun detects the same changes and both tables converge. In the opposite
    order, a rerun would detect no changes and leave the summary stale.
    """

    def update_summary(staged: DataFrame) -> None:
        if store.summary.days():
            refresh_summary(store.summary, staged, plan.days)

    if plan.days:
        store.ids.add(plan.added)
        with store.events.in_small_splits():
            layout = store.events.by_day_if_scattered
            store.events.rewrite(
                plan.rows, plan.days, layout=layout, when_staged=update_summary
            )
        store.ids.confirm()


def daily_summary(events: DataFrame) -> DataFrame:
    """Aggregate row counts and fatalities by date and event type, with a `month` partition key."""
    totals = events.groupBy("event_date", "event_type").agg(
        *row_and_fatality_aggregates()
    )
    return totals.withColumn("month", month_start(F.col("event_date")))


def build_summary(store: EventStore) -> None:
    """Rebuild the summary from the full event table."""
    store.summary.recover()
    totals = materialize(daily_summary(store.events.read()))
    store.summary.replace(
        totals, also_empty=store.summary.days() - store.summary.days_of(totals)
    )


def refresh_summary(
    summary: DayTable, events: DataFrame, days: Collection[Day]
) -> None:
    """Recompute the summary for `days` from `events`, which must be all rows for those dates.

    Recomputing instead of applying deltas makes the refresh idempotent and drops groups that no
    longer have any rows.
    """
    summary.recover()
    months = {day.replace(day=1) if day else None for day in days}
    unchanged_rows = summary.read(months).filter(~is_in_dates("event_date", days))
    summary.rewrite(unchanged_rows.unionByName(daily_summary(events)), months)
