"""Weekly job: validate and merge feed updates, record their statistics and republish the report."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import is_in_dates
from daybook.operators.restatements import compute_restatements
from daybook.operators.validation import validate_records
from daybook.plans.batches import quarantine
from daybook.plans.merge import UpsertPlan, apply_upsert, plan_upsert
from daybook.plans.report import publish
from daybook.session import materialize, run_concurrently, scratch, small_frame
from daybook.sources.files import JsonSidecar
from daybook.sources.store import UPDATE_SCHEMA, EventStore


def apply_updates(
    store: EventStore, records: DataFrame, end_date: date, report_folder: str
) -> DataFrame:
    """Apply all pending update batches through `end_date`, as if applied in date order.

    A batch is the raw `records` for one `batch_date`. Invalid records are quarantined. Each event's
    latest valid record replaces its stored rows if it was uploaded strictly later. The catalog is
    then refreshed, and a report as of the last batch date is written to `report_folder`.

    Returns `store.updates`, whose statistics cover every record of every batch applied so far. The
    statistics are checkpointed before the table changes and all later steps are safe to retry, so
    the next call after an interruption finishes those batches first.
    """
    checkpoint = JsonSidecar(store.spark, f"{store.updates.path}/_begun")

    def commit_updates(state: dict, valid: DataFrame) -> None:
        stats = [
            (date.fromisoformat(day), *metrics) for day, metrics in state["accounts"]
        ]
        apply_upsert(store, _plan_combined_upsert(store, valid))
        store.updates.replace(small_frame(store.spark, stats, UPDATE_SCHEMA))
        store.refresh_catalog(
            changed=store.events.writes.written_since(state["version"])
        )
        publish(store, stats[-1][0], report_folder, raw_table=True)
        checkpoint.write(None)

    with scratch(store.spark), store.events.tuned():
        if state := checkpoint.read():
            is_interrupted = is_in_dates(
                "batch_date", map(date.fromisoformat, dict(state["accounts"]))
            )
            commit_updates(state, validate_records(records.filter(is_interrupted))[0])

        is_pending = (F.col("batch_date") <= end_date) & ~is_in_dates(
            "batch_date", store.updates.days()
        )
        if batch_sizes := dict(
            records.filter(is_pending).groupBy("batch_date").count().collect()
        ):
            valid, invalid = validate_records(records.filter(is_pending))
            valid, _ = run_concurrently(
                store.spark,
                lambda: materialize(valid),
                lambda: quarantine(store, invalid),
            )
            store.events.recover()
            stats = _compute_update_stats(store, valid, batch_sizes)
            checkpoint.write(
                state := {"accounts": stats, "version": store.events.writes.version()}
            )
            commit_updates(state, valid)
    return store.updates.read()


def _compute_update_stats(
    store: EventStore, valid: DataFrame, batch_sizes: dict[date, int]
) -> list[tuple]:
    """Return (ISO date, remaining `UPDATE_SCHEMA` values) for each batch, in date order."""
    valid_counts = dict(valid.groupBy("batch_date").count().collect())
    stats = []
    for day, metrics in compute_restatements(
        store.events.read(), valid, sorted(batch_sizes)
    ).items():
        metrics["n_quarantined"] = batch_sizes[day] - valid_counts.get(day, 0)
        metrics["n_ignored"] = (
            valid_counts.get(day, 0) - metrics["n_inserted"] - metrics["n_updated"]
        )
        stats.append(
            (day.isoformat(), [metrics[name] for name in UPDATE_SCHEMA.names[1:]])
        )
    return stats


def _plan_combined_upsert(store: EventStore, valid: DataFrame) -> UpsertPlan:
    """Plan a single upsert for all batches, preferring the earlier batch on `upload_date` ties."""
    ranked = valid.withColumn("batch_date", -F.unix_date("batch_date"))
    precedence = ("upload_date", "batch_date", "record_id")
    return plan_upsert(store.events, store.ids, ranked, ["upload_date"], precedence)
