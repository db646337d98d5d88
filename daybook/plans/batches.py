"""Load batches of records or responses outside the daily schedule."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.faults import FAULT_SCHEMA, fault_alerts, classify_responses
from daybook.operators.filters import date_range_filter
from daybook.operators.normalize import typed_columns
from daybook.operators.validation import validate_records
from daybook.session import materialize, run_concurrently, scratch
from daybook.sources.day_table import Day, DayTable
from daybook.sources.envelope import (
    parse_responses,
    get_unknown_fields,
    extract_unknown_values,
)
from daybook.sources.store import EventStore
from daybook.sources.tables import repartition_if_needed


def typed_records(
    parsed: DataFrame, column_mapping: Mapping[str, str], leading: Sequence[str] = ()
) -> DataFrame:
    """Convert `parse_responses` output to events, naming unknown fields via `column_mapping`."""
    event_columns = typed_columns(lambda field: F.col("known")[field])
    records = parsed.filter(F.col("position").isNotNull())
    return records.select(
        *leading, *event_columns, *extract_unknown_values(column_mapping)
    )


def append_new_rows(table: DayTable, rows: DataFrame, key: Sequence[str]) -> set[Day]:
    """Idempotently append the `rows` whose `key` is not already in their date partition.

    No state is kept outside the table. Only the partitions in `rows` are read, and their existing
    keys are prefiltered by hash before the anti join. `rows` is read several times, so materialize
    it first. Returns the partition dates in `rows`.
    """
    table.recover()
    days = table.days_of(rows)
    if days & table.days():
        existing_keys = table.read(days).select(F.struct(*key).alias("_key"))
        hashes = rows.select(F.xxhash64(F.struct(*key)).alias("_hash"))
        candidate_keys = existing_keys.join(
            hashes, F.xxhash64("_key") == F.col("_hash"), "left_semi"
        )
        rows = rows.join(candidate_keys, F.struct(*key) == F.col("_key"), "left_anti")
    if days:
        table.append(rows)
    return days


def quarantine(store: EventStore, records: DataFrame) -> None:
    """Quarantine raw records with their `reasons`, skipping any `record_id` already stored."""
    with scratch(store.spark):
        append_new_rows(
            store.quarantine, materialize(records, store.spark), ["record_id"]
        )


def validate_and_append(store: EventStore, records: DataFrame) -> None:
    """Append the valid records of a weekly update to the event table and quarantine the rest."""
    valid, invalid = validate_records(records)
    with store.events.tuned():
        run_concurrently(
            store.spark,
            lambda: store.events.append(valid.drop("record_id", "batch_date")),
            lambda: quarantine(store, invalid),
        )


def append_responses(store: EventStore, responses: DataFrame) -> list[str]:
    """Append all records from usable responses and add any new feed fields to the catalog.

    Returns the fields in this load that are not among the 31 known fields.
    """
    with scratch(store.spark):
        bodies = repartition_if_needed(responses, "response_id").select("body")
        parsed = materialize(parse_responses(bodies).drop("body"))
        unknown_fields = get_unknown_fields(parsed)
        store.events.append(
            typed_records(parsed, store.events.columns_for(unknown_fields))
        )
    # Only a load with unknown fields can add columns to a partition already in the catalog.
    store.refresh_catalog(changed=None if unknown_fields else ())
    return unknown_fields


def overwrite_date_range(
    table: DayTable, events: DataFrame, start: date, end: date
) -> Collection[Day]:
    """Overwrite the partitions present in `events` from `start` through `end`; return their dates.

    Rows outside the range are ignored, so an out-of-range row can't overwrite a complete partition.
    """
    incoming = date_range_filter(events, start, end)
    table.replace(incoming)
    return table.days_of(incoming)


def record_faults(responses: DataFrame, path: str) -> DataFrame:
    """Idempotently append unusable responses to the table at `path` and return their alerts."""
    classified = materialize(
        classify_responses(repartition_if_needed(responses, "response_id"))
    )
    fault_table = DayTable(responses.sparkSession, path, FAULT_SCHEMA, by="fetch_date")
    append_new_rows(
        fault_table, classified.filter(F.col("problem").isNotNull()), ["response_id"]
    )
    return fault_alerts(classified)
