"""Daily load of saved feed responses into the event table, for one or more run dates.

Each run loads the event date `lag` days before its run date. All days in a call share the same few
Spark jobs, but each partition is independently either fully overwritten or left unchanged. Loads
are therefore idempotent: retrying after an interruption never duplicates a day's rows.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.defaults import COUNTRY, LOAD_LAG_DAYS, PAGE_SIZE
from daybook.functions.dates import days_between, format_day, is_in_dates
from daybook.functions.measures import total
from daybook.operators.joins import anti_join_keys
from daybook.plans.batches import typed_records
from daybook.schema import DATE, LONG, REQUEST_KEY, STRING, build_schema
from daybook.session import materialize, run_concurrently, scratch, small_frame
from daybook.sources.envelope import parse_responses, extract_unknown_values
from daybook.sources.paging import resolve_pagination, filter_responses
from daybook.sources.store import EventStore
from daybook.sources.tables import repartition_if_needed

SUCCESS = "Success"
NO_DATA = "No data"
FAILED = "Failed"
PRESENT = "Present"

RUN_SCHEMA = build_schema(
    run_date=DATE, event_date=DATE, status=STRING, n_rows=LONG, n_rejected=LONG
)


@dataclass(frozen=True)
class LoadSettings:
    """Feed request settings. A day's load fails if it exceeds `max_unknown_fields`, when set."""

    country: int = COUNTRY
    page_size: int = PAGE_SIZE
    lag: int = LOAD_LAG_DAYS
    max_unknown_fields: int | None = None

    def day_of(self, run_date: date) -> date:
        """Return the event date loaded on `run_date`."""
        return run_date - timedelta(days=self.lag)


@dataclass(frozen=True)
class DayLoadResult:
    """Status, accepted and rejected record counts, and unknown fields for one day's load."""

    status: str
    n_accepted: int = 0
    n_rejected: int = 0
    unknown_fields: frozenset[str] = frozenset()


def ingest_day(
    responses: DataFrame,
    store: EventStore,
    run_date: date,
    settings: LoadSettings = LoadSettings(),
) -> DataFrame:
    """Run the load for one run date and return its row of the `catch_up` report."""
    return catch_up(responses, store, run_date, run_date, settings)


def catch_up(
    responses: DataFrame,
    store: EventStore,
    first_run: date,
    last_run: date,
    settings: LoadSettings = LoadSettings(),
) -> DataFrame:
    """Run the load for every run date from `first_run` through `last_run`.

    Returns one row per run date with its status, current partition row count and rejected count.
    """
    days_by_run = {
        run: settings.day_of(run) for run in days_between(first_run, last_run)
    }
    results = load_days(responses, store, days_by_run.values(), settings)
    unchanged_days = [
        day for day, result in results.items() if result.status != SUCCESS
    ]
    return _build_run_report(
        store, days_by_run, results, store.events.row_counts(unchanged_days)
    )


def backfill(
    responses: DataFrame,
    store: EventStore,
    first_run: date,
    last_run: date,
    settings: LoadSettings = LoadSettings(),
) -> DataFrame:
    """Run like `catch_up`, but skip days that already have rows and report them as 'Present'."""
    days_by_run = {
        run: settings.day_of(run) for run in days_between(first_run, last_run)
    }
    store.events.recover()
    existing_counts = store.events.row_counts(days_by_run.values())
    missing_days = set(days_by_run.values()) - set(existing_counts)
    results = load_days(responses, store, missing_days, settings)
    results |= dict.fromkeys(existing_counts, DayLoadResult(PRESENT))
    return _build_run_report(store, days_by_run, results, existing_counts)


def load_days(
    responses: DataFrame,
    store: EventStore,
    days: Collection[date],
    settings: LoadSettings = LoadSettings(),
) -> dict[date, DayLoadResult]:
    """Overwrite the partitions in `days` that have complete responses, then refresh the catalog.

    A day's status is 'Failed' if any feed's request for it has a missing or unusable page, and
    'No data' if its pages are empty; neither writes anything. Records with a mismatched or missing
    event date would overwrite the wrong partition, so they go to the rejected table instead.
    """
    results = dict.fromkeys(days, DayLoadResult(NO_DATA))
    if days:
        matching_responses = repartition_if_needed(
            filter_responses(responses, days, settings.country), "response_id"
        )
        with scratch(store.spark):
            results |= _load(matching_responses, store, settings)
    store.refresh_catalog(
        changed=[day for day, result in results.items() if result.status == SUCCESS]
    )
    return results


def _load(
    responses: DataFrame, store: EventStore, settings: LoadSettings
) -> dict[date, DayLoadResult]:
    """Parse each body once into a staging table, evaluate each day from its metadata, and write."""
    misdated = F.filter(
        "records",
        lambda record: ~_matches_request_date(_extract_raw_event_date(record)),
    )
    projected = responses.select(*REQUEST_KEY, "page", "response_id", "body")
    parsed = materialize(
        parse_responses(projected, n_rejected=F.array_size(misdated)).drop("body")
    )
    response_metadata = parsed.filter("is_first")
    pages = materialize(
        resolve_pagination(
            response_metadata, settings.page_size, ["n_rejected", "unknown_fields"]
        )
    )
    results, n_skipped = _evaluate_day_loads(pages, response_metadata, settings)
    successful = {
        day: result for day, result in results.items() if result.status == SUCCESS
    }
    if not successful:
        return results

    # Superseded and out-of-sequence responses are far fewer than the selected ones, so exclude
    # them with an anti join.
    nonempty_ids = response_metadata.filter(F.col("n_records") > 0).select(
        "response_id"
    )
    skipped_ids = nonempty_ids.join(pages, "response_id", "left_anti")
    records = parsed.filter(
        is_in_dates("request_date", successful) & F.col("position").isNotNull()
    )
    records = anti_join_keys(records, skipped_ids, n_skipped)
    is_accepted = _matches_request_date(F.col("known.event_date"))
    unknown_fields = frozenset().union(
        *(result.unknown_fields for result in successful.values())
    )

    def write_rejected() -> None:
        clean_days = [
            day for day, result in successful.items() if not result.n_rejected
        ]
        if len(clean_days) < len(successful) or store.rejected.days() & set(clean_days):
            unknown_columns = extract_unknown_values(
                store.rejected.columns_for(unknown_fields), blank_is_null=False
            )
            lineage_columns = ("request_date", "response_id", "position")
            rejected = records.filter(~is_accepted).select(
                *lineage_columns, "known.*", *unknown_columns
            )
            store.rejected.replace(rejected, clean_days)

    def plan_events() -> DataFrame:
        return typed_records(
            records.filter(is_accepted), store.events.columns_for(unknown_fields)
        )

    # Write rejected records first: a backfill skips any day that already has events.
    with store.events.tuned():
        _, events = run_concurrently(store.spark, write_rejected, plan_events)
    store.events.replace(
        events, [day for day, result in successful.items() if not result.n_accepted]
    )
    return results


def _extract_raw_event_date(record: Column) -> Column:
    """Return a map record's raw `event_date`. As for any duplicate key, the last value is used."""
    date_entries = F.filter(
        F.map_entries(record), lambda entry: entry["key"] == "event_date"
    )
    return F.try_element_at(date_entries, F.lit(-1))["value"]


def _matches_request_date(event_date: Column) -> Column:
    """Compare a raw date to `request_date`. Only one format is valid, so no parsing is needed."""
    return event_date.eqNullSafe(format_day(F.col("request_date")))


def _evaluate_day_loads(
    pages: DataFrame, response_metadata: DataFrame, settings: LoadSettings
) -> tuple[dict[date, DayLoadResult], int]:
    """Return the load results by day and the number of non-empty responses to skip."""
    has_records = (F.col("n_records") > 0).cast("long")
    landed = response_metadata.select("request_date", has_records.alias("n_unread"))
    daily_stats = (
        pages.withColumn("n_unread", -has_records)
        .unionByName(landed, allowMissingColumns=True)
        .groupBy("request_date")
        .agg(
            F.count_if(F.col("outcome") == "failed"),
            total("n_records"),
            total("n_rejected"),
            F.array_distinct(F.flatten(F.collect_set("unknown_fields"))),
            total("n_unread").alias("n_unread"),
        )
        .collect()
    )
    limit, results = settings.max_unknown_fields, {}
    for day, n_failed, n_records, n_rejected, unknown_fields, _ in daily_stats:
        if n_failed or (limit is not None and len(unknown_fields) > limit):
            results[day] = DayLoadResult(FAILED)
        elif n_records:
            results[day] = DayLoadResult(
                SUCCESS, n_records - n_rejected, n_rejected, frozenset(unknown_fields)
            )
    return results, sum(row.n_unread for row in daily_stats)


def _build_run_report(
    store: EventStore,
    days_by_run: dict[date, date],
    results: dict[date, DayLoadResult],
    existing_counts: dict[date, int],
) -> DataFrame:
    """Build one report row per run. `existing_counts` holds row counts of unchanged partitions."""
    rows = [
        (
            run,
            day,
            results[day].status,
            existing_counts.get(day, results[day].n_accepted),
            results[day].n_rejected,
        )
        for run, day in days_by_run.items()
    ]
    return small_frame(store.spark, rows, RUN_SCHEMA)
