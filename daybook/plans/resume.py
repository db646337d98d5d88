"""Resume interrupted runs using the scheduler's task attempt log."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import days_between
from daybook.plans.daily_load import FAILED, LoadSettings, load_days
from daybook.schema import DATE, LONG, STRING, TIMESTAMP, build_schema
from daybook.session import small_frame
from daybook.sources.files import FileSystem
from daybook.sources.store import EventStore

RELOAD = "reload"
CATALOG = "catalog"

RESUME_SCHEMA = build_schema(run_date=DATE, action=STRING, status=STRING, n_rows=LONG)

# The store's outcome log. `settles` is the highest scheduler attempt id resolved, if there was one.
OUTCOME_SCHEMA = build_schema(
    run_date=DATE, settles=LONG, action=STRING, status=STRING, ended_at=TIMESTAMP
)


def find_unfinished_runs(
    attempts: DataFrame, first_run: date, last_run: date
) -> dict[date, str]:
    """Return the recovery action for each unfinished run date.

    A run needs a 'reload' unless its latest ingest attempt succeeded. If it did, the run needs a
    'catalog' refresh unless one succeeded after that attempt.
    """

    def max_attempt_id(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("attempt_id")))

    is_ingest = F.col("task") == "ingest"
    is_success = F.col("state") == "success"
    ingested = max_attempt_id(is_ingest & is_success) == max_attempt_id(is_ingest)
    refreshed = max_attempt_id(
        (F.col("task") == "catalog") & is_success
    ) > max_attempt_id(is_ingest)
    action_expr = (
        F.when(ingested & refreshed, None).when(ingested, CATALOG).otherwise(RELOAD)
    )
    attempts_in_range = attempts.filter(F.col("run_date").between(first_run, last_run))
    actions = dict.fromkeys(days_between(first_run, last_run), RELOAD)
    actions.update(attempts_in_range.groupBy("run_date").agg(action_expr).collect())
    return {run: action for run, action in actions.items() if action}


def resume(
    attempts: DataFrame,
    responses: DataFrame,
    store: EventStore,
    first_run: date,
    last_run: date,
    settings: LoadSettings = LoadSettings(),
) -> DataFrame:
    """Retry unfinished loads and catalog refreshes, returning one row per retried run.

    Each outcome is appended to the store's outcome log with the run's latest scheduler attempt id.
    Later calls skip resolved runs unless the scheduler has attempted them again since.
    """
    # Read the attempt ids first so an attempt that starts concurrently is never marked as resolved.
    attempts_in_range = attempts.filter(F.col("run_date").between(first_run, last_run))
    latest_ids = dict(
        attempts_in_range.groupBy("run_date").agg(F.max("attempt_id")).collect()
    )
    resolved_runs = _read_resolved_runs(store)
    actions = {
        run: action
        for run, action in find_unfinished_runs(attempts, first_run, last_run).items()
        if (run, latest_ids.get(run)) not in resolved_runs
    }
    reload_days = {
        run: settings.day_of(run) for run, action in actions.items() if action == RELOAD
    }
    load_results = load_days(responses, store, reload_days.values(), settings)
    statuses = {run: load_results[day].status for run, day in reload_days.items()}
    catalog_only_days = [
        settings.day_of(run) for run in actions if run not in reload_days
    ]
    if catalog_only_days:
        store.refresh_catalog(changed=catalog_only_days)
    if actions:
        ended_at = datetime.now(UTC)
        log_rows = [
            (run, latest_ids.get(run), actions[run], statuses.get(run), ended_at)
            for run in actions
        ]
        outcomes = small_frame(store.spark, log_rows, OUTCOME_SCHEMA).coalesce(1)
        outcomes.write.mode("append").parquet(store.attempts_path)

    row_counts = store.events.row_counts(map(settings.day_of, actions))
    result_rows = [
        (run, action, statuses.get(run), row_counts.get(settings.day_of(run), 0))
        for run, action in actions.items()
    ]
    return small_frame(store.spark, result_rows, RESUME_SCHEMA)


def _read_resolved_runs(store: EventStore) -> set[tuple[date, int | None]]:
    """Return the (run date, attempt id) pairs resolved by earlier calls to `resume`."""
    if not FileSystem(store.spark, store.attempts_path).exists(store.attempts_path):
        return set()
    outcomes = store.spark.read.schema(OUTCOME_SCHEMA).parquet(store.attempts_path)
    resolved = outcomes.filter(~F.col("status").eqNullSafe(FAILED))
    return set(map(tuple, resolved.select("run_date", "settles").distinct().collect()))
