"""Tests for the daily load, backfill and resume."""

from datetime import timedelta

import pytest

from daybook.operators import joins
from daybook.plans.daily_load import LoadSettings, backfill, catch_up, ingest_day
from daybook.plans.resume import resume, find_unfinished_runs
from daybook.schema import ATTEMPT_SCHEMA
from daybook.sources.day_table import DayTable
from daybook.streaming.responses import IncrementalIngest
from tests.builders import (
    at,
    bag,
    body,
    list_data_files,
    make_events,
    frame,
    jan,
    page,
    make_responses,
)

SMALL_PAGE_SETTINGS = LoadSettings(page_size=2)


def collect_outcomes(runs):
    return {row.event_date: (row.status, row.n_rows) for row in runs.collect()}


def test_days_load_independently_and_write_only_on_success(spark, store):
    store.events.append(
        make_events(spark, [{"event_date": jan(day)} for day in range(1, 7)])
    )
    responses = make_responses(
        spark,
        [
            *[
                page(jan(1), 2),
                page(jan(1), 2, 2),
                page(jan(1), 1, 3),
                page(jan(1), 1, 5),
            ],
            *[page(jan(2), 0)],
            *[page(jan(3), 1), page(jan(3), 2, feed_id=2)],
            *[page(jan(4), 1), page(jan(4), 1) | {"body": "<html>"}],
            *[
                page(jan(5), 1) | {"body": None},
                page(jan(5), 2),
                page(jan(5), 0, 2, http_status=500),
            ],
            *[page(jan(6), 1, iso=901)],
        ],
    )
    expected = {
        jan(1): ("Success", 5),
        jan(2): ("No data", 1),
        jan(3): ("Failed", 1),
        jan(4): ("Failed", 1),
        jan(5): ("Success", 2),
        jan(6): ("No data", 1),
    }
    for _ in range(2):
        assert (
            collect_outcomes(
                catch_up(responses, store, jan(11), jan(16), SMALL_PAGE_SETTINGS)
            )
            == expected
        )
        assert store.read_by_name().count() == 11


def test_page_size_does_not_affect_loaded_rows(spark, store):
    records = [{"data_id": str(i % 5), "event_date": "2023-01-05"} for i in range(6)]
    results = []
    for page_size in (2, 7):
        pages = [
            {
                "page": offset // page_size + 1,
                "body": body(*records[offset : offset + page_size]),
            }
            for offset in range(0, len(records) + 1, page_size)
        ]
        ingest_day(
            make_responses(spark, pages),
            store,
            jan(15),
            LoadSettings(page_size=page_size),
        )
        results.append(bag(store.events.read()))
    assert results[0] == results[1] and results[0].total() == 6


def test_rejects_mismatched_dates_without_overwriting_other_partitions(spark, store):
    store.events.append(
        make_events(spark, [{"event_date": jan(4)}, {"event_date": None}])
    )
    days = ["2023-01-05", "2023-01-04", "2023-1-5", None]
    initial_responses = make_responses(
        spark, [{"body": body(*({"event_date": day, "tags": "t"} for day in days))}]
    )
    assert ingest_day(initial_responses, store, jan(15)).first()[2:] == (
        "Success",
        1,
        3,
    )
    assert bag(store.read_by_name(), "event_date", "tags") == dict.fromkeys(
        [(jan(4), None), (None, None), (jan(5), "t")], 1
    )
    rejected_rows = bag(store.rejected.read(), "request_date", "position", "event_date")
    assert set(rejected_rows) == {
        (jan(5), 2, days[1]),
        (jan(5), 3, days[2]),
        (jan(5), 4, None),
    }

    ingest_day(make_responses(spark, [page(jan(5), 2)]), store, jan(15))
    assert store.rejected.row_counts() == {}


def test_rejected_records_keep_raw_values_and_come_only_from_accepted_pages(
    spark, store
):
    superseded_body = body({"event_date": "old"}, {"event_date": "2023-01-05"})
    accepted_body = '{"data":[{"event_date":"2023-01-04","latitude":48.50,"fatalities":1e2,"Notes":"n"}]}'
    extra_page = {"page": 2, "body": superseded_body}
    responses = make_responses(
        spark, [{"body": superseded_body}, {"body": accepted_body}, extra_page]
    )
    assert ingest_day(responses, store, jan(15)).first()[2:] == ("Success", 0, 1)
    rejected_df = store.rejected.read_every_column()
    rejected_rows = bag(
        rejected_df,
        "response_id",
        "latitude",
        "fatalities",
        "notes",
        rejected_df.columns[-1],
    )
    assert rejected_rows == {(2, "48.50", "1e2", None, "n"): 1}


def test_clears_partition_when_all_records_are_rejected(spark, store):
    store.events.append(make_events(spark, [{"event_date": jan(5)}]))
    responses = make_responses(spark, [page(jan(6), 1, request_date=jan(5))])
    assert ingest_day(responses, store, jan(15)).first()[2:] == ("Success", 0, 1)
    assert store.read_by_name().count() == 0


def test_refreshes_catalog_even_without_data(spark, store):
    assert collect_outcomes(ingest_day(make_responses(spark, []), store, jan(15))) == {
        jan(5): ("No data", 0)
    }
    assert store.read_by_name().count() == 0 and not list_data_files(store.events)


def test_retry_after_partial_write_creates_no_duplicates(spark, store, monkeypatch):
    responses = make_responses(spark, [page(jan(5), 3), page(jan(6), 4)])
    original_replace = DayTable.replace

    def fail_after_first_partition(self, rows, also_empty=()):
        if self is store.events:
            original_replace(self, rows.filter("event_date = '2023-01-05'"))
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DayTable, "replace", fail_after_first_partition)
        catch_up(responses, store, jan(15), jan(16))
    catch_up(responses, store, jan(15), jan(16))
    assert store.events.row_counts() == {jan(5): 3, jan(6): 4}


@pytest.mark.parametrize("limit", [None, 10])
def test_page_with_many_unknown_fields_does_not_block_other_days(spark, store, limit):
    wide_record = {"event_date": str(jan(6))} | {
        f"field {i}": "x" for i in range(1_001)
    }
    responses = make_responses(
        spark, [page(jan(5), 2), {"request_date": jan(6), "body": body(wide_record)}]
    )
    runs = catch_up(
        responses, store, jan(15), jan(16), LoadSettings(max_unknown_fields=limit)
    )
    assert collect_outcomes(runs) == {
        jan(5): ("Success", 2),
        jan(6): ("Failed", 0) if limit else ("Success", 1),
    }
    assert len(store.read_by_name().columns) == 31 + (0 if limit else 1_001)


def test_bodies_are_parsed_once_and_never_shuffled(
    spark, store, configure, monkeypatch, tmp_path, written_plans
):
    response_rows = [page(jan(5), 3, feed_id=i % 40) for i in range(60)]
    make_responses(spark, response_rows).repartition(60).write.parquet(
        str(tmp_path / "responses")
    )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxToStringFields": 1_000,
        }
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    responses = spark.read.parquet(str(tmp_path / "responses"))
    stream = IncrementalIngest(spark, str(tmp_path / "stream"))
    for load in (
        lambda: ingest_day(responses, store, jan(15)),
        lambda: stream.handle(responses, 0),
    ):
        written_plans.clear()
        load()
        assert sum(plan.count("from_json") for plan in written_plans) == 1
        assert not any("body" in plan and "Exchange" in plan for plan in written_plans)
    assert store.events.row_counts() == {
        jan(5): 120
    } and stream.events.row_counts() == {jan(5): 180}


def test_ingest_day_stays_within_spark_job_limit(spark, store):
    responses = make_responses(spark, [page(jan(5), 1), page(jan(5), 3)])
    spark.sparkContext.setJobGroup(store.name, "one day")
    ingest_day(responses, store, jan(15))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup(store.name)) <= 14
    )


def test_backfill_writes_only_missing_partitions(spark, store):
    store.events.append(make_events(spark, [{"event_date": jan(5)}]))
    files_before = list_data_files(store.events)
    responses = make_responses(
        spark, [page(jan(5), 3), page(jan(6), 2), {"request_date": jan(7)}]
    )
    assert collect_outcomes(backfill(responses, store, jan(15), jan(17))) == {
        jan(5): ("Present", 1),
        jan(6): ("Success", 2),
        jan(7): ("Failed", 0),
    }
    files_after = list_data_files(store.events)
    assert files_before < files_after and store.read_by_name().count() == 3
    assert collect_outcomes(backfill(responses, store, jan(15), jan(17)))[jan(6)] == (
        "Present",
        2,
    )
    assert list_data_files(store.events) == files_after


def test_rejects_reversed_run_dates(spark, store):
    with pytest.raises(ValueError, match="before the first"):
        backfill(make_responses(spark, []), store, jan(16), jan(15))


def make_attempts(spark, attempts_by_date):
    attempts = [
        (run_date, *entry.split())
        for run_date, entries in attempts_by_date.items()
        for entry in entries
    ]
    rows = [
        {
            "attempt_id": i,
            "run_date": run_date,
            "task": task,
            "state": state,
            "started_at": at(0),
        }
        for i, (run_date, task, state) in enumerate(attempts, start=1)
    ]
    return frame(spark, ATTEMPT_SCHEMA, rows)


def test_resume_retries_only_unfinished_runs_and_persists_progress(spark, store):
    attempts = make_attempts(
        spark,
        {
            jan(11): [
                "ingest failed",
                "ingest success",
                "catalog success",
                "catalog failed",
            ],
            jan(12): ["ingest success", "catalog success", "ingest running"],
            jan(13): ["catalog success", "ingest success", "catalog running"],
            jan(15): ["ingest failed"],
        },
    )
    expected_actions = {
        jan(12): "reload",
        jan(13): "catalog",
        jan(14): "reload",
        jan(15): "reload",
    }
    assert find_unfinished_runs(attempts, jan(11), jan(15)) == expected_actions

    store.events.append(
        make_events(spark, [{"event_date": jan(day)} for day in range(1, 6)])
    )
    response_rows = [page(jan(day), 3) for day in (1, 2, 3)] + [
        {"request_date": jan(5)}
    ]
    assert set(
        bag(
            resume(
                attempts, make_responses(spark, response_rows), store, jan(11), jan(15)
            )
        )
    ) == {
        (jan(12), "reload", "Success", 3),
        (jan(13), "catalog", None, 1),
        (jan(14), "reload", "No data", 1),
        (jan(15), "reload", "Failed", 1),
    }
    assert store.read_by_name().count() == 7

    repaired_responses = make_responses(
        spark, [*response_rows, page(jan(15) - timedelta(days=10), 2)]
    )
    assert list(bag(resume(attempts, repaired_responses, store, jan(11), jan(15)))) == [
        (jan(15), "reload", "Success", 2)
    ]
    assert resume(attempts, repaired_responses, store, jan(11), jan(15)).count() == 0


def test_new_scheduler_attempt_after_resume_marks_run_unfinished(spark, store):
    responses = make_responses(spark, [page(jan(1), 3)])
    for entries in (["ingest failed"], ["ingest failed", "ingest running"]):
        attempts = make_attempts(spark, {jan(11): entries})
        resumed_runs = resume(attempts, responses, store, jan(11), jan(11))
        assert list(bag(resumed_runs)) == [(jan(11), "reload", "Success", 3)]
        assert resume(attempts, responses, store, jan(11), jan(11)).count() == 0
