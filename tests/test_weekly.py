"""Tests for the weekly job: bulk updates, incremental updates and crash recovery."""

from datetime import date

import pytest

from daybook.cli import main
from daybook.plans import weekly
from daybook.plans.report import latest_report
from daybook.queries import revisions
from tests.builders import (
    at,
    bag,
    list_data_files,
    make_events,
    jan,
    make_raw_record,
    make_records,
)

EXPECTED_UPDATE_STATS = {
    (jan(17), 1, 1, 1, 1, 4, 3, 3, 8): 1,
    (jan(24), 0, 0, 1, 1, 2, 3, 2, 6): 1,
    (jan(31), 1, 0, 0, 0, 0, 3, 3, 13): 1,
}
EXPECTED_EVENT_ROWS = {
    ("old", jan(6), 5): 1,
    ("new", jan(20), 7): 1,
    ("other", jan(1), 1): 1,
}


@pytest.fixture
def records(spark, store):
    def make_existing_row(event_id, day):
        row = {"event_id_cnty": event_id, "data_id": event_id, "event_date": day}
        return row | {"upload_date": at(100), "fatalities": 1}

    rows = [
        make_existing_row("old", jan(2)),
        make_existing_row("old", None),
        make_existing_row("other", jan(1)),
    ]
    store.events.append(make_events(spark, rows))
    updates = {
        jan(17): [
            make_raw_record("old", jan(5), "200", fatalities="4"),
            make_raw_record("old", jan(6), "200", fatalities="5", data_id="corrected"),
            make_raw_record("new", jan(3), "200", fatalities="2"),
            make_raw_record("other", jan(3), "900", fatalities="-1"),
        ],
        jan(24): [
            make_raw_record("old", jan(7), "200"),
            make_raw_record("new", jan(20), "201", fatalities="7"),
        ],
        jan(31): [make_raw_record("", jan(7))],
    }
    return make_records(
        spark, [row | {"batch_date": day} for day in updates for row in updates[day]]
    )


def assert_complete(store, reports_path):
    assert bag(store.updates.read()) == EXPECTED_UPDATE_STATS
    assert (
        bag(store.read_by_name(), "event_id_cnty", "event_date", "fatalities")
        == EXPECTED_EVENT_ROWS
    )
    assert bag(store.quarantine.read(), "reasons") == {
        ("bad_fatalities",): 1,
        ("no_id",): 1,
    }
    headline_df = store.spark.read.parquet(
        f"{latest_report(store.spark, reports_path)}/headline"
    )
    assert bag(headline_df, "total_events", "total_fatalities") == {(3, 13): 1}


def test_updates_apply_incrementally_and_rerun_is_idempotent(
    spark, store, records, tmp_path
):
    records.write.parquet(f"{tmp_path}/records")
    unaffected_files = {
        name for name in list_data_files(store.events) if "2023-01-01" in name
    }
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("store", "records", "output")
    ]
    for cutoff_date in ("2023-01-16", "2023-01-20", "2023-02-01"):
        assert (
            main(["weekly", cutoff_date, "--name", store.name, *path_args], spark) == 0
        )
    assert_complete(store, f"{tmp_path}/output")

    files_before_rerun = list_data_files(store.events)
    assert (
        bag(weekly.apply_updates(store, records, date.max, f"{tmp_path}/output"))
        == EXPECTED_UPDATE_STATS
    )
    assert unaffected_files < files_before_rerun == list_data_files(store.events)


@pytest.mark.parametrize("step", ["apply_upsert", "small_frame", "publish"])
def test_recovers_from_crash_without_loss_or_duplicates(
    store, records, tmp_path, monkeypatch, step
):
    def simulate_crash(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(weekly, step, simulate_crash)
        weekly.apply_updates(store, records, date.max, f"{tmp_path}/reports")
    weekly.apply_updates(store, records, date.max, f"{tmp_path}/reports")
    assert_complete(store, f"{tmp_path}/reports")


def test_stored_events_are_shuffled_only_for_sorted_report(
    spark, corrected_folder, written_shuffles
):
    update_stats_df = revisions.weekly_update_publish(spark, corrected_folder)
    assert [row[:7] for row in update_stats_df.collect()] == [
        (jan(31), 0, 10, 15, 15, 4, 2_010)
    ]
    assert 2_010 <= sum(written_shuffles) < 2_010 + 600
