"""Tests for versioned tables: time travel, restore and atomic commits."""

import pytest

from daybook.cli import main
from daybook.sources.files import JsonSidecar
from daybook.sources.versioned_table import VersionedTable
from tests.builders import (
    bag,
    make_events,
    jan,
    get_physical_plan,
    make_raw_record,
    make_records,
)


def make_events_with_notes(spark, notes, *days):
    return make_events(spark, [{"event_date": day, "notes": notes} for day in days])


def test_all_versions_stay_readable_and_restore_copies_no_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert (
        table.append(make_events_with_notes(spark, "good", jan(1), jan(2), None)) == 1
    )
    assert table.replace(make_events_with_notes(spark, "bad", jan(2), None)) == 2
    files_before_restore = set(tmp_path.rglob("*.parquet"))
    assert main(["restore", "--table", str(tmp_path), "--version", "1"], spark) == 0

    assert (
        len(files_before_restore) == 4
        and set(tmp_path.rglob("*.parquet")) == files_before_restore
    )
    assert bag(table.read()) == bag(table.read(1)) and table.read(0).collect() == []
    expected_v2_rows = [(jan(1), "good"), (jan(2), "bad"), (None, "good")]
    assert bag(table.read(2), "event_date", "notes") == dict.fromkeys(
        expected_v2_rows, 1
    )
    assert table.history().collect() == [
        (1, "append", 3),
        (2, "replace", 3),
        (3, "restore 1", 3),
    ]
    assert "PartitionFilters: []" not in get_physical_plan(
        table.read().filter("event_date = '2023-01-01'")
    )
    with pytest.raises(ValueError, match="no version 4"):
        table.restore(4)


def test_interrupted_load_is_not_visible_to_readers(spark, tmp_path, monkeypatch):
    def simulate_crash(*args):
        raise InterruptedError

    make_records(spark, [make_raw_record("A", jan(1))]).write.parquet(
        f"{tmp_path}/records"
    )
    load_args = ["load", f"--table={tmp_path}/table", f"--records={tmp_path}/records"]
    table = VersionedTable(spark, f"{tmp_path}/table")
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(JsonSidecar, "rename", simulate_crash)
        main(load_args, spark)
    assert table.latest() == table.read().count() == 0
    for options, expected_count in (([], 1), ([], 2), (["--replace"], 1)):
        assert (
            main(load_args + options, spark) == 0
            and table.read().count() == expected_count
        )
