"""Tests for date-partitioned tables, catalog registration and table maintenance."""

import math
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from daybook.plans import maintenance
from daybook.plans.batches import (
    append_responses,
    append_new_rows,
    overwrite_date_range,
)
from daybook.schema import EVENT_COLUMNS
from daybook.sources.catalog import refresh_catalog
from daybook.sources.day_table import DayTable, table_scan
from tests.builders import (
    at,
    bag,
    body,
    list_data_files,
    make_events,
    jan,
    get_physical_plan,
    make_responses,
    count_shuffled_events,
)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def make_events_on_days(spark, *days, **columns):
    return make_events(spark, [{"event_date": day} | columns for day in days])


@pytest.fixture
def table(spark, tmp_path):
    return DayTable(spark, str(tmp_path / "events"))


def test_append_preserves_all_rows_and_existing_files(spark, table, tmp_path):
    events_df = make_events_on_days(
        spark,
        jan(5),
        jan(5),
        date(1, 1, 1),
        None,
        notes="é\n",
        upload_date=at(253402300799),
    )
    table.append(events_df)
    original_files = list_data_files(table)
    table.append(events_df)
    assert bag(table.read()) == bag(events_df.union(events_df))
    assert table.days() == {jan(5), date(1, 1, 1), None}
    assert len(original_files) == 3 and original_files < list_data_files(table)
    assert not list(tmp_path.rglob("_SUCCESS"))


def test_unwritten_table_reads_as_empty(table):
    assert (
        table.read().columns
        == table.read_every_column([jan(5)]).columns
        == list(EVENT_COLUMNS)
    )
    assert table.row_counts() == {}


def test_overwrite_date_range_ignores_rows_outside_range(spark, table):
    table.append(
        make_events_on_days(spark, jan(4), jan(5), jan(5), jan(6), None, notes="old")
    )
    incoming_df = make_events_on_days(spark, jan(4), jan(5), jan(7), None, notes="new")
    for _ in range(2):
        assert overwrite_date_range(table, incoming_df, jan(5), jan(7)) == {
            jan(5),
            jan(7),
        }
        assert bag(table.read(), "event_date", "notes") == dict.fromkeys(
            [
                (jan(4), "old"),
                (jan(5), "new"),
                (jan(6), "old"),
                (jan(7), "new"),
                (None, "old"),
            ],
            1,
        )


def test_rewrite_can_read_target_table_and_clear_partitions(spark, table):
    table.append(make_events_on_days(spark, jan(5), jan(6), jan(7), None))
    days = {jan(5), jan(6), None}
    table.rewrite(table.read(days).withColumn("event_date", F.lit(jan(6))), days)
    assert table.row_counts() == {jan(6): 3, jan(7): 1}
    assert not list(Path(table.path.removeprefix("file:")).glob("_rewrite-*"))


def test_next_write_completes_rewrite_interrupted_after_dropping_partition(
    spark, table, monkeypatch
):
    table.append(make_events_on_days(spark, jan(5), jan(6), notes="old"))
    original_overwrite = DayTable._overwrite

    def drop_partition_then_crash(self, df, also_empty):
        original_overwrite(self, df.limit(0), [jan(5)])
        raise SimulatedCrash

    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(DayTable, "_overwrite", drop_partition_then_crash)
        table.rewrite(table.read().withColumn("notes", F.lit("new")), table.days())
    assert table.row_counts() == {jan(6): 1}

    for _ in range(2):
        table.append(make_events_on_days(spark, jan(5), notes="later"))
    expected = {(jan(5), "new"): 1, (jan(6), "new"): 1, (jan(5), "later"): 2}
    assert bag(table.read(), "event_date", "notes") == expected


def test_failed_validation_leaves_table_unchanged(spark, table):
    def failing_check(df):
        raise SimulatedCrash

    table.append(make_events_on_days(spark, jan(5)))
    original_files = list_data_files(table)
    with pytest.raises(SimulatedCrash):
        table.rewrite(table.read().limit(0), {jan(5)}, check=failing_check)
    table.recover()
    assert list_data_files(table) == original_files


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, configure, table):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    event_date = (
        F.when(F.col("id") % 100 == 0, jan(6)).otherwise(jan(5)).alias("event_date")
    )
    table.append(
        spark.range(0, 40_000, 1, 8).select(
            event_date, F.md5(F.col("id").cast("string")).alias("notes")
        )
    )
    file_counts = dict(
        bag(maintenance.file_counts(table), "event_date", "n_files").keys()
    )
    assert file_counts[jan(5)] >= 4 and file_counts[jan(6)] == 1


def test_only_small_partition_fragments_are_shuffled(spark, table, tmp_path):
    row_offset = F.col("id") % 100
    event_date = F.when(row_offset == 98, None).when(
        (row_offset == 99) | (F.col("id") < 100), jan(5)
    )
    events_df = spark.range(0, 800, 1, 8).select(
        event_date.otherwise(jan(6)).alias("event_date"),
        F.col("id").cast("string").alias("notes"),
    )
    events_df.write.parquet(f"{tmp_path}/scan")
    scan_df = spark.read.parquet(f"{tmp_path}/scan")
    assert count_shuffled_events(table.by_day_if_scattered(scan_df)) == 800 - 99
    table.append(scan_df, table.by_day_if_scattered)
    assert bag(table.read(), "event_date", "notes") == bag(events_df)
    file_counts = dict(
        bag(maintenance.file_counts(table), "event_date", "n_files").keys()
    )
    assert file_counts == {jan(5): 2, jan(6): 1, None: 1}


def test_append_new_rows_distinguishes_nulls_and_column_positions(spark, table):
    first_df = make_events(
        spark, [{"actor1": "A"}, {"event_date": jan(5), "latitude": math.nan}]
    )
    second_df = make_events(spark, [{"actor2": "A"}, {"event_date": jan(5)}])
    for batch_df in (first_df, first_df.union(second_df), second_df):
        append_new_rows(table, batch_df, EVENT_COLUMNS)
    assert table.row_counts() == {None: 2, jan(5): 2}


def test_catalog_shows_new_partitions_only_after_refresh(spark, store):
    assert store.refresh_catalog() == set()
    store.events.append(make_events_on_days(spark, jan(5), None))
    assert store.refresh_catalog() == {jan(5), None}
    store.events.append(make_events_on_days(spark, jan(6)))
    assert store.read_by_name().count() == 2
    assert store.refresh_catalog() == {jan(6)}
    assert store.refresh_catalog() == set()
    assert bag(store.read_by_name(), *EVENT_COLUMNS) == bag(store.events.read())
    assert store.read_by_name().filter(F.col("event_date") > jan(5)).count() == 1


def test_refresh_catalog_rejects_name_registered_at_another_location(store, table):
    store.refresh_catalog()
    with pytest.raises(ValueError, match="is not the one at"):
        refresh_catalog(table, store.name)


def test_schema_evolution_updates_catalog_without_rewriting_files(spark, store):
    def load_record(**fields):
        record = {"event_date": "2023-01-05"} | fields
        return append_responses(store, make_responses(spark, [{"body": body(record)}]))

    assert load_record(data_id="1") == []
    original_files = list_data_files(store.events)
    assert load_record(data_id="2", tags="night", **{"review state": ""}) == [
        "review state",
        "tags",
    ]
    assert original_files < list_data_files(store.events)
    rows = bag(store.read_by_name(), "data_id", "tags", "`review state`")
    assert set(rows) == {("1", None, None), ("2", "night", None)}


def test_table_scan_by_name_or_path_supports_string_partition_key(spark, store):
    store.events.append(make_events_on_days(spark, jan(5), jan(6), notes="x"))
    spark.sql(
        f"CREATE TABLE {store.name} (notes STRING, event_date STRING) USING parquet "
        f"PARTITIONED BY (event_date) LOCATION '{store.events.path}'"
    )
    spark.catalog.recoverPartitions(store.name)
    for name_or_path in (store.name, store.events.path):
        partition_df = table_scan(spark, name_or_path).filter(
            F.col("event_date") == jan(5)
        )
        assert bag(partition_df, "event_date", "notes") == {(jan(5), "x"): 1}
        assert "PartitionFilters: []" not in get_physical_plan(partition_df)


def test_compaction_minimizes_file_count_and_preserves_rows(spark, tmp_path):
    table = DayTable(spark, str(tmp_path / "events"), max_rows_per_file=10)
    table.append(make_events_on_days(spark, jan(1), jan(1)))
    already_compact_files = list_data_files(table)
    # Duplicate rows can't be distinguished by content, and 30 of them fill exactly three files.
    for i in range(3):
        days = [jan(2)] * 10 + [jan(3)] * 7 + [jan(4), None]
        events_df = make_events_on_days(spark, *days).withColumn("tags", F.lit("t"))
        table.append(events_df, layout=lambda df: df.repartition(4))
    original_rows = bag(table.read_every_column())

    assert maintenance.compact(table) == {jan(2), jan(3), jan(4), None}
    assert bag(table.read_every_column()) == original_rows
    assert set(bag(maintenance.file_counts(table))) == {
        (jan(1), 2, 1, 2),
        (jan(2), 30, 3, 10),
        (jan(3), 21, 3, 10),
        (jan(4), 3, 1, 3),
        (None, 3, 1, 3),
    }
    assert len(list_data_files(table)) == 9 and already_compact_files < list_data_files(
        table
    )
    assert maintenance.compact(table) == set()


def test_compaction_is_noop_on_empty_table(table):
    assert maintenance.compact(table) == set()


def test_compaction_detects_and_recovers_from_row_loss(spark, table, monkeypatch):
    for notes in "ab":
        table.append(make_events_on_days(spark, jan(5), notes=notes))
    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="lost"):
        patched.setattr(
            maintenance,
            "_into_full_files",
            lambda staged_df, *_: staged_df.filter("notes = 'a'"),
        )
        maintenance.compact(table)
    maintenance.compact(table)
    assert bag(table.read(), "notes") == {("a",): 1, ("b",): 1}


def test_repair_rejects_existing_target_table(spark, table):
    table.append(make_events_on_days(spark, jan(5)))
    with pytest.raises(ValueError, match="already holds"):
        maintenance.repair(table.read(), table)
