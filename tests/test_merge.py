"""Tests for upserting corrections into the event table and updating its summary."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from daybook.operators import joins
from daybook.operators.normalize import typed_updates
from daybook.operators.versions import revision_history
from daybook.plans import merge
from daybook.queries import revisions
from daybook.sources import id_index
from daybook.sources.day_table import DayTable
from daybook.sources.files import FileSystem, JsonSidecar
from tests.builders import (
    at,
    bag,
    list_data_files,
    make_events,
    jan,
    make_raw_record,
    make_records,
    count_shuffled_events,
)

FEBRUARY = date(2023, 2, 1)

EXPECTED_MERGED_ROWS = {
    ("moved", jan(9), 8): 1,
    ("stale", jan(6), 1): 2,
    ("undated", jan(9), 2): 1,
    ("untouched", jan(7), 1): 1,
    (None, jan(5), 1): 1,
    ("new", jan(6), 5): 1,
}


@pytest.fixture
def corrections(spark, store):
    def make_stored_event(event_id, event_date, upload_epoch=100):
        uploaded_at = None if upload_epoch is None else at(upload_epoch)
        return {
            "event_id_cnty": event_id,
            "event_date": event_date,
            "upload_date": uploaded_at,
            "fatalities": 1,
        }

    rows = [
        *[
            make_stored_event("moved", jan(5)),
            make_stored_event("moved", FEBRUARY, 150),
        ],
        *[make_stored_event("stale", jan(6)), make_stored_event("stale", jan(6), 200)],
        *[
            make_stored_event("undated", None, None),
            make_stored_event("untouched", jan(7)),
            make_stored_event(None, jan(5)),
        ],
    ]
    store.events.append(make_events(spark, rows).withColumn("tags", F.lit("kept")))
    merge.build_summary(store)
    return make_records(
        spark,
        [
            make_raw_record("moved", jan(8), "300", fatalities="7"),
            make_raw_record("moved", jan(9), "300", fatalities="8"),
            make_raw_record("moved", jan(10), "", fatalities="9"),
            make_raw_record("stale", jan(9), "200"),
            make_raw_record("undated", jan(9), "0", fatalities="2"),
            make_raw_record("new", jan(6), "", fatalities="5"),
            make_raw_record("", jan(6)),
            make_raw_record("untouched", "soon", "999"),
        ],
    )


def assert_merged(store):
    events_df = store.events.read()
    assert (
        bag(events_df, "event_id_cnty", "event_date", "fatalities")
        == EXPECTED_MERGED_ROWS
    )
    assert bag(store.summary.read()) == bag(merge.daily_summary(events_df))
    assert bag(store.quarantine.read(), "record_id", "reasons") == {
        (7, "no_id"): 1,
        (8, "bad_date"): 1,
    }


def test_merge_moves_events_and_rewrites_only_affected_partitions(store, corrections):
    files_before = list_data_files(store.events)
    changes_df = merge.merge_revisions(store, corrections)
    assert set(bag(changes_df)) == {
        ("moved", "updated"),
        ("undated", "updated"),
        ("new", "inserted"),
    }
    assert_merged(store)
    assert {
        path.split("/")[0] for path in files_before & list_data_files(store.events)
    } == {"event_date=2023-01-07"}
    assert bag(store.events.read_every_column(), "tags") == {("kept",): 4, (None,): 3}


def test_merge_gives_same_result_above_broadcast_threshold(
    store, corrections, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    merge.merge_revisions(store, corrections)
    assert_merged(store)


def test_merge_and_origin_tagging_do_not_shuffle_unchanged_events(
    spark, corrected_folder, written_shuffles
):
    merged_df = revisions.merge_revisions(spark, corrected_folder)
    assert 0 < sum(written_shuffles) + count_shuffled_events(merged_df) < 800
    change_counts = bag(merged_df.filter("origin != 'kept'"), "origin", "event_date")
    assert change_counts == {("updated", jan(2)): 15, ("inserted", jan(4)): 10}
    assert merged_df.count() == 2_010


def test_small_batch_scans_only_affected_partitions_and_computes_them_once(
    spark, store, corrections, monkeypatch, written_plans
):
    merge.merge_revisions(store, corrections)
    scanned_partitions = set()
    original_scan = store.events._scan

    def spy_scan(folders, schema):
        scanned_partitions.update(folder.rpartition("=")[2] for folder in folders)
        return original_scan(folders, schema)

    monkeypatch.setattr(store.events, "_scan", spy_scan)
    written_plans.clear()
    merge.merge_revisions(
        store, make_records(spark, [make_raw_record("untouched", jan(7), "500")])
    )
    assert scanned_partitions == {"2023-01-07"}
    assert sum("LeftAnti" in plan for plan in written_plans) == 1


def test_index_picks_up_partitions_written_by_another_job(spark, store, corrections):
    merge.merge_revisions(store, corrections)
    store.events.append(
        make_events(spark, [{"event_id_cnty": "late", "event_date": jan(7)}])
    )
    changes_df = merge.merge_revisions(
        store, make_records(spark, [make_raw_record("late", jan(8))])
    )
    assert list(bag(changes_df)) == [("late", "updated")]
    assert list(
        bag(store.events.read().filter("event_id_cnty = 'late'"), "event_date")
    ) == [(jan(8),)]


def test_merge_does_not_list_files_in_unaffected_partitions(
    spark, store, corrections, monkeypatch
):
    merge.merge_revisions(store, corrections)
    store.events.append(
        make_events(spark, [{"event_id_cnty": "late", "event_date": jan(7)}])
    )
    # Add dummy files that are not valid Parquet, enough to make any file listing detectable.
    unaffected_partition = Path(
        store.events.path.removeprefix("file:"), "event_date=2023-01-06"
    )
    for i in range(500):
        (unaffected_partition / f"part-{i}.parquet").write_text("unreadable")

    listed_dirs, original_glob = [], FileSystem._glob

    def spy_glob(fs, folder, pattern):
        statuses = original_glob(fs, folder, pattern)
        listed_dirs.extend(
            status.getPath().getParent().getName() for status in statuses
        )
        return statuses

    monkeypatch.setattr(FileSystem, "_glob", spy_glob)
    metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    discovered_before = metrics.METRIC_FILES_DISCOVERED().getCount()
    changes_df = merge.merge_revisions(
        store, make_records(spark, [make_raw_record("late", jan(8))])
    )
    assert list(bag(changes_df)) == [("late", "updated")]
    assert unaffected_partition.name not in listed_dirs
    assert 0 < metrics.METRIC_FILES_DISCOVERED().getCount() - discovered_before < 500


def test_write_log_records_partitions_for_each_write_mode(spark, store):
    def make_events_on(*days):
        return make_events(spark, [{"event_date": day} for day in days])

    table = store.events
    table.append(make_events_on(jan(1), jan(2), jan(3)))
    failing_df = make_events_on(jan(9)).withColumn(
        "notes", F.raise_error(F.lit("stop")).cast("string")
    )
    for write, expected_partitions in [
        (lambda: table.append(make_events_on(jan(4), None)), {jan(4), None}),
        (lambda: table.append(make_events_on()), set()),
        (lambda: table.replace(table.read().filter("notes = 'x'")), set()),
        (
            lambda: table.replace(make_events_on(jan(1)), also_empty=[jan(2)]),
            {jan(1), jan(2)},
        ),
        (lambda: table.rewrite(make_events_on(jan(3)), {jan(3)}), {jan(3)}),
        (lambda: pytest.raises(Exception, table.append, failing_df), None),
    ]:
        version = table.writes.version()
        write()
        assert (
            DayTable(spark, table.path).writes.written_since(version)
            == expected_partitions
        )


def test_index_lookup_skips_most_row_groups(spark, store, tmp_path):
    events_df = spark.range(300_000).selectExpr(
        "'UKR' || id AS event_id_cnty",
        "DATE '2023-01-01' + int(id / 30000) AS event_date",
    )
    store.events.append(events_df)
    index = id_index.IdIndex(
        store.events, str(tmp_path / "ids"), row_group_bytes=16 << 10
    )
    lookup_ids = [17, 150_000, *range(290_000, 292_000)]
    lookup_df = make_events(spark, [{"event_id_cnty": f"UKR{i}"} for i in lookup_ids])
    assert index.days_holding(lookup_df) == {jan(1), jan(6), jan(10)}

    entries_df = index.entries_near(lookup_df.select("event_id_cnty"))
    entries_df.collect()
    scan = entries_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        len(lookup_ids) <= scan.metrics().apply("numOutputRows").value() < 300_000 / 20
    )


def test_index_compacts_small_runs_without_losing_entries(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(id_index, "MAX_RUNS", 2)
    events = [
        {"event_id_cnty": f"E{n}", "event_date": jan(1) + timedelta(n)}
        for n in range(5)
    ]
    for event in events:
        store.events.append(make_events(spark, [event]))
        index = id_index.IdIndex(store.events, str(tmp_path / "ids"))
        assert index.days_holding(make_events(spark, events)) == store.events.days()
    assert len(list(tmp_path.glob("ids/runs/*"))) - len(index.superseded()) <= 2


def test_sidecar_reads_latest_version_without_listing_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(FileSystem, "_glob")
    reader = JsonSidecar(spark, str(tmp_path))
    for version in range(1, 20):
        JsonSidecar(spark, str(tmp_path)).write(version)
        assert JsonSidecar(spark, str(tmp_path)).read() == version
        assert version % 6 or reader.read() == version


def test_merge_is_idempotent(store, corrections):
    merge.merge_revisions(store, corrections)
    files_before = (
        list_data_files(store.events)
        | list_data_files(store.summary)
        | list_data_files(store.quarantine)
    )
    assert merge.merge_revisions(store, corrections).count() == 0
    files_after = (
        list_data_files(store.events)
        | list_data_files(store.summary)
        | list_data_files(store.quarantine)
    )
    assert files_after == files_before


@pytest.mark.parametrize("table", ["summary", "events"])
@pytest.mark.parametrize("step", ["rewrite", "_overwrite"])
def test_rerun_recovers_from_interrupted_write(
    store, corrections, monkeypatch, table, step
):
    target_table = getattr(store, table)

    def interrupt_write(*args, **kwargs):
        if step == "_overwrite":
            # Simulate a crash after deleting the old files but before moving the new ones in.
            DayTable._overwrite(
                target_table, args[0].limit(0), target_table.days_of(args[0])
            )
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(target_table, step, interrupt_write)
        merge.merge_revisions(store, corrections)
    merge.merge_revisions(store, corrections)
    assert_merged(store)


def test_revision_history_links_versions_across_periods(spark):
    epochs = [i * 400_000 for i in range(40)]
    fatality_counts = [None if i % 7 == 3 else i * i for i in range(40)]
    rows = [
        make_raw_record("E", jan(5), str(epoch), fatalities=str(count))
        for epoch, count in zip(epochs, fatality_counts)
    ]
    history_df = revision_history(typed_updates(make_records(spark, rows[::-1])))
    deltas = [
        None if None in pair else pair[1] - pair[0]
        for pair in zip([None, *fatality_counts], fatality_counts)
    ]
    assert set(
        bag(history_df, "version", "valid_from", "valid_to", "fatalities_change")
    ) == set(
        zip(
            range(1, 41),
            map(at, epochs),
            [*map(at, epochs[1:]), None],
            deltas,
            strict=True,
        )
    )
