"""Tests for the dashboard datasets, using seven events so results can be verified by hand."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from daybook.operators import dashboard, filters
from daybook.plans.report import latest_report, write_report
from daybook.sources.tables import read_table
from tests.builders import at, bag, make_events, jan, get_physical_plan

EXPLOSIONS = "Explosions/Remote violence"
CIVILIANS = "Violence against civilians"


@pytest.fixture
def events(spark):
    columns = ("data_id", "event_date", "event_type", "actor1", "fatalities")
    rows = [
        ("5", jan(4), "Other", "unit of russia", 2),
        ("1", jan(1), "Battles", "Unit of Russia", 3),
        ("3", jan(2), CIVILIANS, None, None),
        ("1", jan(1), "Battles", "Unit of Russia", 3),
        ("4", jan(2), "Battles", "Unit of Ukraine", 5),
        ("2", jan(1), EXPLOSIONS, "Russia-Ukraine Group", 0),
        (None, jan(2), "Battles", "Unit of Ukraine", 1),
    ]
    return make_events(
        spark, [dict(zip(columns, row)) | {"upload_date": at(86_399)} for row in rows]
    )


def test_kpi_summary(events):
    assert dashboard.kpi_summary(events).first() == (3, 6, 14, 1, 4, 1)
    reversed_range_df = filters.date_range_filter(events, jan(2), jan(1))
    assert dashboard.kpi_summary(reversed_range_df).first() == (0,) * 6


def test_fatalities_by_type(events):
    assert set(bag(dashboard.daily_fatalities_by_type(events))) == {
        (jan(1), "Battles", 6),
        (jan(1), EXPLOSIONS, 0),
        (jan(2), "Battles", 6),
        (jan(2), CIVILIANS, 0),
        (jan(4), "Other", 2),
    }


def test_wide_and_long_actor_series_match(events):
    actor_patterns = {
        "either": "Russia|Ukraine",
        "Russia": "Russia",
        "Ukraine": "Ukraine",
    }
    expected = {(jan(1), 3, 3, 1), (jan(2), 1, 0, 1), (jan(4), 0, 0, 0)}
    series = {
        label: dashboard.daily_actor_counts(events, pattern)
        for label, pattern in actor_patterns.items()
    }
    assert (
        set(bag(dashboard.align_series(dashboard.distinct_dates(events), series)))
        == expected
    )
    assert set(bag(dashboard.actor_comparison(events, actor_patterns))) == {
        (day, label, count)
        for day, *counts in expected
        for label, count in zip(actor_patterns, counts)
    }


def test_timelapse_frames_skip_days_without_events(events):
    assert bag(dashboard.timelapse_frames(events), "frame", "marker_size") == {
        (1, 13): 2,
        (1, 10): 1,
        (2, 10): 1,
        (2, 15): 1,
        (2, 11): 1,
        (3, 12): 1,
    }


def test_label_keeps_captions_for_null_values(events):
    assert dashboard.with_labels(events.filter("data_id = '3'")).first().label == (
        "<b>3</b><br><br>Actor 1: <br>Actor 2: <br>Event Date: 2023-01-02<br>"
        "Event Type: Violence against civilians<br>Notes: <br>Source: <br>Fatalities: "
    )


def test_range_query_sorts_by_date_with_inclusive_bounds_and_utc_dates(
    events, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    rows = dashboard.range_query(events, jan(1), jan(2)).collect()
    assert [row.event_date for row in rows] == ["2023-01-01"] * 3 + ["2023-01-02"] * 3
    assert {row.upload_date for row in rows} == {"1970-01-01"}


def test_sort_avoids_partition_skew_on_duplicate_rows(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(0, 8_000, 1, 16).select(
        F.lit(jan(5)).alias("event_date"), F.lit(None).cast("string").alias("data_id")
    )
    skewed_df.write.parquet(str(tmp_path / "incidents.parquet"))
    sorted_df = dashboard.range_query(
        read_table(spark, str(tmp_path), "incidents"), jan(5), jan(5)
    )
    assert max(bag(sorted_df.select(F.spark_partition_id())).values()) <= 2_000


def test_slice_is_cached_only_inside_context_manager(events):
    with filters.cached_slice(events, jan(2), jan(4)) as events_in_range:
        assert "InMemoryTableScan" in get_physical_plan(
            dashboard.kpi_summary(events_in_range)
        )
        assert events_in_range.count() == 4
    assert not events_in_range.is_cached


def test_report_is_unaffected_by_later_table_changes(spark, store, events, tmp_path):
    store.events.append(events)
    report = write_report(store.events.read(), jan(1), jan(2), str(tmp_path / "report"))
    store.events.replace(events.limit(1).withColumn("event_date", F.lit(jan(1))))

    assert report.headline.first() == (2, 5, 12, 1, 4, 1)
    assert (
        report.points.count() == report.frames.count() == 6
        and "label" in report.points.columns
    )
    assert (
        report.panels().filter("panel = 'fatalities'").agg(F.sum("value")).first()[0]
        == 12
    )
    files = sorted(Path(report.path, "table").glob("*.parquet"))
    days = [
        row.event_date
        for file in files
        for row in spark.read.parquet(str(file)).collect()
    ]
    assert days == sorted(days)


def test_report_has_metadata_and_labels_and_is_published_only_when_complete(
    spark, events, tmp_path
):
    folder = str(tmp_path)
    assert latest_report(spark, folder) is None
    first_report = write_report(
        events, jan(1), jan(2), folder, as_of=jan(16), raw_table=False
    )
    assert first_report.about.first() == (jan(1), jan(2), "05 January, 2023")
    assert (
        bag(first_report.frames, "label") == bag(first_report.points, "label")
        and first_report.table is None
    )

    failing_df = events.withColumn(
        "notes", F.raise_error("stopped on purpose").cast("string")
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        write_report(failing_df, jan(1), jan(2), folder)
    assert latest_report(spark, folder).endswith(first_report.path)
    second_report = write_report(events, jan(1), jan(2), folder)
    assert latest_report(spark, folder).endswith(second_report.path)
    assert second_report.headline.first() == first_report.headline.first()


def test_report_without_raw_table_avoids_global_sort(events, tmp_path, written_plans):
    write_report(events, jan(1), jan(2), str(tmp_path), raw_table=False)
    assert written_plans and not any(
        "rangepartitioning" in plan for plan in written_plans
    )


def test_cached_slice_prunes_columns_and_range_query_allows_predicate_pushdown(
    spark, configure, sample_folder
):
    configure({"spark.sql.maxMetadataStringLength": 2_000})
    events = read_table(spark, sample_folder, "incidents")
    with filters.cached_slice(
        events, jan(1), jan(9), ["event_date", "fatalities"]
    ) as cached_df:
        assert "notes" not in get_physical_plan(cached_df)
    battles = dashboard.range_query(events, jan(1), jan(9)).filter(
        "event_type = 'Battles'"
    )
    assert "EqualTo(event_type,Battles)" in get_physical_plan(battles)


def test_file_scans_use_predicate_pushdown_and_column_pruning(
    spark, configure, sample_folder
):
    configure({"spark.sql.maxMetadataStringLength": 2_000})
    events = filters.date_range_filter(
        read_table(spark, sample_folder, "incidents"), jan(1), jan(9)
    )
    filtered_df = filters.actor_filter(
        filters.category_filter(events, "Battles"), "Russia"
    )
    for pushed_filter in (
        "GreaterThanOrEqual(event_date",
        "EqualTo(event_type",
        "StringContains(actor1",
    ):
        assert pushed_filter in get_physical_plan(filtered_df)
    for dataset in (dashboard.kpi_summary(events), dashboard.actor_comparison(events)):
        assert get_physical_plan(dataset).count(
            "FileScan"
        ) == 1 and "notes" not in get_physical_plan(dataset)
