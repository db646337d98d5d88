"""Tests for cluster safety: skew handling, task retries and shared intermediate storage."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from daybook import session
from daybook.operators import maps, ranges
from daybook.operators.joins import join_per_key, top_per_group
from daybook.operators.reporting import notes_search
from daybook.sources.http_feed import (
    FeedClient,
    build_feed_requests,
    land_responses,
    get_landing_table,
)
from daybook.sources.tables import repartition_if_needed
from tests.builders import bag, body, make_events, jan, get_physical_plan


@pytest.fixture
def rows_with_a_hot_key(spark):
    key = F.when(F.col("id") % 3 > 0, F.col("id") % 1_000)
    return spark.range(0, 60_000, 1, 8).select(
        key.alias("key"), F.md5(F.hex("id")).alias("text")
    )


def test_skewed_partition_is_split_when_lookup_is_too_large_to_broadcast(
    configure, rows_with_a_hot_key
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        }
    )
    joined_df = join_per_key(
        rows_with_a_hot_key, rows_with_a_hot_key.groupBy("key").count(), ["key"]
    )
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_top_per_group_applies_partial_limit_before_shuffle(rows_with_a_hot_key):
    assert "Partial" in get_physical_plan(
        top_per_group(rows_with_a_hot_key, ["key"], ["text"], 5)
    )


def test_no_window_partition_contains_all_ranges(spark):
    day = F.date_add(F.lit(jan(1)), F.col("id").cast("int"))
    ranges_df = spark.range(256).select(day.alias("start_date"), day.alias("end_date"))
    buckets_df = ranges_df.select(
        F.explode(ranges._prefix_buckets(F.col("start_date"), bit=1)).alias("bucket")
    )
    bucket_counts = bag(ranges._bucket_ranges(ranges_df, buckets_df), "bucket")
    assert max(bucket_counts.values()) < 256 and bucket_counts.total() < 8 * 256


def test_map_sample_aggregates_only_rows_in_sampled_cells(spark, written_plans):
    events_df = spark.range(50_000).select(
        F.lit(jan(5)).alias("event_date"),
        F.col("id").cast("string").alias("data_id"),
        *(F.col("id").alias(name) for name in ("latitude", "longitude", "fatalities")),
        (F.col("id") % 2).alias("event_type"),
    )
    sample_df = maps.map_sample(events_df)
    exchanges = [
        line
        for plan in written_plans
        for line in plan.splitlines()
        if "Exchange" in line
    ]
    assert exchanges and not any("data_id" in line for line in exchanges)
    plan = get_physical_plan(sample_df)
    assert (
        plan.rindex("partial_count") < plan.index("LeftSemi")
        and sample_df.count() == 40
    )


def test_repartitions_only_when_scan_has_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_physical_plan(
        repartition_if_needed(spark.range(0, 100, 1, cores), "id")
    )
    assert (
        repartition_if_needed(spark.range(0, 100, 1, 1), "id").rdd.getNumPartitions()
        == cores
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = session.materialize(spark.range(3))
    with session.scratch(spark):
        (scratch_df,) = session.run_concurrently(
            spark, lambda: session.materialize(spark.range(3))
        )
        files = [Path(file.removeprefix("file:")) for file in scratch_df.inputFiles()]
        assert files and all(checkpoint_dir in file.parents for file in files)
    assert not any(file.exists() for file in files) and outer_df.count() == 3


def test_retried_write_tasks_store_each_row_exactly_once(spark, store):
    def fail_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("The executor is gone.")

    def failing_layout(df):
        repartitioned_df = df.repartition(3, "data_id").sortWithinPartitions(
            "event_date"
        )
        return repartitioned_df.mapInArrow(fail_after_last_batch, df.schema)

    rows = [{"data_id": str(i), "event_date": jan(1 + i % 2)} for i in range(50)]
    events_df = make_events(spark, rows)
    store.events.append(events_df, layout=failing_layout)
    store.events.rewrite(store.events.read([jan(1)]), [jan(1)], layout=failing_layout)
    assert bag(store.events.read()) == bag(events_df)


def test_retried_fetch_tasks_land_each_page_exactly_once(spark, tmp_path):
    full_page, partial_page = body({}, {}), body({})

    def flaky_transport(url, timeout):
        if url.endswith("page=2") and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("The executor is gone.")
        return 200, full_page if url.endswith("page=1") else partial_page

    client = FeedClient(
        "https://feed.example.org", page_size=2, transport=flaky_transport
    )
    landing = get_landing_table(spark, str(tmp_path))
    land_responses(
        build_feed_requests(spark, jan(1), jan(3)), client, landing, connections=2
    )
    expected = {(jan(day), page): 1 for day in (1, 2, 3) for page in (1, 2)}
    assert bag(landing.read(), "request_date", "page") == expected
    assert len(bag(landing.read(), "response_id")) == len(expected)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_config_overrides_revert_and_respect_session_values_unless_forced(
    spark, configure
):
    preset_key = "spark.sql.files.minPartitionNum"
    unset_key = "spark.sql.files.maxPartitionNum"
    configure({preset_key: 3})
    with session.overridden(spark, {preset_key: 5, unset_key: 7}):
        assert (spark.conf.get(preset_key), spark.conf.get(unset_key)) == ("3", "7")
    with session.overridden(spark, {preset_key: 5}, force=True):
        assert spark.conf.get(preset_key) == "5"
    assert (spark.conf.get(preset_key), spark.conf.get(unset_key, None)) == ("3", None)


def test_notes_search_scans_full_text_and_counts_overlapping_matches(spark):
    notes = [
        "filler " * 50_000 + "Bridge",
        "no no, NO",
        "ÉCOLE école",
        json.dumps("a.*b"),
    ]
    events_df = make_events(
        spark, [{"data_id": str(i), "notes": text} for i, text in enumerate(notes)]
    )
    matches_df = notes_search(
        events_df, ["bridge", "no no", "école", "a.*b", "bridge"], ["data_id"]
    )
    assert bag(matches_df) == dict.fromkeys(
        [("0", "bridge", 1), ("1", "no no", 2), ("2", "école", 1), ("3", "a.*b", 1)], 1
    )
