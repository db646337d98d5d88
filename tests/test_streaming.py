"""The streaming jobs, fed in shuffled pieces over several runs, one of which is stopped midway."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from daybook.queries import streams_sql
from daybook.sources.tables import SCHEMAS, get_table_path
from daybook.streaming.records import DistinctRecords, NewestVersions
from daybook.streaming.responses import IncrementalIngest, RequestTracker
from daybook.streaming.runner import read_parquet_stream
from daybook.streaming.totals import ActorWeeks, DailyFatalities, HeadlineNumbers
from tests import odd_tables
from tests.builders import bag, body, jan, make_raw_record, make_records, make_responses
from tests.comparison import assert_matches_sql

# Each job with its input, the method that handles a batch, how to read its result, and the SQL.
JOBS = {
    RequestTracker: (
        "feed_pages",
        "handle",
        lambda job: job.status.read(),
        "STREAM_REQUEST_COMPLETION",
    ),
    DistinctRecords: (
        "feed_records",
        "handle",
        lambda job: job.events.read(),
        "STREAM_DISTINCT_RECORDS",
    ),
    NewestVersions: (
        "feed_records",
        "handle",
        lambda job: job.events.read(),
        "STREAM_UPSERT_EVENTS",
    ),
    HeadlineNumbers: (
        "feed_records",
        "publish",
        HeadlineNumbers.read,
        "STREAM_KPI_SUMMARY",
    ),
    DailyFatalities: (
        "incidents",
        "publish",
        DailyFatalities.read,
        "STREAM_DAILY_FATALITIES",
    ),
    ActorWeeks: ("incidents", "publish", ActorWeeks.read, "STREAM_ACTOR_WEEKS"),
}


class LandingSimulator:
    """Lands a table in three shuffled pieces, as a folder of tables that SQL can read too."""

    def __init__(self, spark, source_folder, name, folder):
        folder.mkdir()
        self.spark, self.name = spark, name
        self.folder = odd_tables.write(folder, {}, leave_out=name)
        self.path = folder / f"{name}.parquet"
        self.path.mkdir()
        table = pq.read_table(get_table_path(source_folder, name))
        order = random.Random(3).sample(range(table.num_rows), table.num_rows)
        self.pieces = [table.take(order[start::3]) for start in range(3)]

    def land(self, n_pieces):
        for _ in range(n_pieces):
            pq.write_table(
                self.pieces.pop(), self.path / f"piece-{len(self.pieces)}.parquet"
            )

    def stream(self):
        """One file per batch."""
        return read_parquet_stream(
            self.spark, str(self.path), SCHEMAS[self.name], max_bytes_per_batch=1
        )


@pytest.mark.parametrize("kind", JOBS, ids=lambda kind: kind.__name__)
def test_a_batch_that_is_written_but_not_committed_counts_once(
    spark, odd_folder, tmp_path, kind
):
    name, method, read, sql_name = JOBS[kind]
    sql = getattr(streams_sql, sql_name)
    root = str(tmp_path / "job")
    landing = LandingSimulator(spark, odd_folder, name, tmp_path / "tables")

    landing.land(1)
    kind(spark, root).run(landing.stream())
    assert_matches_sql(read(kind(spark, root)), sql, landing.folder)

    landing.land(2)
    stopping = kind(spark, root)
    handle = getattr(stopping, method)

    def handle_then_stop(batch, batch_id):
        handle(batch, batch_id)
        raise InterruptedError

    setattr(stopping, method, handle_then_stop)
    with pytest.raises(StreamingQueryException):
        stopping.run(landing.stream())

    for _ in range(2):
        kind(spark, root).run(landing.stream())
    assert_matches_sql(read(kind(spark, root)), sql, odd_folder)


def test_ingest_handles_each_response_once_even_if_a_commit_is_lost(
    spark, odd_folder, tmp_path
):
    landing = LandingSimulator(spark, odd_folder, "feed_pages", tmp_path / "tables")
    job = IncrementalIngest(spark, str(tmp_path / "job"))
    landing.land(1)
    job.run(landing.stream())
    assert_matches_sql(
        job.events.read(), streams_sql.INCREMENTAL_INGEST, landing.folder
    )

    # As if the job had stopped between writing its first batch and noting that it had.
    for commit in (tmp_path / "job" / "progress").glob("*/commits/*0*"):
        commit.unlink()
    landing.land(2)
    for _ in range(2):
        job.run(landing.stream())
    assert_matches_sql(job.events.read(), streams_sql.INCREMENTAL_INGEST, odd_folder)
    unusable = bag(job.unusable.read(), "response_id")
    assert set(unusable.values()) == {1} and len(unusable) >= len(odd_tables.BAD_BODIES)


def test_fields_that_the_feed_adds_reach_the_streams_table(spark, store, tmp_path):
    batches = [
        {"notes": "n"},
        {"Tags": "A", "position": "p"},
        {"tags": "b", "Tags": "B"},
    ]
    for number, record in enumerate(batches):
        job = IncrementalIngest(spark, str(tmp_path), store.name)
        responses = make_responses(spark, [{"body": body(record)}], first_id=number)
        for _ in range(2):
            job.handle(responses, number)
    columns = job.events.columns_for(["Tags", "position", "tags"]).values()
    assert bag(spark.table(store.name), "response_id", "position", *columns) == {
        (0, 1, None, None, None): 1,
        (1, 1, "A", "p", None): 1,
        (2, 1, "B", None, "b"): 1,
    }


def test_a_repeat_is_recognised_from_stored_digests_alone(
    spark, configure, tmp_path, written_plans
):
    job = DistinctRecords(spark, str(tmp_path))
    records = [make_raw_record("E", jan(5)), make_raw_record("F", jan(5))]
    job.handle(make_records(spark, records[:1]), 0)
    configure(
        {
            "spark.sql.session.timeZone": "Asia/Tokyo",
            "spark.sql.maxMetadataStringLength": 999,
        }
    )
    job.handle(make_records(spark, records), 1)
    assert bag(job.events.read(), "event_id_cnty") == {("E",): 1, ("F",): 1}
    (scan,) = [
        line for line in written_plans[-1].splitlines() if f"{job.events.path}/" in line
    ]
    assert "ReadSchema: struct<record_digest:binary>" in scan


def test_an_older_version_never_replaces_a_newer_one_and_a_move_leaves_nothing(
    spark, tmp_path
):
    job = NewestVersions(spark, str(tmp_path))
    batches = [
        [make_raw_record("E", jan(5), "200")],
        [make_raw_record("E", jan(6), "100"), make_raw_record("", jan(6))],
        [make_raw_record("E", jan(7), "200")],
    ]
    days = []
    for number, rows in enumerate(batches):
        job.handle(make_records(spark, rows, first_id=10 * number), number)
        days.append(job.events.row_counts())
    assert days == [{jan(5): 1}, {jan(5): 1}, {jan(7): 1}]
    assert bag(job.store.quarantine.read(), "record_id", "reasons") == {
        (11, "no_id"): 1
    }


def test_headline_numbers_carry_over_a_batch_without_usable_records(spark, tmp_path):
    job = HeadlineNumbers(spark, str(tmp_path / "job"))
    landing = str(tmp_path / "landing")
    assert job.read().first() == (0,) * 6
    for rows in (
        [make_raw_record("E", jan(5), fatalities="3", event_type="Battles")],
        [make_raw_record("E", "2020-01-01")],
    ):
        make_records(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        job.run(read_parquet_stream(spark, landing, SCHEMAS["feed_records"]))
        assert job.read().first() == (1, 1, 3, 0, 1, 0)
