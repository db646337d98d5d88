import os
import uuid

import pytest
from pyspark.sql import DataFrameWriter

from daybook.operators import joins
from daybook.session import build_session
from daybook.sources.store import EventStore
from tests import odd_tables
from tests.builders import (
    at,
    make_events,
    jan,
    get_physical_plan,
    make_raw_record,
    make_records,
    count_shuffled_events,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "daybook-tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # Tests run many tiny jobs, for which the JVM's optimising compiler never pays off.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write, since writes trigger a job's main work."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def written_shuffles(monkeypatch, configure):
    """Count the full event rows shuffled by each Parquet write, with broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, *args, **kwargs):
        if "notes" in writer._df.columns:
            counts.append(count_shuffled_events(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return counts


@pytest.fixture
def corrected_folder(spark, tmp_path):
    """Write 2,000 events over four days, and 40 records that yield 15 updates and 10 inserts."""
    existing_events = [
        {
            "event_id_cnty": f"E{n}",
            "event_date": jan(1 + n // 500),
            "upload_date": at(100),
        }
        for n in range(2_000)
    ]
    records = [
        *(
            make_raw_record(f"E{n}", jan(2), "200" if n < 1_500 else "100")
            for n in range(0, 2_000, 100)
        ),
        *(make_raw_record(f"E{n}", jan(3), "150") for n in range(0, 1_000, 100)),
        *(make_raw_record(f"N{n}", jan(4), "200") for n in range(10)),
    ]
    make_events(spark, existing_events).coalesce(4).write.parquet(
        f"{tmp_path}/incidents.parquet"
    )
    updates_df = make_records(
        spark, [record | {"batch_date": jan(31)} for record in records]
    )
    updates_df.write.parquet(f"{tmp_path}/feed_records.parquet")
    return str(tmp_path)


@pytest.fixture(scope="session")
def sample_folder():
    """Return the path to sample tables large enough for all pagination cases and model training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    """Write small edge-case tables with nulls, ties, duplicates and extreme values."""
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(spark, tmp_path):
    """Create an empty event store with a unique name in the catalog."""
    return EventStore(spark, str(tmp_path / "store"), name=f"events_{uuid.uuid4().hex}")
