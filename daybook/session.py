"""Spark session utilities and shared storage for intermediate tables."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.sources.files import OwnedDirectory, new_unique_path

# These settings don't affect results, but are recommended for externally created sessions too.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A full feed page is 500 KB, so the default batch size of 4,096 rows would use 2 GB per task.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Otherwise every Column call records its Python call site, which slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 16

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def build_session(
    app_name: str = "daybook", settings: Mapping[str, Any] | None = None
) -> SparkSession:
    """Build a session with `SESSION_SETTINGS`, leaving master and resources to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=SESSION_SETTINGS | dict(settings or {})).getOrCreate()


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-"))
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the active `scratch` directory, or else the checkpoint root."""
    return new_unique_path(_scratch_folder.get() or get_checkpoint_root(spark), label)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Place work paths created in this context under a new directory that is removed on exit."""
    scratch_dir = OwnedDirectory(
        spark, _scratch_folder.get() or get_checkpoint_root(spark), "scratch"
    )
    token = _scratch_folder.set(scratch_dir.path)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        scratch_dir.remove()


def materialize(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Write `df` to shared storage and read it back, using `target_session` if given.

    The copy survives executor loss and truncates the lineage. Its size is also known, so Spark
    broadcasts it in later joins only if it is under the session's broadcast threshold.
    """
    spark = target_session or df.sparkSession
    path = new_work_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. one row per day) via Arrow, so it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, Any], force: bool = False
) -> Iterator[None]:
    """Temporarily apply Spark settings. Keys that are already set are skipped unless `force`."""
    original_values = {key: spark.conf.get(key, None) for key in settings}
    applied_keys = [key for key in settings if force or original_values[key] is None]
    for key in applied_keys:
        spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        for key in applied_keys:
            if original_values[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_values[key])


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark jobs concurrently, wait for all of them, and return their results.

    Spark settings are session-scoped, not thread-local, so apply any that the jobs need around
    this call.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(job)) for job in jobs
        ]
    return [future.result() for future in futures]
