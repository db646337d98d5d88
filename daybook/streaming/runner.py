"""Shared helpers for reading file streams and running streaming jobs to completion.

Every job uses the `availableNow` trigger: it processes the files not yet in its checkpoint in
size-bounded micro-batches, then exits until a scheduler starts it again. No job uses a watermark,
because the feed corrects events months later and late data must never be dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybook.session import scratch
from daybook.sources.files import FileSystem, escape_glob

MAX_BYTES_PER_BATCH = 256 << 30


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if FileSystem(spark, path).is_file(path):
        # The file stream source requires a directory or glob, so express a single file as a glob.
        parent, sep, filename = path.rpartition("/")
        path = f"{escape_glob(parent)}{sep}{{{escape_glob(filename)}}}"
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    return reader.parquet(path)


def for_each_batch(
    stream: DataFrame,
    checkpoint: str,
    batch_handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call `batch_handler` with each new micro-batch and its id until the stream has caught up.

    An interrupted batch is replayed on restart, so `batch_handler` must be idempotent.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch(spark):
            batch_handler(batch_df, batch_id)

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint
    )
    query = writer.foreachBatch(process_batch).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
