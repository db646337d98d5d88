"""The input tables, each stored as `<base_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from daybook.schema import (
    ATTEMPT_SCHEMA,
    EVENT_SCHEMA,
    RANGE_REQUEST_SCHEMA,
    RECORD_SCHEMA,
    RESPONSE_SCHEMA,
    WATCHLIST_SCHEMA,
)

SCHEMAS = {
    "incidents": EVENT_SCHEMA,
    "feed_pages": RESPONSE_SCHEMA,
    "feed_records": RECORD_SCHEMA,
    "range_requests": RANGE_REQUEST_SCHEMA,
    "task_attempts": ATTEMPT_SCHEMA,
    "actor_watchlist": WATCHLIST_SCHEMA,
}


def get_table_path(base_dir: str, name: str) -> str:
    """Return the table's path, which may be a single Parquet file or a directory."""
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(base_dir, name))


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan by a unique key if it has fewer partitions than there are cores.

    Feed pages compress so well that a single input split can take minutes to parse. A scan with
    enough parallelism is returned unchanged, so large inputs never incur this shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, key)
