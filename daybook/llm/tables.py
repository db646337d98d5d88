"""Read corpus tables stored as `<base_dir>/<table_name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from daybook.sources.tables import get_table_path


def read_corpus(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages`, `embeddings` or `conversations` table."""
    return spark.read.parquet(get_table_path(base_dir, table_name))
