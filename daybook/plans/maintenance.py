"""Table maintenance: file compaction, deduplication and spelling standardization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.text import quoted
from daybook.operators.spellings import (
    STANDARDIZED_SCHEMA,
    apply_replacements,
    find_replacements,
)
from daybook.operators.versions import deduplicate_events
from daybook.session import materialize, scratch
from daybook.sources.day_table import Day, DayTable


def file_counts(table: DayTable) -> DataFrame:
    """Return each partition's row count, file count and maximum rows per file."""
    rows = table.read().select(table.by, F.input_file_name().alias("file"))
    rows_per_file = rows.groupBy(table.by, "file").count()
    return rows_per_file.groupBy(table.by).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").cast("int").alias("n_files"),
        F.max("count").alias("largest_file"),
    )


def compact(table: DayTable) -> set[Day]:
    """Compact each partition into the fewest files of at most `table.max_rows_per_file` rows.

    Already compacted partitions are skipped. Rewritten data is verified against checksums before
    and after it replaces the old files. Returns the dates of the rewritten partitions.
    """
    table.recover()
    max_rows = table.max_rows_per_file
    needs_compaction = (F.col("n_files") > F.ceil(F.col("n_rows") / max_rows)) | (
        F.col("largest_file") > max_rows
    )
    days = table.days_of(file_counts(table).filter(needs_compaction))
    if not days:
        return days
    rows = table.read_every_column(days)
    expected_checksums = _partition_checksums(rows, table.by)

    def verify_checksums(written: DataFrame) -> None:
        if _partition_checksums(written, table.by) != expected_checksums:
            raise RuntimeError(
                f"Compacting {table.path} would have lost, added or changed rows."
            )

    with scratch(table.spark):
        table.rewrite(
            rows.sortWithinPartitions(table.by),
            days,
            verify_checksums,
            layout=lambda staged: _into_full_files(staged, table.by, max_rows),
        )
    return days


def _partition_checksums(rows: DataFrame, by: str) -> set[tuple]:
    """Return each partition's date, row count and sum of row hashes."""
    row_hash = F.xxhash64(*map(quoted, rows.columns)).cast("decimal(20,0)")
    return set(
        map(tuple, rows.groupBy(by).agg(F.count("*"), F.sum(row_hash)).collect())
    )


def _into_full_files(staged: DataFrame, by: str, max_rows: int) -> DataFrame:
    """Repartition each day into chunks of exactly `max_rows` rows, plus one for the remainder.

    A day's rows are contiguous within each staged file. A row's position in its day is derived from
    its index in the file and the day's row counts in earlier files, so even the largest day is
    never ranked or written by a single task.
    """
    indexed = staged.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_index"),
    )
    row_ranges = indexed.groupBy(by, "_file").agg(
        F.min("_index").alias("first"), F.count("*").alias("n")
    )
    rows_before = F.sum("n").over(Window.partitionBy(by).orderBy("_file")) - F.col("n")
    offsets = materialize(
        row_ranges.select(
            F.col(by).alias("_day"),
            F.col("_file").alias("_run_file"),
            (rows_before - F.col("first")).alias("_shift"),
        )
    )
    join_condition = F.col(by).eqNullSafe(F.col("_day")) & (
        F.col("_file") == F.col("_run_file")
    )
    chunk_id = F.floor((F.col("_index") + F.col("_shift")) / max_rows)
    repartitioned = indexed.join(offsets, join_condition).repartition(by, chunk_id)
    return repartitioned.select(*map(quoted, staged.columns))


def repair(events: DataFrame, target: DayTable) -> None:
    """Write the latest row for each event, with its `n_copies`, to the empty table `target`."""
    if target.days():
        raise ValueError(f"{target.path} already holds a table.")
    target.append(deduplicate_events(events))


def standardize(events: DataFrame, folder: str) -> DayTable:
    """Write `events` with standardized spellings, and the replacements applied, to a new folder."""
    spark = events.sparkSession
    computed_replacements = find_replacements(events)
    computed_replacements.write.parquet(f"{folder}/replacements")
    replacements = spark.read.schema(computed_replacements.schema).parquet(
        f"{folder}/replacements"
    )
    standardized = DayTable(spark, f"{folder}/events", STANDARDIZED_SCHEMA)
    standardized.append(apply_replacements(events, replacements))
    return standardized
