"""Read and write date-partitioned Parquet tables."""

from collections.abc import Callable, Collection, Iterable
from contextlib import AbstractContextManager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.functions.dates import is_in_dates, partition_to_date
from daybook.functions.text import column_names, quoted
from daybook.schema import DATE, EVENT_SCHEMA, concat_schemas, build_schema
from daybook.session import overridden, run_concurrently, small_frame
from daybook.sources.files import FileSystem, JsonSidecar, OwnedDirectory
from daybook.sources.write_log import Day, WriteLog

Layout = Callable[[DataFrame], DataFrame]

MAX_ROWS_PER_FILE = 1_000_000

# A fragment is the rows of one date partition within one input split. A fragment that reaches
# this fraction of its partition, or this row count, gets its own output file.
LARGE_PARTITION_FRACTION = 0.25
LARGE_PARTITION_ROWS = 100_000

# The directory name Spark uses for null partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Spark's readers skip names that start with an underscore, so staged rows stay invisible.
_STAGING_DIR = "_rewrite"

# An incrementally written table is never "complete", so skip the _SUCCESS marker.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class DayTable:
    """A Parquet table at `path`, partitioned by the date column `by`. Assumes a single writer.

    `schema` declares the columns guaranteed to readers; the files may contain more. `writes` is
    the write log, which tracks the partitions written since a given point.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType = EVENT_SCHEMA,
        by: str = "event_date",
        max_rows_per_file: int = MAX_ROWS_PER_FILE,
    ):
        self.spark = spark
        self.files = FileSystem(spark, path)
        self.path = self.files.qualified(path)
        self.schema = schema
        self.by = by
        self.max_rows_per_file = max_rows_per_file
        self.writes = WriteLog(spark, f"{self.path}/_writes")

    def days(self) -> set[Day]:
        """Return the dates that have a partition directory; None represents the null partition."""
        names = self.files.children(self.path, f"{self.by}=*")
        return {parse_partition_date(name) for name in names}

    def days_of(self, df: DataFrame) -> set[Day]:
        """Return the distinct partition dates in `df`."""
        return {day for (day,) in df.select(self.by).distinct().collect()}

    def row_counts(self, dates: Iterable[Day] | None = None) -> dict[Day, int]:
        """Return the row count of each non-empty partition."""
        return dict(self.read(dates).groupBy(self.by).count().collect())

    def read(self, dates: Iterable[Day] | None = None) -> DataFrame:
        """Read the declared columns. With `dates`, list and scan only those partitions' files."""
        return self._scan(self._folders(dates), self.schema)

    def read_every_column(self, dates: Iterable[Day] | None = None) -> DataFrame:
        """Like `read`, but include undeclared columns in the files. Use this to rewrite rows."""
        paths = self._folders(dates)
        return self._scan(paths, self._schema_in(paths))

    def find_schema(self, dates: Iterable[Day] | None = None) -> StructType:
        """Return the declared schema followed by any extra columns in the Parquet footers."""
        return self._schema_in(self._folders(dates))

    def columns_for(self, fields: Collection[str]) -> dict[str, str]:
        """Map each undeclared feed field to a permanent column name.

        The mapping is persisted before any rows are written, so neither field arrival order nor
        an interrupted run can map two fields to the same column.
        """
        column_mapping = self.field_columns() if fields else {}
        if new_fields := set(fields) - set(column_mapping):
            reserved_names = [*self.schema.names, *column_mapping.values()]
            column_mapping |= column_names(
                new_fields, reserved_names, stored=set(self.find_schema().names)
            )
            self._field_note().write(column_mapping)
        return {field: column_mapping[field] for field in sorted(fields)}

    def field_columns(self) -> dict[str, str]:
        """Return the full field-to-column mapping persisted by `columns_for`."""
        return self._field_note().read({})

    def _field_note(self) -> JsonSidecar:
        return JsonSidecar(self.spark, f"{self.path}/_fields")

    def append(self, df: DataFrame, layout: Layout | None = None) -> None:
        """Append `df` without modifying existing files. Repeating the call duplicates the rows.

        `layout` distributes the rows across write tasks and defaults to `by_day`.
        """
        self.recover()
        with self.tuned(), self.writes.noting(
            (layout or self.by_day)(df), self.by
        ) as output_df:
            self._writer(output_df).mode("append").parquet(self.path)

    def replace(self, df: DataFrame, also_empty: Collection[Day] = ()) -> None:
        """Overwrite the partitions present in `df` and truncate those in `also_empty`.

        Other partitions are unchanged. If interrupted, retry the call. A retry may be impossible
        when `df` is derived from this table, so use `rewrite` in that case.
        """
        self.recover()
        with self.writes.noting(self.by_day(df), self.by, also_empty) as output_df:
            self._overwrite(output_df, also_empty)

    def rewrite(
        self,
        df: DataFrame,
        dates: Collection[Day],
        check: Callable[[DataFrame], None] | None = None,
        layout: Layout | None = None,
        when_staged: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the partitions for `dates` with `df`, which may be derived from this table.

        The rows are first written to a hidden staging directory. After that, an interruption loses
        no data because `recover` completes the write; call it before reading rows to rewrite.
        `check` runs on the staged rows, where raising leaves the table unchanged, and again on the
        rewritten partitions, while the staged rows are still available for recovery. `when_staged`
        runs only on the staged rows, so callers can reuse them without recomputing `df`.
        """
        if not dates:
            return
        staging_dir = OwnedDirectory(self.spark, self.path, _STAGING_DIR)
        staging_path = staging_dir.path
        try:
            df.filter(is_in_dates(self.by, dates)).write.parquet(f"{staging_path}/rows")
            staged_df = self.spark.read.schema(df.schema).parquet(
                f"{staging_path}/rows"
            )
            if check:
                check(staged_df)
            if when_staged:
                when_staged(staged_df)
            dates_df = small_frame(
                self.spark, [(day,) for day in dates], build_schema(day=DATE)
            )
            dates_df.coalesce(1).write.parquet(f"{staging_path}/days")
        except Exception:
            staging_dir.remove()
            raise
        self.files.make_folder(f"{staging_path}/ready")
        self._publish(staged_df, dates, layout or self.by_day)
        if check:
            check(self._scan(self._folders(dates), staged_df.schema))
        self.files.rename(f"{staging_path}/ready", f"{staging_path}/done")
        staging_dir.remove()

    def recover(self) -> None:
        """Complete any `rewrite` that was interrupted after staging its rows.

        The staging directory is marked as done and left in place for an operator to remove.
        """
        for name in self.files.children(self.path, f"{_STAGING_DIR}-*"):
            staging_path = f"{self.path}/{name}"
            if self.files.exists(f"{staging_path}/ready"):
                dates = [
                    day
                    for (day,) in self.spark.read.parquet(
                        f"{staging_path}/days"
                    ).collect()
                ]
                self._publish(
                    self.spark.read.parquet(f"{staging_path}/rows"), dates, self.by_day
                )
                self.files.rename(f"{staging_path}/ready", f"{staging_path}/done")

    def by_day(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` by partition date for writing. Spark splits oversized partitions."""
        return df.hint("rebalance", self.by)

    def by_day_if_scattered(self, scan_df: DataFrame) -> DataFrame:
        """Like `by_day` for a file scan, but shuffle only the small fragments of each partition.

        A large fragment is written by the task that reads it, and the rest share one extra file.
        Each task sorts its input, so write the result inside `in_small_splits`.
        """
        metadata = scan_df.metadataColumn("_metadata")
        fragment_id = F.xxhash64(
            metadata["file_path"], metadata["file_block_start"], self.by
        )
        n_rows = F.col("count")
        share = n_rows / F.sum(n_rows).over(Window.partitionBy(self.by))
        fragments_df = (
            scan_df.groupBy(self.by, fragment_id.alias("piece"))
            .count()
            .withColumn("share", share)
        )
        large_df = fragments_df.filter(
            (F.col("share") >= LARGE_PARTITION_FRACTION)
            | (n_rows >= LARGE_PARTITION_ROWS)
        )
        in_large_fragment = fragment_id.isin(
            [row.piece for row in large_df.select("piece").collect()]
        )
        return scan_df.filter(in_large_fragment).union(
            self.by_day(scan_df.filter(~in_large_fragment))
        )

    def in_small_splits(self) -> AbstractContextManager[None]:
        """Limit input splits so a task can sort one in memory, at ten times its on-disk size."""
        return overridden(self.spark, {"spark.sql.files.maxPartitionBytes": "32m"})

    def tuned(self) -> AbstractContextManager[None]:
        """Temporarily tune Spark for many small partitions that are read and rewritten often."""
        return overridden(
            self.spark,
            {
                # Write small partitions in parallel instead of coalescing them into one task.
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
                # Run partition discovery with one task per core instead of one per directory.
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": (
                    self.spark.sparkContext.defaultParallelism
                ),
                # Events are mostly text, so zstd files are a third smaller than Snappy files.
                "spark.sql.parquet.compression.codec": "zstd",
            },
        )

    def _folder(self, day: Day) -> str:
        return f"{self.path}/{self.by}={day.isoformat() if day else _NULL_PARTITION}"

    def _folders(self, dates: Iterable[Day] | None) -> list[str]:
        if dates is None:
            return (
                [self.path] if self.files.has_child(self.path, f"{self.by}=*") else []
            )
        return sorted(map(self._folder, self.days().intersection(dates)))

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return small_frame(self.spark, [], schema)
        with self.tuned():
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
        return df.select(*map(quoted, schema.names))

    def _schema_in(self, paths: list[str]) -> StructType:
        if not paths:
            return self.schema
        with self.tuned():
            reader = self.spark.read.options(basePath=self.path, mergeSchema="true")
            merged_schema = reader.parquet(*paths).schema
        declared_names = {name.lower() for name in self.schema.names}
        return concat_schemas(
            self.schema,
            [
                field
                for field in merged_schema
                if field.name.lower() not in declared_names
            ],
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.partitionBy(self.by)
        return writer.options(
            maxRecordsPerFile=self.max_rows_per_file, **_NO_SUCCESS_MARKER_OPTIONS
        )

    def _overwrite(self, df: DataFrame, also_empty: Collection[Day]) -> None:
        with self.tuned():
            writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
            writer.mode("overwrite").parquet(self.path)
            # Dynamic overwrite only replaces partitions that receive rows, so truncate those in
            # `also_empty` by writing an empty file.
            truncate_paths = self._folders(also_empty) if also_empty else []
            file_schema = df.drop(self.by).schema
            run_concurrently(
                self.spark,
                *(partial(self._empty, path, file_schema) for path in truncate_paths),
            )

    def _empty(self, path: str, schema: StructType) -> None:
        writer = small_frame(self.spark, [], schema).write.options(
            **_NO_SUCCESS_MARKER_OPTIONS
        )
        writer.mode("overwrite").parquet(path)

    def _publish(
        self, staged_df: DataFrame, dates: Collection[Day], layout: Layout
    ) -> None:
        self.writes.note(dates)
        self._overwrite(layout(staged_df), set(dates) - self.days_of(staged_df))


def parse_partition_date(partition_name: str) -> Day:
    """Parse the date from a partition directory name such as `event_date=2022-02-24`."""
    value = partition_name.partition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


def table_scan(spark: SparkSession, name_or_path: str) -> DataFrame:
    """Read the event table by catalog name, or by path if `name_or_path` contains a slash."""
    if "/" in name_or_path:
        with DayTable(spark, name_or_path).tuned():
            return spark.read.schema(EVENT_SCHEMA).parquet(name_or_path)
    events_df = spark.table(name_or_path)
    if events_df.schema["event_date"].dataType == DATE:
        return events_df
    return events_df.withColumn("event_date", partition_to_date(F.col("event_date")))
