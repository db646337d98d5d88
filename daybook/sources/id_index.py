"""A secondary index that maps event ids to their date partitions."""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.schema import DATE, EVENT_ID, STRING, build_schema
from daybook.sources.day_table import Day, DayTable
from daybook.sources.files import JsonSidecar, OwnedDirectory

ENTRY_SCHEMA = build_schema(**{EVENT_ID: STRING}, event_date=DATE)

ROW_GROUP_BYTES = 4 << 20
MAX_RUNS = 8
# Maximum number of range predicates per lookup. Ids are grouped into ranges by prefix.
MAX_RANGES = 64
PREFIX_LENGTHS = (*range(16), 2**31 - 1)


class IdIndex:
    """An index of a table's (id, date) pairs, stored as a few runs that are each sorted by id.

    Ids are assigned sequentially and corrections affect recent events, so a lookup reads a few row
    groups per run and skips the rest. The index is append-only; a stale entry only adds an extra
    candidate partition. The table's write log identifies partitions written by other jobs, and
    only those are reindexed.

    When there are too many runs, the small ones are compacted. Superseded runs written by earlier
    jobs are no longer read and are left for manual cleanup; `superseded` lists them.
    """

    def __init__(
        self, table: DayTable, path: str, row_group_bytes: int = ROW_GROUP_BYTES
    ):
        self.table = table
        self.row_group_bytes = row_group_bytes
        self._folder = f"{path}/runs"
        self._note = JsonSidecar(table.spark, f"{path}/state")
        self._own: dict[str, OwnedDirectory] = {}

    def days_holding(self, rows: DataFrame) -> set[Day]:
        """Return the partition dates containing any id in `rows`. May include false positives."""
        lookup_ids = rows.select(EVENT_ID).dropna()
        return self.table.days_of(
            self.entries_near(lookup_ids).join(lookup_ids, EVENT_ID, "left_semi")
        )

    def entries_near(self, ids: DataFrame) -> DataFrame:
        """Return the entries in a few ranges covering `ids`, using Parquet predicate pushdown."""
        self._catch_up()
        ranges = _get_covering_ranges(ids)
        return self._read(self._state()["runs"]).filter(
            _is_in_ranges(ranges) if ranges else F.lit(False)
        )

    def add(self, rows: DataFrame) -> None:
        """Index `rows`. A job that indexes them before writing may call `confirm` afterwards."""
        runs = [*self._state()["runs"], self._write_run(rows)]
        if len(runs) > MAX_RUNS:
            # Compact an older run only if it isn't much larger, to limit write amplification.
            start = len(runs) - 2
            while start and runs[start - 1]["bytes"] <= 2 * sum(
                r["bytes"] for r in runs[start:]
            ):
                start -= 1
            runs[start:] = [self._write_run(self._read(runs[start:]))]
        self._update(runs=runs)

    def confirm(self) -> None:
        """Mark the index as up to date with the table's current version."""
        self._update(version=self.table.writes.version())

    def superseded(self) -> list[str]:
        """Return the directories of runs that the index no longer references."""
        active_names = {run["name"] for run in self._state()["runs"]}
        names = self.table.files.children(self._folder, "run-*")
        return [f"{self._folder}/{name}" for name in names if name not in active_names]

    def _catch_up(self) -> None:
        indexed_version = self._state()["version"]
        table_version = self.table.writes.version()
        changed_days = (
            None
            if indexed_version is None
            else self.table.writes.written_since(indexed_version)
        )
        if changed_days is None:
            self._update(
                runs=[self._write_run(self.table.read())], version=table_version
            )
        elif changed_days:
            self.add(self.table.read(changed_days))
            self._update(version=table_version)

    def _state(self) -> dict:
        return self._note.read({"version": None, "runs": []})

    def _update(self, **changes) -> None:
        self._note.write(state := self._state() | changes)
        for name in self._own.keys() - {run["name"] for run in state["runs"]}:
            self._own.pop(name).remove()

    def _read(self, runs: Sequence[dict]) -> DataFrame:
        paths = (f"{self._folder}/{run['name']}" for run in runs)
        return self.table.spark.read.schema(ENTRY_SCHEMA).parquet(*paths)

    def _write_run(self, rows: DataFrame) -> dict:
        run_dir = OwnedDirectory(self.table.spark, self._folder, "run")
        entries = rows.select(*ENTRY_SCHEMA.names).dropna(subset=EVENT_ID).distinct()
        writer = entries.orderBy(EVENT_ID).write.option(
            "parquet.block.size", self.row_group_bytes
        )
        writer.parquet(run_dir.path)
        self._own[run_dir.name] = run_dir
        return {"name": run_dir.name, "bytes": run_dir.size(run_dir.path)}


def _get_covering_ranges(ids: DataFrame) -> list[tuple[str, str]]:
    """Return sorted (min, max) ids per prefix, using the longest prefixes that fit `MAX_RANGES`."""
    limit = MAX_RANGES * len(PREFIX_LENGTHS) + 1
    prefix_bounds = (
        ids.withColumn("length", F.explode(F.lit(list(PREFIX_LENGTHS))))
        .groupBy("length", F.left(EVENT_ID, F.col("length")))
        .agg(F.min(EVENT_ID).alias("first"), F.max(EVENT_ID).alias("last"))
        .orderBy("length", "first")
        .limit(limit)
        .collect()
    )
    ranges = []
    for _, rows in groupby(prefix_bounds, lambda row: row.length):
        if (
            len(candidate_ranges := [(row.first, row.last) for row in rows])
            > MAX_RANGES
        ):
            break
        ranges = candidate_ranges
    return ranges


def _is_in_ranges(ranges: Sequence[tuple[str, str]]) -> Column:
    """Build a binary-search predicate that tests whether the id is in any of the sorted ranges."""
    in_bounds = F.col(EVENT_ID).between(ranges[0][0], ranges[-1][1])
    mid = len(ranges) // 2
    return (
        in_bounds & (_is_in_ranges(ranges[:mid]) | _is_in_ranges(ranges[mid:]))
        if mid
        else in_bounds
    )
