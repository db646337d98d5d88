"""Track a version per date partition, so that readers can detect changes without listing files."""

from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from daybook.sources.files import JsonSidecar

Day = date | None

_INITIAL_STATE = {"version": 0, "any_day": 0, "days": {}}


class WriteLog:
    """Assigns a version to each table write and tracks the latest version of each partition.

    A write is logged before it starts, so an interruption can only over-report changed partitions.
    Logging is disabled until `version` is first called, so writers have no overhead before then.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._note = JsonSidecar(spark, folder)

    def version(self) -> int:
        """Return the latest write version and enable logging for all subsequent writes."""
        if not self._note.n_versions():
            self._note.write(_INITIAL_STATE)
        return self._note.read()["version"]

    def written_since(self, version: int) -> set[Day] | None:
        """Return the dates written after `version`, or None if unknown (e.g. interrupted write)."""
        state = self._note.read(_INITIAL_STATE)
        if state["any_day"] > version or state["version"] < version:
            return None
        changed_days = (
            day for day, day_version in state["days"].items() if day_version > version
        )
        return {date.fromisoformat(day) if day else None for day in changed_days}

    def note(self, days: Collection[Day]) -> None:
        """Log a write to `days`. External tools that modify the table's files must call this."""
        if state := self._note.read():
            self._note.write(_apply_write(state, map(_key, days)))

    @contextmanager
    def noting(
        self, df: DataFrame, partition_col: str, extra_days: Collection[Day] = ()
    ) -> Iterator[DataFrame]:
        """Log the partitions of `df` as the `with` block writes it, without recomputing it."""
        if not (state := self._note.read()):
            yield df
            return
        pending_state = _apply_write(state, ())
        observation = Observation()
        self._note.write(pending_state | {"any_day": pending_state["version"]})
        key = F.coalesce(F.col(partition_col).cast("string"), F.lit(""))
        yield df.observe(observation, F.collect_set(key).alias("days"))
        self._note.write(
            _apply_write(state, [*observation.get["days"], *map(_key, extra_days)])
        )


def _key(day: Day) -> str:
    return day.isoformat() if day else ""


def _apply_write(state: dict, keys: Iterable[str]) -> dict:
    version = state["version"] + 1
    return state | {
        "version": version,
        "days": state["days"] | dict.fromkeys(keys, version),
    }
