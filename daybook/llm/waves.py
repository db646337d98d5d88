"""Helpers for running a job in sequential batches when its shuffle would not fit on disk."""

from collections.abc import Collection, Mapping
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from daybook.session import materialize, overridden
from daybook.sources.files import JsonSidecar, OwnedDirectory


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each query's shuffle files as soon as it finishes.

    Otherwise the files would remain until the next garbage collection, accumulating across batches.
    """
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize_with_cleanup(df: DataFrame) -> DataFrame:
    """Materialize `df` and delete its shuffle files."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df)


class CheckpointManifest:
    """Manifest of a job's completed tables by name, persisted in `folder` to survive restarts.

    After a table is written, a single manifest update registers it and removes the entries it
    replaces. The files of a replaced table are deleted only if the current run wrote them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._note = JsonSidecar(spark, f"{folder}/ledger")
        self._entries: dict[str, dict[str, str]] = self._note.read({})
        self._own: dict[str, OwnedDirectory] = {}

    def names(self) -> list[str]:
        return list(self._entries)

    def read(self, *names: str) -> DataFrame:
        """Read one or more tables that share a schema into a single DataFrame."""
        paths = (f"{self._folder}/{self._entries[name]['folder']}" for name in names)
        return self._spark.read.schema(self._entries[names[0]]["schema"]).parquet(
            *paths
        )

    def store(
        self,
        name: str,
        rows: DataFrame,
        replacing: Collection[str] = (),
        options: Mapping[str, int | str] | None = None,
    ) -> None:
        table_dir = OwnedDirectory(self._spark, self._folder, name)
        rows.write.options(**options or {}).parquet(table_dir.path)
        entry = {"folder": table_dir.name, "schema": rows.schema.toDDL()}
        retained = {
            key: value for key, value in self._entries.items() if key not in replacing
        }
        self._entries = retained | {name: entry}
        self._note.write(self._entries)
        for stale_name in self._own.keys() & {*replacing, name}:
            self._own.pop(stale_name).remove()
        self._own[name] = table_dir
