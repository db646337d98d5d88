"""An event table that retains every version, so that a bad load can be rolled back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybook.functions.text import quoted
from daybook.schema import EVENT_SCHEMA, INT, STRING, build_schema
from daybook.session import small_frame
from daybook.sources.day_table import DayTable
from daybook.sources.files import JsonSidecar, OwnedDirectory

HISTORY_SCHEMA = build_schema(version=INT, action=STRING, n_days=INT)

# Maps each partition directory name to the loads that make up that partition in a version.
PartitionManifest = dict[str, list[str]]


class VersionedTable:
    """A single-writer table at `path`. Each load or restore commits a numbered version.

    Each load writes to its own immutable, date-partitioned directory. A version is just a manifest
    of partition directories, so unchanged partitions are never copied. The manifest is written
    last and atomically, so readers never see a partial version.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = EVENT_SCHEMA
    ):
        self.spark = spark
        self.schema = schema
        self._loads = f"{path}/loads"
        self._versions = JsonSidecar(spark, f"{path}/versions")

    def latest(self) -> int:
        """The number of the newest version. Version 0 is the empty table before the first load."""
        return self._versions.n_versions()

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, defaulting to the latest."""
        manifest = self._days(self.latest() if version is None else version)
        paths = [
            f"{self._loads}/{load}/{partition}"
            for partition, loads in manifest.items()
            for load in loads
        ]
        if not paths:
            return small_frame(self.spark, [], self.schema)
        with DayTable(self.spark, self._loads).tuned():
            reader = self.spark.read.schema(self.schema).option("basePath", self._loads)
            return reader.parquet(*paths).select(*map(quoted, self.schema.names))

    def append(self, df: DataFrame) -> int:
        """Append `df` to the latest version and return the new version number."""
        return self._load("append", df, keeps_stored=True)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the date partitions present in `df`, ignoring rows with a null date."""
        return self._load("replace", df.dropna(subset="event_date"), keeps_stored=False)

    def restore(self, version: int) -> int:
        """Commit a new version identical to an earlier one. This is a metadata-only operation."""
        return self._commit(f"restore {version}", self._days(version))

    def history(self) -> DataFrame:
        """Return each `version` with the `action` that created it and its partition count."""
        commits = (
            (n, self._versions.read_version(n)) for n in range(1, self.latest() + 1)
        )
        rows = (
            (version, commit["action"], len(commit["days"]))
            for version, commit in commits
        )
        return small_frame(self.spark, rows, HISTORY_SCHEMA)

    def _days(self, version: int) -> PartitionManifest:
        if not 0 <= version <= self.latest():
            raise ValueError(
                f"The table has no version {version}; its newest is {self.latest()}."
            )
        return self._versions.read_version(version)["days"] if version else {}

    def _load(self, action: str, df: DataFrame, keeps_stored: bool) -> int:
        manifest = self._days(self.latest())
        load_dir = OwnedDirectory(self.spark, self._loads, f"load={action}")
        DayTable(self.spark, load_dir.path, self.schema).append(df)
        for partition in load_dir.children(load_dir.path, "event_date=*"):
            manifest[partition] = (
                [*manifest.get(partition, []), load_dir.name]
                if keeps_stored
                else [load_dir.name]
            )
        return self._commit(action, manifest)

    def _commit(self, action: str, manifest: PartitionManifest) -> int:
        self._versions.write({"action": action, "days": manifest})
        return self.latest()
