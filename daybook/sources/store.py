"""The event table and the auxiliary tables maintained by its jobs."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybook.schema import (
    DATE,
    EVENT_SCHEMA,
    FEED_SCHEMA,
    INT,
    LONG,
    RECORD_SCHEMA,
    STRING,
    concat_schemas,
    build_schema,
)
from daybook.sources.catalog import refresh_catalog
from daybook.sources.day_table import Day, DayTable, table_scan
from daybook.sources.id_index import IdIndex

REJECTED_SCHEMA = concat_schemas(
    build_schema(request_date=DATE, response_id=LONG, position=INT), FEED_SCHEMA
)
QUARANTINE_SCHEMA = concat_schemas(RECORD_SCHEMA, build_schema(reasons=STRING))
SUMMARY_SCHEMA = build_schema(
    event_date=DATE, event_type=STRING, n_rows=LONG, fatalities=LONG, month=DATE
)
UPDATE_SCHEMA = build_schema(
    batch_date=DATE,
    **dict.fromkeys(("n_quarantined", "n_inserted", "n_updated", "n_ignored"), LONG),
    **dict.fromkeys(
        ("n_days_changed", "n_rows", "total_events", "total_fatalities"), LONG
    ),
)


class EventStore:
    """The tables stored under one root directory.

    - `events`: the typed event table, registered in the catalog as `name`.
    - `rejected`: raw records rejected by a daily load for a missing or mismatched date.
    - `quarantine`: raw records from weekly updates that failed validation, with the reasons.
    - `summary`: row counts and fatalities per day and event type. Small, so partitioned by month.
    - `updates`: merge metrics for each weekly update, and the resulting table totals.
    - `ids`: an index from event id to date partitions, used for partition pruning in merges.
    - `attempts_path`: the log of runs retried by `resume`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = "events",
        schema: StructType = EVENT_SCHEMA,
    ):
        self.spark = spark
        self.name = name
        self.events = DayTable(spark, f"{root}/events", schema)
        self.rejected = DayTable(
            spark, f"{root}/rejected", REJECTED_SCHEMA, by="request_date"
        )
        self.quarantine = DayTable(
            spark, f"{root}/quarantine", QUARANTINE_SCHEMA, by="batch_date"
        )
        self.summary = DayTable(spark, f"{root}/summary", SUMMARY_SCHEMA, by="month")
        self.updates = DayTable(
            spark, f"{root}/updates", UPDATE_SCHEMA, by="batch_date"
        )
        self.ids = IdIndex(self.events, f"{root}/ids")
        self.attempts_path = f"{root}/attempts"

    def refresh_catalog(self, changed: Collection[Day] | None = None) -> set[Day]:
        """Sync the event table's partitions and schema to the catalog and return the new dates."""
        return refresh_catalog(self.events, self.name, changed)

    def read_by_name(self) -> DataFrame:
        """Read the event table through the catalog."""
        return table_scan(self.spark, self.name)
