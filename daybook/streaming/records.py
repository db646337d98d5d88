"""Streaming jobs that maintain an event table from raw records.

Both jobs are stateless. Tracking every record indefinitely would duplicate the table in the state
store, so each micro-batch is compared with the target table instead, which also makes batch
processing idempotent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from daybook.operators.normalize import typed_events
from daybook.operators.versions import PRECEDENCE
from daybook.plans.batches import append_new_rows
from daybook.plans.merge import upsert_records
from daybook.schema import (
    DATE,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    LONG,
    concat_schemas,
    build_schema,
)
from daybook.session import materialize
from daybook.sources.day_table import DayTable
from daybook.sources.store import EventStore
from daybook.streaming.runner import for_each_batch

VERSIONED_SCHEMA = concat_schemas(build_schema(record_id=LONG), EVENT_SCHEMA)
DIGEST_SCHEMA = build_schema(event_date=DATE, record_digest=BinaryType())


class DistinctRecords:
    """Appends deduplicated, typed records to `<root>/events`, however late duplicates arrive.

    Each row is stored with a SHA-256 digest of its values, so later batches only read the digests.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.checkpoint = f"{root}/progress"
        self.events = DayTable(spark, f"{root}/events")
        self.digests = DayTable(spark, f"{root}/events", DIGEST_SCHEMA)

    def run(self, records: DataFrame) -> None:
        """Process the records that have arrived since the last run."""
        for_each_batch(records, self.checkpoint, self.handle)

    def handle(self, records: DataFrame, batch_id: int) -> None:
        """Process one micro-batch idempotently."""
        deduped_df = typed_events(records).select(*EVENT_COLUMNS).distinct()
        hashed_df = materialize(
            deduped_df.withColumn("record_digest", _compute_record_digest()), self.spark
        )
        append_new_rows(self.digests, hashed_df, ["record_digest"])


def _compute_record_digest() -> Column:
    """Return a SHA-256 digest of the event columns, independent of the session time zone."""
    values = (
        F.unix_micros(name) if name == "upload_date" else F.col(name)
        for name in EVENT_COLUMNS
    )
    return F.unhex(
        F.sha2(F.to_json(F.array(*(value.cast("string") for value in values))), 256)
    )


class NewestVersions:
    """Upserts the latest record for each event into `<root>/events`, regardless of arrival order.

    Records with a missing id or date are written to `<root>/quarantine`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.checkpoint = f"{root}/progress"
        self.store = EventStore(spark, root, schema=VERSIONED_SCHEMA)
        self.events = self.store.events

    def run(self, records: DataFrame) -> None:
        """Process the records that have arrived since the last run."""
        for_each_batch(records, self.checkpoint, self.handle)

    def handle(self, records: DataFrame, batch_id: int) -> None:
        """Process one micro-batch idempotently."""
        upsert_records(self.store, records, newer_by=PRECEDENCE)
