"""Streaming aggregations that keep the dashboard metrics up to date.

Streaming aggregations partially aggregate rows in each task before the shuffle and restore their
state from the checkpoint, so each row is counted exactly once across restarts.
"""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.defaults import FIRST_PUBLISHED_DAY, SIDES
from daybook.functions.dates import month_start
from daybook.functions.measures import (
    ADDITIVE_HEADLINE_METRICS,
    HEADLINE_METRICS,
    additive_headline_metrics,
    row_and_fatality_aggregates,
    total,
    totals,
)
from daybook.operators.filters import actor_matches
from daybook.operators.normalize import typed_events
from daybook.schema import DATE, LONG, STRING, build_schema
from daybook.session import overridden, small_frame
from daybook.sources.day_table import DayTable
from daybook.sources.files import FileSystem
from daybook.sources.store import SUMMARY_SCHEMA
from daybook.streaming.runner import for_each_batch

ACTOR_WINDOW_SCHEMA = build_schema(
    window_start=DATE, actor=STRING, n_events=LONG, fatalities=LONG, month=DATE
)
KPI_SCHEMA = build_schema(**dict.fromkeys(HEADLINE_METRICS, LONG))

# Each partition commits a state file per batch. With only a few rows per day, use few partitions.
_DAILY_STATE_SETTINGS = {"spark.sql.shuffle.partitions": 8}

# Per-ID state outgrows the executor heap, so store it on local disk with RocksDB.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _publish_complete_output(
    daily_totals: DataFrame, checkpoint: str, publish: Callable[[DataFrame, int], None]
) -> None:
    """Run a daily aggregation in complete output mode, calling `publish` after each batch."""
    with overridden(daily_totals.sparkSession, _DAILY_STATE_SETTINGS, force=True):
        for_each_batch(daily_totals, checkpoint, publish, mode="complete")


class DailyFatalities:
    """Maintains row counts and fatalities by date and event type in `<root>/totals`.

    There are only a few rows per calendar day, so the full result is published after each batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.checkpoint = f"{root}/progress"
        self.totals = DayTable(spark, f"{root}/totals", SUMMARY_SCHEMA, by="month")

    def run(self, events: DataFrame) -> None:
        """Aggregate the events that have arrived since the last run."""
        dated_events = events.filter(F.col("event_date").isNotNull())
        daily_totals = dated_events.groupBy("event_date", "event_type").agg(
            *row_and_fatality_aggregates()
        )
        _publish_complete_output(daily_totals, self.checkpoint, self.publish)

    def publish(self, daily_totals: DataFrame, batch_id: int) -> None:
        self.totals.replace(
            daily_totals.withColumn("month", month_start(F.col("event_date")))
        )

    def read(self) -> DataFrame:
        """Return the totals as of the latest batch."""
        return self.totals.read().drop("month")


class ActorWeeks:
    """Maintains sliding-window event counts and fatalities per side in `<root>/totals`.

    The state stores daily totals, which are rolled up into windows at publish time. This avoids
    exploding every event into seven windows and is independent of the session time zone.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sides: Mapping[str, str] = SIDES,
        window_days: int = 7,
    ):
        self.checkpoint = f"{root}/progress"
        self.totals = DayTable(spark, f"{root}/totals", ACTOR_WINDOW_SCHEMA, by="month")
        self.sides = sides
        self.window_days = window_days

    def run(self, events: DataFrame) -> None:
        """Aggregate the events that have arrived since the last run."""
        actor_labels = [
            F.when(actor_matches(pattern), label)
            for label, pattern in self.sides.items()
        ]
        daily_totals = (
            events.dropna(subset=["event_date", "data_id"])
            .withColumn("actor", F.explode(F.array(*actor_labels)))
            .filter(F.col("actor").isNotNull())
            .groupBy("event_date", "actor")
            .agg(
                F.count("*").alias("n_events"), total("fatalities").alias("fatalities")
            )
        )
        _publish_complete_output(daily_totals, self.checkpoint, self.publish)

    def publish(self, daily_totals: DataFrame, batch_id: int) -> None:
        window_totals = (
            daily_totals.withColumn(
                "back", F.explode(F.sequence(F.lit(0), F.lit(self.window_days - 1)))
            )
            .groupBy(F.date_sub("event_date", "back").alias("window_start"), "actor")
            .agg(*totals("n_events", "fatalities"))
        )
        self.totals.replace(
            window_totals.withColumn("month", month_start(F.col("window_start")))
        )

    def read(self) -> DataFrame:
        """Return the totals as of the latest batch."""
        return self.totals.read().drop("month")


class HeadlineNumbers:
    """Publishes the six headline metrics to `<root>/numbers/batch_id=N` after every batch.

    Streaming aggregations don't support distinct counts, so the state tracks the first and last
    batch in which each ID and each date appeared. If the two match, the key is new and increments
    the count published by the previous batch. A batch only updates state for the keys it contains.
    """

    def __init__(
        self, spark: SparkSession, root: str, since: date = FIRST_PUBLISHED_DAY
    ):
        self.spark = spark
        self.checkpoint = f"{root}/progress"
        self.path = f"{root}/numbers"
        self.since = since

    def run(self, records: DataFrame) -> None:
        """Aggregate the raw records that have arrived since the last run."""
        # current_timestamp() is constant within a micro-batch, so it identifies the batch.
        events = typed_events(records).filter(F.col("event_date") >= self.since)
        aggregates = (
            events.withColumn("batch_time", F.current_timestamp())
            .groupingSets([["data_id"], ["event_date"], []], "data_id", "event_date")
            .agg(
                (F.grouping("data_id") == 0).alias("is_id"),
                (F.grouping("event_date") == 0).alias("is_day"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
                *additive_headline_metrics(),
            )
        )
        with overridden(self.spark, _LARGE_STATE_SETTINGS):
            for_each_batch(aggregates, self.checkpoint, self.publish, mode="update")

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch's metrics idempotently: a retry overwrites the same partition."""
        is_id = F.col("is_id")
        is_day = F.col("is_day")
        is_new = F.col("is_new")
        previous_metrics = self._published(batch_id - 1).first()
        is_total = ~is_id & ~is_day
        running_totals = [
            F.coalesce(
                F.max(F.when(is_total, F.col(name))), F.lit(previous_metrics[name])
            ).alias(name)
            for name in ADDITIVE_HEADLINE_METRICS
        ]
        metrics_df = batch_df.agg(
            (F.count_if(is_day & is_new) + previous_metrics.total_days).alias(
                "total_days"
            ),
            (F.count_if(is_id & is_new) + previous_metrics.total_events).alias(
                "total_events"
            ),
            *running_totals,
        )
        writer = metrics_df.withColumn("batch_id", F.lit(batch_id)).write.partitionBy(
            "batch_id"
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.path
        )

    def read(self) -> DataFrame:
        """The numbers as of the last batch; six zeros before the first."""
        partition_dirs = FileSystem(self.spark, self.path).children(
            self.path, "batch_id=*"
        )
        return self._published(
            max((int(name.partition("=")[2]) for name in partition_dirs), default=-1)
        )

    def _published(self, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return small_frame(self.spark, [[0] * len(HEADLINE_METRICS)], KPI_SCHEMA)
        return self.spark.read.schema(KPI_SCHEMA).parquet(
            f"{self.path}/batch_id={batch_id}"
        )
