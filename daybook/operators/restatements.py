"""Compute each weekly batch's effect on the event table without merging the batches sequentially.

Each row gets a validity interval, from the batch that adds it to the batch that replaces it. Every
table metric therefore changes on known dates, and its value after a batch is the cumulative sum of
the deltas up to that date. The cost is that of a single merge, regardless of the number of batches.
"""

from collections import Counter
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.defaults import FIRST_PUBLISHED_DAY, PUBLICATION_LAG_DAYS
from daybook.operators.joins import join_per_key
from daybook.operators.versions import PRECEDENCE
from daybook.schema import EVENT_ID
from daybook.session import materialize, run_concurrently

# Metrics for the changes a batch makes, and for the table's state after the batch.
CHANGE_METRICS = ("n_inserted", "n_updated", "n_days_changed")
SNAPSHOT_METRICS = ("n_rows", "total_events", "total_fatalities")

_METRIC_INPUT_COLUMNS = ("data_id", "event_date", "fatalities")


def compute_restatements(
    events: DataFrame, records: DataFrame, batch_dates: list[date]
) -> dict[date, Counter[str]]:
    """Compute `CHANGE_METRICS` and `SNAPSHOT_METRICS` for each batch.

    Simulates merging `records` into `events` in batch date order. The records must be typed, each
    with an id, a date and an upload time. Totals cover the dashboard's range as of the batch date.
    """
    intervals = _row_validity_intervals(events, records)
    deltas = run_concurrently(
        events.sparkSession,
        *(
            query(intervals).collect
            for query in (_count_changes, _fatality_deltas, _distinct_id_deltas)
        )
    )
    metrics = {batch_date: Counter() for batch_date in batch_dates}
    for row in (row.asDict() for rows in deltas for row in rows):
        day = row.pop("day")
        for batch_date in (candidate for candidate in batch_dates if candidate >= day):
            batch_deltas = {
                name: n
                for name, n in row.items()
                if name in SNAPSHOT_METRICS or batch_date == day
            }
            metrics[batch_date].update(batch_deltas)
    return metrics


def _row_validity_intervals(events: DataFrame, records: DataFrame) -> DataFrame:
    """Return every row version the table ever holds, with its `added` and `removed` batch dates."""
    latest = F.max_by(
        F.struct("upload_date", *_METRIC_INPUT_COLUMNS), F.struct(*PRECEDENCE)
    ).alias("newest")
    latest_per_batch = records.groupBy(
        EVENT_ID, F.col("batch_date").alias("added")
    ).agg(latest)
    stored_versions = events.groupBy(EVENT_ID).agg(
        F.max(F.struct("upload_date")).alias("stored")
    )

    event_window = Window.partitionBy(EVENT_ID).orderBy("added")
    version = F.struct("newest.upload_date")
    max_prior_version = F.max(version).over(
        event_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_insert = F.col("to_beat").isNull()
    upserts = materialize(
        latest_per_batch.join(stored_versions, EVENT_ID, "left")
        .withColumn("to_beat", F.greatest("stored", max_prior_version))
        .filter(is_insert | (version > F.col("to_beat")))
        .withColumn("removed", F.lead("added").over(event_window))
        .select(EVENT_ID, "newest.*", "added", "removed", is_insert.alias("is_first"))
    )
    removal_dates = upserts.groupBy(EVENT_ID).agg(F.min("added").alias("removed"))
    existing = join_per_key(
        events.select(EVENT_ID, *_METRIC_INPUT_COLUMNS),
        removal_dates,
        [EVENT_ID],
        "left",
    )
    all_versions = existing.unionByName(upserts, allowMissingColumns=True)
    return materialize(all_versions.drop(EVENT_ID, "upload_date"))


def _edges(lives: DataFrame, valid_from: Column) -> DataFrame:
    """Unpivot non-empty validity intervals to `day` and `sign`: +1 at the start, -1 on removal."""
    non_empty = lives.filter(
        F.col("removed").isNull() | (valid_from < F.col("removed"))
    )
    endpoints = F.stack(
        F.lit(2), valid_from, F.lit(1), F.col("removed"), F.lit(-1)
    ).alias("day", "sign")
    return non_empty.select("*", endpoints).filter(F.col("day").isNotNull())


def _published_changes(lives: DataFrame) -> DataFrame:
    published = lives.filter(
        F.col("event_date").between(FIRST_PUBLISHED_DAY, date(9999, 1, 1))
    )
    return _edges(
        published, F.greatest("added", F.date_add("event_date", PUBLICATION_LAG_DAYS))
    )


def _count_changes(lives: DataFrame) -> DataFrame:
    valid_from = F.coalesce("added", F.lit(date.min.isoformat()).cast("date"))
    is_added = F.col("sign") == 1
    return (
        _edges(lives, valid_from)
        .groupBy("day")
        .agg(
            F.count_if(is_added & F.col("is_first")).alias("n_inserted"),
            F.count_if(is_added & ~F.col("is_first")).alias("n_updated"),
            F.count_distinct(F.struct("event_date")).alias("n_days_changed"),
            F.sum("sign").alias("n_rows"),
        )
    )


def _fatality_deltas(lives: DataFrame) -> DataFrame:
    delta = F.col("sign") * F.coalesce(F.col("fatalities").cast("long"), F.lit(0))
    return (
        _published_changes(lives)
        .groupBy("day")
        .agg(F.sum(delta).alias("total_fatalities"))
    )


def _distinct_id_deltas(lives: DataFrame) -> DataFrame:
    """Compute the daily change in the number of `data_id` values with a published row."""
    n_rows = F.sum("change").over(Window.partitionBy("data_id").orderBy("day"))
    return (
        _published_changes(lives)
        .groupBy("data_id", "day")
        .agg(F.sum("sign").alias("change"))
        .withColumn(
            "step", (n_rows > 0).cast("int") - (n_rows > F.col("change")).cast("int")
        )
        .groupBy("day")
        .agg(F.sum("step").alias("total_events"))
    )
