"""Deduplication, revision history and reconciliation of events published more than once.

Versions are selected with aggregates rather than windows, so partial aggregation emits one row per
event from each task, even when the input is heavily skewed toward one id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import month_start, utc_day
from daybook.functions.measures import total, totals
from daybook.functions.text import quoted
from daybook.operators.joins import distinct_days_array
from daybook.schema import EVENT_COLUMNS, EVENT_ID
from daybook.session import materialize

# Sort key that determines the latest record. Structs compare field by field, with nulls first.
PRECEDENCE = ("upload_date", "record_id")

# Time bucket size (about 12 days). Versions are ordered within each bucket, then across buckets.
_PERIOD_SECONDS = 1 << 20


def has_upsert_keys() -> Column:
    """Check that a typed record has the event id and date required for an upsert."""
    return F.col(EVENT_ID).isNotNull() & F.col("event_date").isNotNull()


def get_latest_versions(
    records: DataFrame, precedence: Sequence[str] = PRECEDENCE
) -> DataFrame:
    """Return the latest record for each event id, with all its columns."""
    latest = F.max_by(F.struct(*map(quoted, records.columns)), F.struct(*precedence))
    return records.groupBy(EVENT_ID).agg(latest.alias("newest")).select("newest.*")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return the latest row for each event, with the event's input row count in `n_copies`.

    Rows without an id are duplicates only if all 31 event columns match. Ties on upload time go to
    the greatest row, so the result is independent of input order.
    """
    extra_columns = [
        quoted(name) for name in events.columns if name not in EVENT_COLUMNS
    ]
    fallback_key = F.when(F.col(EVENT_ID).isNull(), F.struct(*EVENT_COLUMNS))
    sortable_row = F.struct(
        "upload_date", F.struct(*EVENT_COLUMNS, *extra_columns).alias("row")
    )
    return (
        events.groupBy(EVENT_ID, fallback_key)
        .agg(F.max(sortable_row).alias("newest"), F.count("*").alias("n_copies"))
        .select("newest.row.*", "n_copies")
    )


def revision_history(records: DataFrame) -> DataFrame:
    """Build each event's SCD Type 2 history, with validity intervals and changes in fatalities.

    Records that share an id and an upload time are deduplicated to the highest `record_id`.
    Versions are numbered within time buckets and then offset across buckets, so a bucket's window
    partition holds at most one row per second, however often the event was revised.
    """
    details = F.struct("record_id", "event_date", "event_type", "fatalities")
    versions = materialize(
        records.dropna(subset=[EVENT_ID, "upload_date"])
        .groupBy(EVENT_ID, F.col("upload_date").alias("valid_from"))
        .agg(F.max(details).alias("details"))
        .select(EVENT_ID, "valid_from", "details.*")
    ).withColumn("period", F.floor(F.unix_seconds("valid_from") / _PERIOD_SECONDS))
    event_window = Window.partitionBy(EVENT_ID).orderBy("period")
    bucket_boundaries = (
        versions.groupBy(EVENT_ID, "period")
        .agg(
            F.count("*").alias("n_versions"),
            F.min("valid_from").alias("first_from"),
            F.max_by("fatalities", "valid_from").alias("last_toll"),
        )
        .select(
            EVENT_ID,
            "period",
            (F.sum("n_versions").over(event_window) - F.col("n_versions")).alias(
                "n_before"
            ),
            F.lag("last_toll").over(event_window).alias("toll_before"),
            F.lead("first_from").over(event_window).alias("next_from"),
        )
        .filter((F.col("n_before") > 0) | F.col("next_from").isNotNull())
    )
    bucket_window = Window.partitionBy(EVENT_ID, "period").orderBy("valid_from")
    row_number = F.row_number().over(bucket_window)
    prev_fatalities = F.when(
        row_number > 1, F.lag("fatalities").over(bucket_window)
    ).otherwise(F.col("toll_before"))
    return versions.join(bucket_boundaries, [EVENT_ID, "period"], "left").select(
        EVENT_ID,
        (F.coalesce("n_before", F.lit(0)) + row_number).cast("int").alias("version"),
        "record_id",
        "valid_from",
        F.coalesce(F.lead("valid_from").over(bucket_window), "next_from").alias(
            "valid_to"
        ),
        "event_date",
        "event_type",
        "fatalities",
        (F.col("fatalities").cast("long") - prev_fatalities).alias("fatalities_change"),
    )


def monthly_totals_as_of_batch(records: DataFrame) -> DataFrame:
    """Compute monthly event and fatality totals as of each `batch_date`.

    To avoid rebuilding a snapshot per batch, each version change emits a negative delta for its old
    month and a positive delta for its new month. The totals are running sums of these deltas.
    """
    version = F.struct(
        *PRECEDENCE, month_start(F.col("event_date")).alias("month"), "fatalities"
    )
    batch_versions = (
        records.filter(has_upsert_keys())
        .groupBy(EVENT_ID, "batch_date")
        .agg(F.max(version).alias("version"))
    )
    event_window = Window.partitionBy(EVENT_ID).orderBy("batch_date")
    prev_version = F.max("version").over(
        event_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    changes = batch_versions.withColumn("known", prev_version).filter(
        F.col("known").isNull() | (F.col("version") > F.col("known"))
    )
    signed_versions = F.stack(
        F.lit(2), F.lit(1), F.col("version"), F.lit(-1), F.col("known")
    )
    deltas = (
        changes.select("batch_date", signed_versions.alias("sign", "booked"))
        .filter(F.col("booked").isNotNull())
        .groupBy("booked.month", "batch_date")
        .agg(
            total("sign").alias("n_events"),
            total(F.col("booked.fatalities").cast("long") * F.col("sign")).alias(
                "fatalities"
            ),
        )
    )
    month_window = Window.partitionBy("month").orderBy("batch_date")
    running_totals = deltas.select(
        "month",
        F.col("batch_date").alias("since"),
        F.lead("batch_date").over(month_window).alias("until"),
        *(
            F.sum(name).over(month_window).alias(name)
            for name in ("n_events", "fatalities")
        ),
    ).filter(F.col("n_events") > 0)
    effective_dates = F.filter(
        "batch_dates",
        lambda day: (day >= F.col("since"))
        & (F.col("until").isNull() | (day < F.col("until"))),
    )
    return running_totals.withColumn(
        "batch_dates", distinct_days_array(records, "batch_date")
    ).select(
        F.explode(effective_dates).alias("batch_date"),
        "month",
        "n_events",
        "fatalities",
    )


def late_arrival_loss(
    records: DataFrame, lags: Sequence[int] = (7, 8, 10, 11)
) -> DataFrame:
    """Count late-arriving events per month that loading each day once would miss at each lag."""
    earliest = F.min(F.struct(*PRECEDENCE, "event_date", "fatalities"))
    first_versions = (
        records.dropna(subset=[EVENT_ID, "event_date", "upload_date"])
        .groupBy(EVENT_ID)
        .agg(earliest.alias("first"))
        .select("first.*")
    )
    is_missed = F.datediff(utc_day(F.col("upload_date")), "event_date") > F.col(
        "lag_days"
    )
    return (
        first_versions.withColumn(
            "lag_days", F.explode(F.array(*map(F.lit, sorted(set(lags)))))
        )
        .groupBy(month_start(F.col("event_date")).alias("month"), "lag_days")
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(is_missed).alias("n_missed"),
            total(F.when(is_missed, F.col("fatalities"))).alias("missed_fatalities"),
        )
    )


def reconcile(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare the store and feed by event id, reporting which side lacks it or has a newer version.

    Uses a union and a single aggregation to avoid a join.
    """

    def project_side(df: DataFrame, prefix: str) -> DataFrame:
        return df.filter(F.col(EVENT_ID).isNotNull()).select(
            EVENT_ID,
            F.lit(1).alias(f"{prefix}_rows"),
            F.col("upload_date").alias(f"{prefix}_upload"),
        )

    comparison = (
        project_side(stored, "stored")
        .unionByName(project_side(feed, "feed"), allowMissingColumns=True)
        .groupBy(EVENT_ID)
        .agg(
            *totals("stored_rows", "feed_rows"),
            *(F.max(name).alias(name) for name in ("stored_upload", "feed_upload")),
        )
    )
    stored_upload = F.col("stored_upload")
    feed_upload = F.col("feed_upload")
    status = (
        F.when(F.col("stored_rows") == 0, "feed_only")
        .when(F.col("feed_rows") == 0, "store_only")
        .when(feed_upload.eqNullSafe(stored_upload), "same")
        .when(stored_upload.isNull() | (feed_upload > stored_upload), "feed_newer")
        .otherwise("store_newer")
    )
    return comparison.select(EVENT_ID, status.alias("status"), *comparison.columns[1:])
