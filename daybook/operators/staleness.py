"""Measure dashboard staleness: days advertised as available but not yet visible at request time."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.defaults import FIRST_RUN, LOAD_LAG_DAYS, PUBLICATION_LAG_DAYS
from daybook.functions.dates import lagged_date, utc_day
from daybook.functions.measures import row_and_fatality_aggregates, totals
from daybook.operators.joins import join_per_key
from daybook.session import materialize

FIRST_LOADED_DAY = FIRST_RUN - timedelta(days=LOAD_LAG_DAYS)


def visible_times(attempts: DataFrame) -> DataFrame:
    """Return when a catalog refresh first exposed each loaded `event_date`, or null if none did.

    There is only about one refresh per day, so all of them are collected into a single array.
    """
    succeeded = attempts.filter(
        (F.col("state") == "success") & F.col("ended_at").isNotNull()
    )
    refreshes = succeeded.filter(F.col("task") == "catalog")
    refreshes = refreshes.agg(
        F.collect_set(F.struct("started_at", "ended_at"))
    ).scalar()
    later_refreshes = F.filter(
        "refreshes", lambda refresh: refresh.started_at >= F.col("loaded_at")
    )
    return (
        succeeded.filter(F.col("task") == "ingest")
        .groupBy(lagged_date(F.col("run_date")).alias("event_date"))
        .agg(F.min("ended_at").alias("loaded_at"))
        .withColumn("refreshes", refreshes)
        .select(
            "event_date", F.array_min(later_refreshes["ended_at"]).alias("visible_at")
        )
    )


def compute_staleness(
    requests: DataFrame,
    attempts: DataFrame,
    events: DataFrame,
    first_day: date = FIRST_LOADED_DAY,
) -> DataFrame:
    """Count each request's promised days, missing days, and missing rows and fatalities.

    Promised days are the requested days from `first_day` up to the "last updated" label. To avoid
    a request-by-day join, each request is checked only against the backlog on its request date.
    """
    dated_requests = requests.withColumn("as_of", utc_day(F.col("requested_at")))
    last_updated = lagged_date(F.col("as_of"), PUBLICATION_LAG_DAYS)

    def is_in_backlog(span: Column) -> Column:
        is_late = F.coalesce(utc_day(span.visible_at) >= F.col("as_of"), F.lit(True))
        return (span["first"] <= last_updated) & is_late

    backlogs = materialize(
        dated_requests.select("as_of")
        .distinct()
        .withColumn("spans", _calendar_spans(attempts, events, first_day))
        .select("as_of", F.filter("spans", is_in_backlog).alias("backlog"))
    )
    start = F.greatest("start_date", F.lit(first_day))
    end = F.when(
        F.col("start_date") <= F.col("end_date"), F.least("end_date", last_updated)
    )

    def is_missing(span: Column) -> Column:
        is_visible = F.coalesce(span.visible_at <= F.col("requested_at"), F.lit(False))
        return (
            ~is_visible
            & (start <= end)
            & (span["first"] <= end)
            & (span["last"] >= start)
        )

    def count_days(first: Column, last: Column) -> Column:
        return F.greatest(F.datediff(last, first) + 1, F.lit(0)).cast("long")

    def sum_missing(measure) -> Column:
        return F.aggregate(
            "missing", F.lit(0).cast("long"), lambda acc, span: acc + measure(span)
        )

    def clip_start(span: Column) -> Column:
        return F.greatest(span["first"], start)

    with_backlog = join_per_key(dated_requests, backlogs, ["as_of"])
    return with_backlog.withColumn("missing", F.filter("backlog", is_missing)).select(
        "request_id",
        count_days(start, end).alias("n_promised"),
        sum_missing(
            lambda span: count_days(clip_start(span), F.least(span["last"], end))
        ).alias("n_missing"),
        F.array_min(F.transform("missing", clip_start)).alias("first_missing"),
        sum_missing(lambda span: span.n_rows).alias("missing_rows"),
        sum_missing(lambda span: span.fatalities).alias("missing_fatalities"),
    )


def _calendar_spans(attempts: DataFrame, events: DataFrame, first_day: date) -> Column:
    """Build an array of `first` to `last` date spans covering every day from `first_day` onward.

    Each day that has events or was loaded gets its own span. The gaps between are never visible.
    """
    first_day_row = events.sparkSession.range(1).select(
        F.lit(first_day).alias("event_date")
    )
    known_days = (
        events.groupBy("event_date")
        .agg(*row_and_fatality_aggregates())
        .unionByName(visible_times(attempts), allowMissingColumns=True)
        .unionByName(first_day_row, allowMissingColumns=True)
        .filter(F.col("event_date") >= first_day)
        .groupBy(F.col("event_date").alias("first"), F.col("event_date").alias("last"))
        .agg(F.max("visible_at").alias("visible_at"), *totals("n_rows", "fatalities"))
    )

    def append_gap(day: Column, index: Column) -> Column:
        gap_end = F.coalesce(
            F.date_sub(F.get("days", index + 1)["first"], 1), F.lit(date.max)
        )
        gap = F.date_add(day["last"], 1), gap_end, F.lit(None), F.lit(0), F.lit(0)
        return F.array(
            day,
            F.struct(
                *(value.alias(name) for value, name in zip(gap, known_days.columns))
            ),
        )

    days = known_days.agg(
        F.sort_array(F.collect_list(F.struct(*known_days.columns))).alias("days")
    )
    spans = F.flatten(F.transform("days", append_gap))
    return days.select(
        F.filter(spans, lambda span: span["first"] <= span["last"])
    ).scalar()
