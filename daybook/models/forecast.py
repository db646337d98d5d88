"""Forecast daily event counts per province.

Each forecast is the province's exponentially weighted level times a day-of-week seasonal factor.
The factors are pooled across provinces because a single province is too noisy. Days with no loaded
data at all are treated as missing rather than as zero counts, and are excluded.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.measures import total
from daybook.operators.trends import province_daily_events
from daybook.session import materialize

# Pseudocount that smooths each weekday factor towards 1 when data is sparse.
PRIOR_EVENTS = 50


def forecast_provinces(
    events: DataFrame,
    cutoff_date: date,
    horizon_days: int = 14,
    half_life_days: float = 10.0,
    baseline_days: int = 31,
) -> DataFrame:
    """Return a daily `forecast` per known province for the `horizon_days` after `cutoff_date`.

    For evaluation, `actual` is the observed count for the day and `baseline` is the unweighted mean
    over the last `baseline_days`. Rows after `cutoff_date` affect only `actual`.
    """
    day = F.col("event_date")
    n_events = F.col("n_events")
    end_date = cutoff_date + timedelta(days=horizon_days)
    counts = materialize(province_daily_events(events.filter(day <= end_date)))
    history = counts.filter(day <= cutoff_date)

    age_days = F.datediff(F.lit(cutoff_date), day)
    latest_date = history.agg(F.max(day)).first()[0] or cutoff_date
    weight = F.pow(0.5, F.datediff(F.lit(latest_date), day) / half_life_days)
    is_recent = age_days < baseline_days
    weekday_stats = (
        history.groupBy(day)
        .agg(total(n_events).alias("n_events"))
        .groupBy(F.weekday(day).alias("weekday"))
        .agg(
            F.count("*").alias("n_days"),
            total(n_events).alias("n_events"),
            F.sum(weight).alias("weight"),
            F.count_if(is_recent).alias("n_recent"),
        )
        .collect()
    )
    daily_mean = sum(row.n_events for row in weekday_stats) / max(
        sum(row.n_days for row in weekday_stats), 1
    )
    factors = [1.0] * 7
    for row in weekday_stats:
        expected = daily_mean * row.n_days
        factors[row.weekday] = (row.n_events + PRIOR_EVENTS) / (expected + PRIOR_EVENTS)
    exposure = sum(row.weight * factors[row.weekday] for row in weekday_stats) or 1.0
    n_recent = sum(row.n_recent for row in weekday_stats) or 1

    provinces = history.groupBy("admin1").agg(
        (F.sum(n_events * weight) / exposure).alias("level"),
        (total(F.when(is_recent, n_events)) / n_recent).alias("baseline"),
    )
    return (
        provinces.withColumn(
            "event_date", F.explode(_days_after(cutoff_date, horizon_days))
        )
        .join(counts.filter(day > cutoff_date), ["admin1", "event_date"], "left")
        .select(
            "admin1",
            "event_date",
            (F.col("level") * F.get(F.lit(factors), F.weekday(day))).alias("forecast"),
            F.coalesce(n_events, F.lit(0)).alias("actual"),
            "baseline",
        )
    )


def _days_after(day: date, n_days: int) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.lit(n_days)),
        lambda offset: F.date_add(F.lit(day), offset),
    )
