"""Time series aggregations of event activity.

Events are aggregated by day or week before any window is applied, so the size of a window
partition does not depend on a location's event volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import week_start
from daybook.functions.measures import row_and_fatality_aggregates, totals


def weekly_type_trend(events: DataFrame) -> DataFrame:
    """Compute weekly rows, fatalities, share and week-over-week change per province and type."""
    weekly = (
        events.filter(F.col("event_date").isNotNull())
        .groupBy(
            week_start(F.col("event_date")).alias("week_start"), "admin1", "event_type"
        )
        .agg(*row_and_fatality_aggregates())
    )
    province_week_window = Window.partitionBy("week_start", "admin1")
    prev_week_window = (
        Window.partitionBy("admin1", "event_type")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    n_rows = F.col("n_rows")
    return weekly.withColumns(
        {
            "share": n_rows / F.sum(n_rows).over(province_week_window),
            "change": n_rows
            - F.coalesce(F.sum(n_rows).over(prev_week_window), F.lit(0)),
        }
    )


def rolling_daily_totals(events: DataFrame) -> DataFrame:
    """Compute daily, seven-day and running totals per district, zero-filling gaps between dates."""
    district_keys = ("admin1", "admin2")
    daily = (
        events.filter(F.col("event_date").isNotNull())
        .groupBy(*district_keys, F.col("event_date").alias("active_day"))
        .agg(*row_and_fatality_aggregates())
    )
    # Explode each active day to fill the gap before the district's next active day.
    next_day = F.lead("active_day").over(
        Window.partitionBy(*district_keys).orderBy("active_day")
    )
    gap_days = F.coalesce(F.datediff(next_day, "active_day") - 1, F.lit(0))
    offset = F.col("offset")
    gap_filled = (
        daily.withColumn("quiet_days", gap_days)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "quiet_days")))
        .select(
            *district_keys,
            F.date_add("active_day", offset).alias("event_date"),
            *(
                F.when(offset == 0, F.col(name)).otherwise(0).alias(name)
                for name in ("n_rows", "fatalities")
            ),
        )
    )
    district_window = Window.partitionBy(*district_keys).orderBy("event_date")
    window_7d = district_window.rowsBetween(-6, Window.currentRow)
    return gap_filled.withColumns(
        {
            "rows_7d": F.sum("n_rows").over(window_7d),
            "fatalities_7d": F.sum("fatalities").over(window_7d),
            "fatalities_to_date": F.sum("fatalities").over(district_window),
        }
    )


def province_daily_events(events: DataFrame) -> DataFrame:
    """Count distinct event ids per province and day, so duplicate loads don't inflate the count."""
    return (
        events.dropna(subset=["admin1", "event_date", "data_id"])
        .groupBy("admin1", "event_date")
        .agg(F.count_distinct("data_id").alias("n_events"))
    )


def daily_spike_alerts(
    events: DataFrame,
    lookback_days: int = 28,
    min_loaded_days: int = 14,
    factor: int = 3,
    min_events: int = 3,
) -> DataFrame:
    """Find days on which a province's event count exceeds `factor` times its trailing daily mean.

    The mean covers only the lookback days with data in any province, so gaps in the table aren't
    mistaken for days with zero events.
    """
    loaded_days = events.dropna(subset=["admin1", "event_date", "data_id"]).select(
        "event_date"
    )
    day_offset = F.explode(F.sequence(F.lit(1), F.lit(lookback_days)))
    lookback_coverage = (
        loaded_days.distinct()
        .withColumn("ahead", day_offset)
        .groupBy(F.date_add("event_date", "ahead").alias("event_date"))
        .agg(F.count("*").alias("n_loaded"))
        .filter(F.col("n_loaded") >= min_loaded_days)
    )
    lookback_window = (
        Window.partitionBy("admin1")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-lookback_days, -1)
    )
    n_events = F.col("n_events")
    n_before = F.col("n_before")
    n_loaded = F.col("n_loaded")
    return (
        province_daily_events(events)
        .withColumn(
            "n_before", F.coalesce(F.sum(n_events).over(lookback_window), F.lit(0))
        )
        .join(lookback_coverage, "event_date")
        .filter((n_events >= min_events) & (n_events * n_loaded > n_before * factor))
        .select(
            "admin1", "event_date", "n_events", (n_before / n_loaded).alias("baseline")
        )
    )


def location_episodes(events: DataFrame, max_step_days: int = 3) -> DataFrame:
    """Sessionize each location's events into episodes of days at most `max_step_days` apart."""
    location_keys = ("admin1", "admin2", "location")
    daily = (
        events.dropna(subset=["location", "event_date"])
        .groupBy(*location_keys, "event_date")
        .agg(*row_and_fatality_aggregates())
    )
    location_window = Window.partitionBy(*location_keys).orderBy("event_date")
    is_same_episode = (
        F.datediff("event_date", F.lag("event_date").over(location_window))
        <= max_step_days
    )
    episode_start = F.when(is_same_episode, None).otherwise(F.col("event_date"))
    return (
        daily.withColumn("opening_day", episode_start)
        .withColumn("start_date", F.max("opening_day").over(location_window))
        .groupBy(*location_keys, "start_date")
        .agg(
            F.max("event_date").alias("end_date"),
            F.count("*").cast("int").alias("active_days"),
            *totals("n_rows", "fatalities"),
        )
    )
