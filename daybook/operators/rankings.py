"""Event and fatality rankings: place hierarchy rollups, top locations and deadliest events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import month_start
from daybook.functions.measures import row_and_fatality_aggregates, totals
from daybook.operators.joins import top_per_group
from daybook.schema import EVENT_ID

PLACE_LEVELS = ("admin1", "admin2", "admin3", "location")


def place_rollup(events: DataFrame) -> DataFrame:
    """Compute totals at each `level` of the place hierarchy, from 0 (grand total) to 4 (location).

    Ids and days are counted in separate rollups: two distinct counts in one rollup would make
    Spark expand every event fifteen times instead of five.
    """
    level = (len(PLACE_LEVELS) - F.bit_count(F.grouping_id())).alias("level")
    day_rollup = (
        events.groupBy(*PLACE_LEVELS, "event_date")
        .agg(*row_and_fatality_aggregates())
        .rollup(*PLACE_LEVELS)
        .agg(
            level,
            F.count_distinct("event_date").alias("n_days"),
            *totals("n_rows", "fatalities")
        )
    )
    id_rollup = events.rollup(*PLACE_LEVELS).agg(
        level, F.count_distinct(F.struct("data_id")).alias("n_events")
    )
    # A rollup of empty input returns no rows, so add a placeholder to guarantee a grand total.
    grand_total_row = events.sparkSession.range(1).select(F.lit(0).alias("level"))
    return (
        day_rollup.unionByName(id_rollup, allowMissingColumns=True)
        .unionByName(grand_total_row, allowMissingColumns=True)
        .groupBy("level", *PLACE_LEVELS)
        .agg(*totals("n_rows", "n_events", "n_days", "fatalities"))
    )


def top_locations(events: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` places by row count in each province, with their share of its rows."""
    located = events.dropna(subset=["admin1", "location"])
    places = located.groupBy("admin1", "admin2", "location").agg(
        *row_and_fatality_aggregates()
    )
    order_by = [F.desc("n_rows"), F.desc("fatalities"), "location", "admin2"]
    provinces = located.groupBy("admin1").agg(F.count("*").alias("province_rows"))
    share = F.col("n_rows") / F.col("province_rows")
    return (
        top_per_group(places, ["admin1"], order_by, k)
        .join(provinces, "admin1")
        .select(
            "admin1",
            "rank",
            "admin2",
            "location",
            "n_rows",
            "fatalities",
            share.alias("share"),
        )
    )


def deadliest_events(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` events by fatalities per month and event type.

    Each event is deduplicated to its highest fatality count and the earliest date with that count.
    """
    deadliest = F.min(
        F.struct((-F.col("fatalities")).alias("minus_toll"), "event_date")
    )
    deduplicated = (
        events.dropna(subset=[EVENT_ID, "event_date"])
        .filter(F.col("fatalities") > 0)
        .groupBy(
            month_start(F.col("event_date")).alias("month"), "event_type", EVENT_ID
        )
        .agg(deadliest.alias("worst"))
        .withColumns(
            {
                "event_date": F.col("worst.event_date"),
                "fatalities": -F.col("worst.minus_toll"),
            }
        )
    )
    order_by = [F.desc("fatalities"), "event_date", EVENT_ID]
    return top_per_group(deduplicated, ["month", "event_type"], order_by, k).select(
        "month", "event_type", "rank", EVENT_ID, "event_date", "fatalities"
    )
