"""Trend, location, actor and source analysis over the full event table."""

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import actors, rankings, reporting, trends
from daybook.queries.scenario import incidents
from daybook.sources.tables import read_table

INFRASTRUCTURE_TERMS = ("power line", "bridge", "substation")


def weekly_type_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly totals per province and event type, with share and week-over-week change."""
    return trends.weekly_type_trend(incidents(spark, folder))


def rolling_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily, rolling seven-day and cumulative totals per district."""
    return trends.rolling_daily_totals(incidents(spark, folder))


def daily_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when a province's event count exceeds three times its prior four-week mean."""
    return trends.daily_spike_alerts(incidents(spark, folder))


def location_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each location's events into episodes of sustained activity."""
    return trends.location_episodes(incidents(spark, folder))


def place_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up totals at every level of the location hierarchy."""
    return rankings.place_rollup(incidents(spark, folder))


def top_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five locations in each province by row count."""
    return rankings.top_locations(incidents(spark, folder))


def deadliest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten events by fatalities for each month and event type."""
    return rankings.deadliest_events(incidents(spark, folder))


def watchlist_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily event counts and fatalities for each watchlist label."""
    watchlist = read_table(spark, folder, "actor_watchlist")
    return actors.watchlist_comparison(incidents(spark, folder), watchlist)


def actor_pair_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals for each pair of actors that appear in the same event."""
    return actors.actor_pair_totals(incidents(spark, folder))


def actor_network_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the actor graph."""
    return actors.actor_groups(incidents(spark, folder))


def actor_network_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each actor's PageRank in the initiator-to-target graph."""
    return actors.actor_rank(incidents(spark, folder))


def source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return event coverage statistics for each source outlet."""
    return reporting.source_coverage(incidents(spark, folder))


def notes_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find events whose notes mention power lines, bridges or substations."""
    return reporting.notes_search(incidents(spark, folder), INFRASTRUCTURE_TERMS)
