"""Geospatial queries over the full event table."""

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import front_line, maps, places, proximity
from daybook.queries.scenario import incidents
from daybook.session import new_work_path
from daybook.sources.day_table import DayTable


def map_tile_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate events by map tile and event type at zoom levels 6, 9 and 12."""
    return maps.map_tile_totals(incidents(spark, folder))


def map_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a weighted sample of at most 20 events per date and event type."""
    return maps.map_sample(incidents(spark, folder))


def nearby_event_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count events and fatalities within 10 km of each precisely geolocated site."""
    return proximity.nearby_event_totals(incidents(spark, folder))


def hotspot_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find spatiotemporal clusters as connected components of active grid cells."""
    return maps.hotspot_clusters(incidents(spark, folder))


def activity_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Compute eight k-means centroids of the event coordinates."""
    return maps.activity_centres(incidents(spark, folder))


def repair_map_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return event coordinates from a table copy with invalid ones imputed by location."""
    repaired = DayTable(spark, new_work_path(spark, "repaired"), places.REPAIRED_SCHEMA)
    repaired.append(places.repair_positions(incidents(spark, folder)))
    return repaired.read().select(
        "data_id",
        "event_date",
        "location",
        "latitude",
        "longitude",
        "origin",
        "offset_km",
    )


def distance_to_fighting(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance from each explosion or attack on civilians to the nearest battle.

    Only battles on the same day or the six preceding days are considered.
    """
    return front_line.distance_to_fighting(incidents(spark, folder)).select(
        "data_id",
        "event_date",
        "event_type",
        "latitude",
        "longitude",
        "fatalities",
        "distance_km",
    )
