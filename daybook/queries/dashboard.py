"""Dashboard queries for the default and user-requested date ranges."""

from pyspark.sql import DataFrame, SparkSession

from daybook.defaults import HEADLINE_TYPES, SIDES
from daybook.operators import dashboard, filters, ranges
from daybook.operators.staleness import compute_staleness
from daybook.plans.report import write_report
from daybook.queries.scenario import END, START, incidents, read_published_events
from daybook.session import new_work_path
from daybook.sources.day_table import table_scan
from daybook.sources.tables import read_table, get_table_path


def range_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw table for the default range, ordered by event date."""
    return dashboard.range_query(
        table_scan(spark, get_table_path(folder, "incidents")), START, END
    )


def dashboard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write a report and read back the metrics for all panels."""
    return write_report(
        incidents(spark, folder), START, END, new_work_path(spark, "report")
    ).panels()


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six headline KPIs."""
    return dashboard.kpi_summary(read_published_events(spark, folder))


def map_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the points for the map layer."""
    return dashboard.map_points(read_published_events(spark, folder))


def event_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hover text for each event."""
    return dashboard.with_labels(read_published_events(spark, folder)).select(
        "data_id", "label"
    )


def timelapse_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Return the map points with a daily frame number."""
    return dashboard.timelapse_frames(read_published_events(spark, folder))


def daily_fatalities_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return fatalities by date and event type for the stacked bar chart."""
    return dashboard.daily_fatalities_by_type(read_published_events(spark, folder))


def actor_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of events initiated by each side, in long format."""
    return dashboard.actor_comparison(read_published_events(spark, folder))


def aligned_actor_series(spark: SparkSession, folder: str) -> DataFrame:
    """Count each side's initiated events separately and align them by date, one column per side."""
    events = read_published_events(spark, folder)
    series = {
        label.lower(): dashboard.daily_actor_counts(events, pattern)
        for label, pattern in SIDES.items()
    }
    return dashboard.align_series(dashboard.distinct_dates(events), series)


def events_by_type_and_actor(spark: SparkSession, folder: str) -> DataFrame:
    """Return all battles initiated by either side."""
    battles = filters.category_filter(
        incidents(spark, folder), HEADLINE_TYPES["battles"]
    )
    return filters.actor_filter(battles, "|".join(SIDES.values())).select(
        "data_id",
        "event_id_cnty",
        "event_date",
        "actor1",
        "actor2",
        "admin1",
        "location",
        "fatalities",
    )


def published_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default range, its row count and the freshness label for each request date."""
    requests = read_table(spark, folder, "range_requests")
    return ranges.published_windows(requests, incidents(spark, folder))


def kpis_for_requested_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six headline KPIs for each requested range."""
    requests = read_table(spark, folder, "range_requests")
    return ranges.kpis_for_ranges(requests, incidents(spark, folder))


def dashboard_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Count the days, events and fatalities expected but not yet visible at each request time."""
    requests = read_table(spark, folder, "range_requests")
    return compute_staleness(
        requests, read_table(spark, folder, "task_attempts"), incidents(spark, folder)
    )
