"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.defaults import HEADLINE_TYPES


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def row_and_fatality_aggregates() -> list[Column]:
    """Return the `n_rows` and `fatalities` aggregates for a group of events."""
    return [F.count("*").alias("n_rows"), total("fatalities").alias("fatalities")]


def totals(*columns: str) -> list[Column]:
    """Sum pre-aggregated columns, preserving their names."""
    return [total(column).alias(column) for column in columns]


def total_days() -> Column:
    """Count distinct event dates, which may be fewer than the days in the date range."""
    return F.count_distinct("event_date").alias("total_days")


def total_events() -> Column:
    """Count distinct record ids. The struct wrapper makes null count as a distinct value."""
    return F.count_distinct(F.struct("data_id")).alias("total_events")


def total_fatalities() -> Column:
    """Sum reported fatalities over all rows, including duplicates."""
    return total("fatalities").alias("total_fatalities")


def count_of_type(name: str) -> Column:
    """Count rows whose event type is `HEADLINE_TYPES[name]`."""
    return F.count_if(F.col("event_type") == HEADLINE_TYPES[name]).alias(name)


def additive_headline_metrics() -> list[Column]:
    """Return the headline metrics that can be summed across days or batches."""
    return [total_fatalities(), *map(count_of_type, HEADLINE_TYPES)]


ADDITIVE_HEADLINE_METRICS = ("total_fatalities", *HEADLINE_TYPES)
HEADLINE_METRICS = ("total_days", "total_events", *ADDITIVE_HEADLINE_METRICS)
