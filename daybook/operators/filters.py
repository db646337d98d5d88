"""Event filters by date, type and actor. All of them are pushed down to the file scan."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.defaults import FIRST_PUBLISHED_DAY, PUBLICATION_LAG_DAYS

_REGEX_METACHARACTERS = frozenset(r"\^$.|?*+()[]{}")


def published_range(
    as_of: date,
    min_date: date = FIRST_PUBLISHED_DAY,
    lag_days: int = PUBLICATION_LAG_DAYS,
) -> tuple[date, date]:
    """Return the dashboard's default and widest date range as of the given date."""
    return min_date, as_of - timedelta(days=lag_days)


def date_range_filter(events: DataFrame, start: date, end: date) -> DataFrame:
    """Return events from `start` to `end` inclusive. Reversed bounds yield no rows."""
    return events.filter(F.col("event_date").between(start, end))


@contextmanager
def cached_slice(
    events: DataFrame, start: date, end: date, columns: Sequence[str] = ("*",)
) -> Iterator[DataFrame]:
    """Cache a date range so that all queries inside the `with` block share a single read.

    Caching reads every selected column, so pass only the `columns` that the queries need. The data
    is unpersisted on exit, so a later report never sees stale rows.
    """
    events_in_range = date_range_filter(events, start, end).select(*columns).persist()
    try:
        yield events_in_range
    finally:
        events_in_range.unpersist()


def category_filter(
    events: DataFrame, value: str, column: str = "event_type"
) -> DataFrame:
    """Return events whose category equals `value`. Matching is case- and whitespace-sensitive."""
    return events.filter(F.col(column) == value)


def actor_matches(pattern: str, column: str = "actor1") -> Column:
    """Return a predicate for a case-sensitive regex match anywhere in the actor's name.

    Literal patterns use a substring match, which is faster and can be pushed down to Parquet.
    """
    name = F.col(column)
    return (
        name.contains(pattern)
        if _REGEX_METACHARACTERS.isdisjoint(pattern)
        else name.rlike(pattern)
    )


def actor_filter(events: DataFrame, pattern: str, column: str = "actor1") -> DataFrame:
    """Return events whose actor matches `pattern`. Null actors never match."""
    return events.filter(actor_matches(pattern, column))
