"""Date arithmetic and formatting, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.defaults import LOAD_LAG_DAYS, PUBLICATION_LAG_DAYS

SECONDS_PER_DAY = 86_400


def days_between(start: date, end: date) -> list[date]:
    """Return all dates from `start` to `end`, inclusive."""
    if end < start:
        raise ValueError(f"The last day, {end}, is before the first, {start}.")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def is_in_dates(column: str, dates: Iterable[date | None]) -> Column:
    """Check whether a date column is in `dates`. None matches null; the result is never null."""
    dates = set(dates)
    date_literals = ", ".join(
        f"DATE '{day.isoformat()}'" for day in sorted(dates - {None})
    )
    in_dates = (
        F.expr(f"`{column}` IN ({date_literals})") if date_literals else F.lit(False)
    )
    return (
        F.col(column).isNull() | in_dates
        if None in dates
        else F.col(column).isNotNull() & in_dates
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def week_start(day: Column) -> Column:
    """Return the Monday on or before `day`."""
    return F.date_sub(day, F.weekday(day))


def month_start(day: Column) -> Column:
    """Truncate `day` to the first day of its month."""
    return F.trunc(day, "month")


def partition_to_date(key: Column) -> Column:
    """Cast a partition key to a date, whether its catalog type is string or date."""
    return key.cast("string").try_cast("date")


def format_day(day: Column) -> Column:
    """Format a date as yyyy-MM-dd. Convert timestamps with `utc_day` first."""
    return day.cast("string")


def lagged_date(run_date: Column, lag_days: int = LOAD_LAG_DAYS) -> Column:
    """Return the event date that a run loads: `run_date` minus `lag_days`."""
    return F.date_sub(run_date, lag_days)


def freshness_label(as_of: Column, lag_days: int = PUBLICATION_LAG_DAYS) -> Column:
    """Format the dashboard's "last updated" date for `as_of`, e.g. '05 January, 2024'."""
    return F.date_format(lagged_date(as_of, lag_days), "dd MMMM, yyyy")
