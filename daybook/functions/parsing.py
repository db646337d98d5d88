"""Lenient parsers for feed strings: invalid values become null instead of failing the job.

Each parser validates the format with a regex before casting, so results are independent of the
session's ANSI mode and time zone.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# 9999-12-31 23:59:59 UTC. Larger values are assumed to be in another unit, such as milliseconds.
LAST_EPOCH_SECOND = 253_402_300_799

_DAY = r"(?!0000)\d{4}-\d{2}-\d{2}"
_DECIMAL = r"[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+"


def _extract_number(
    text: Column, number_pattern: str, ignored_suffix: str = ""
) -> Column:
    """Extract the number if `text` fully matches, ignoring surrounding whitespace; else null."""
    extracted = F.regexp_extract(
        text, rf"\A\s*+({number_pattern}){ignored_suffix}\s*+\z", 1
    )
    return null_if_blank(extracted)


def null_if_blank(text: Column) -> Column:
    """Replace the empty string, the feed's missing-value marker, with null. Does not trim."""
    return F.nullif(text, F.lit(""))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(rf"\A{_DAY}\z"), text.try_cast("date"))


def cast_int(text: Column) -> Column:
    """Parse a 32-bit integer, truncating decimals ("-3.7" gives -3) and rejecting exponents."""
    return _extract_number(text, r"[+-]?+\d++", r"(?:\.\d*+)?+").try_cast("int")


def cast_double(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    value = F.when(text.rlike(rf"\A\s*+{_DECIMAL}\s*+\z"), text.try_cast("double"))
    return F.when(F.abs(text.try_cast("double")) <= sys.float_info.max, value)


def parse_epoch(text: Column) -> Column:
    """Parse integer Unix epoch seconds as a timestamp in the years 1970 through 9999."""
    seconds = text.try_cast("long")
    is_valid = text.rlike(r"\A\s*+[+-]?+\d++\s*+\z") & seconds.between(
        0, LAST_EPOCH_SECOND
    )
    return F.when(is_valid, F.timestamp_seconds(seconds))


def epoch_to_text(text: Column) -> Column:
    """Format epoch seconds as a UTC string in `TIMESTAMP_FORMAT`."""
    seconds = F.unix_seconds(parse_epoch(text))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (epoch + F.make_dt_interval(secs=seconds)).cast("string")


def parse_timestamp(text: Column) -> Column:
    """Parse a UTC string in `TIMESTAMP_FORMAT` as a timestamp."""
    is_well_formed = text.rlike(rf"\A{_DAY} \d{{2}}:\d{{2}}:\d{{2}}\z")
    return F.when(is_well_formed, F.concat(text, F.lit("Z")).try_cast("timestamp"))


def extract_year(text: Column) -> Column:
    """Extract the year from a four-digit string or a yyyy-MM-dd date."""
    return F.coalesce(
        _extract_number(text, r"\d{4}").cast("int"), F.year(parse_date(text))
    )
