"""Column expressions for event map markers and tooltips."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.defaults import MARKER_OFFSET

# Tooltip lines shown below the event id, as a mapping of label to source column.
HOVER_LINES = {
    "Actor 1": "actor1",
    "Actor 2": "actor2",
    "Event Date": "event_date",
    "Event Type": "event_type",
    "Notes": "notes",
    "Source": "source",
    "Fatalities": "fatalities",
}


def marker_size(fatalities: Column, offset: int = MARKER_OFFSET) -> Column:
    """Compute the marker size as `fatalities` plus `offset`, treating null fatalities as zero."""
    return F.coalesce(fatalities.cast("long"), F.lit(0)) + offset


def event_label() -> Column:
    """Build the HTML tooltip: the id in bold, then one labeled line per field.

    Nulls render as empty strings. Values are not HTML-escaped, so a front end that displays
    untrusted feed text must sanitize the result.
    """
    parts = [F.lit("<b>"), F.col("data_id"), F.lit("</b><br>")]
    for label, column in HOVER_LINES.items():
        parts += [F.lit(f"<br>{label}: "), F.col(column).cast("string")]
    return F.concat_ws("", *parts)
