"""DuckDB SQL equivalents of the `steps` queries."""

from daybook.queries.dashboard_sql import (
    DAILY_FATALITIES_BY_TYPE,
    KPI_SUMMARY,
    PUBLISHED_EVENTS,
    TABLE_COLUMNS,
    UPLOAD_DAY,
)
from daybook.queries.feed_sql import FIELD_CONVERSIONS, INT_FIELDS, NORMALIZE_EVENTS
from daybook.schema import FEED_FIELDS


def _build_conversion_sql(*fields: str) -> str:
    raw_cols = ", ".join(f'"{field}"' for field in fields)
    converted_cols = ", ".join(
        f"{FIELD_CONVERSIONS[field]} AS {field}_value" for field in fields
    )
    return f"SELECT record_id, {raw_cols}, {converted_cols} FROM feed_records"


RENAME_COLUMNS = 'SELECT * RENAME ("timestamp" AS upload_date) FROM feed_records'

_BLANK_TO_NULL_COLUMNS = ", ".join(
    f"""nullif("{field}", '') AS "{field}" """ for field in FEED_FIELDS
)
BLANK_TO_NULL = (
    f"SELECT record_id, batch_date, {_BLANK_TO_NULL_COLUMNS} FROM feed_records"
)

PARSE_DATE = _build_conversion_sql("event_date")
CAST_INT = _build_conversion_sql(*INT_FIELDS)
CAST_DOUBLE = _build_conversion_sql("latitude", "longitude")
EXTRACT_YEAR = _build_conversion_sql("year")

EPOCH_TO_TEXT = f"""
SELECT record_id, "timestamp",
       strftime(timestamp_value AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS timestamp_value
FROM ({_build_conversion_sql("timestamp")})
"""

UNION_BY_NAME = (
    f"SELECT * FROM incidents UNION ALL BY NAME SELECT * FROM ({NORMALIZE_EVENTS})"
)

LAGGED_DATE = """
SELECT response_id, (fetched_at AT TIME ZONE 'UTC')::DATE AS run_date, run_date - 10 AS event_date
FROM feed_pages
"""

FRESHNESS_LABEL = """
SELECT request_id, strftime((requested_at AT TIME ZONE 'UTC')::DATE - 11, '%d %B, %Y') AS label
FROM range_requests
"""

FORMAT_DAY = f"""
SELECT data_id, event_date::VARCHAR AS event_date, {UPLOAD_DAY}::VARCHAR AS upload_date
FROM incidents
"""

MARKER_SIZE = """
SELECT data_id, fatalities, coalesce(fatalities::BIGINT, 0) + 10 AS marker_size FROM incidents
"""

CACHED_SLICE = f"""
SELECT *, fatalities / nullif(sum(fatalities) OVER (), 0) AS share
FROM ({DAILY_FATALITIES_BY_TYPE})
"""

TABLE_SCAN = "SELECT * FROM incidents"
PROJECT_EVENTS = f"SELECT {TABLE_COLUMNS} FROM incidents"
ORDER_BY_DATE = (
    "SELECT * FROM incidents ORDER BY event_date NULLS FIRST, data_id NULLS FIRST"
)
DATE_RANGE_FILTER = f"SELECT * FROM {PUBLISHED_EVENTS}"
CATEGORY_FILTER = "SELECT * FROM incidents WHERE event_type = 'Battles'"
ACTOR_FILTER = "SELECT * FROM incidents WHERE contains(actor1, 'Russia')"
DISTINCT_DATES = f"SELECT DISTINCT event_date FROM {PUBLISHED_EVENTS}"

DAILY_ACTOR_COUNTS = f"""
SELECT event_date, count(data_id) AS n_events FROM {PUBLISHED_EVENTS}
WHERE contains(actor1, 'Ukraine') GROUP BY event_date
"""

TOTAL_DAYS = f"SELECT total_days FROM ({KPI_SUMMARY})"
TOTAL_EVENTS = f"SELECT total_events FROM ({KPI_SUMMARY})"
TOTAL_FATALITIES = f"SELECT total_fatalities FROM ({KPI_SUMMARY})"
COUNT_EXPLOSIONS = f"SELECT explosions FROM ({KPI_SUMMARY})"
COUNT_BATTLES = f"SELECT battles FROM ({KPI_SUMMARY})"
COUNT_CIVILIAN_VIOLENCE = f"SELECT civilian_violence FROM ({KPI_SUMMARY})"
