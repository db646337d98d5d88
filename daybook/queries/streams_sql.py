"""DuckDB SQL for the expected output of the `streams` queries once all input is processed."""

from daybook.queries.dashboard_sql import SUM_FATALITIES, KPI_AGGREGATES
from daybook.queries.feed_sql import (
    EVENT_FIELDS,
    FEED_PAGINATE,
    PAGE_RECORDS,
    TYPED_RECORDS,
)
from daybook.queries.revisions_sql import LATEST_RECORDS
from daybook.schema import FEED_FIELDS

INCREMENTAL_INGEST = (
    f"WITH {PAGE_RECORDS} SELECT * EXCLUDE (request_date) FROM page_records"
)

STREAM_NEW_FIELDS = f"""
WITH {PAGE_RECORDS},
named AS (
    SELECT response_id, position, record, unnest(list_distinct(json_keys(record))) AS field
    FROM raw_page_records
),
filled AS (
    SELECT response_id, position, field,
           record ->> ('/' || replace(replace(field, '~', '~0'), '/', '~1')) AS value
    FROM named WHERE field NOT IN {tuple(FEED_FIELDS)}
)
SELECT response_id, position, field, value, data_id, event_date
FROM page_records LEFT JOIN (FROM filled WHERE value <> '') USING (response_id, position)
"""

STREAM_REQUEST_COMPLETION = FEED_PAGINATE

STREAM_DISTINCT_RECORDS = (
    f"WITH {TYPED_RECORDS} SELECT DISTINCT {EVENT_FIELDS} FROM typed"
)

STREAM_UPSERT_EVENTS = f"""
WITH {TYPED_RECORDS}, {LATEST_RECORDS} SELECT * EXCLUDE (batch_date) FROM winners
"""

STREAM_KPI_SUMMARY = f"""
WITH {TYPED_RECORDS} SELECT {KPI_AGGREGATES} FROM typed WHERE event_date >= '2022-02-24'
"""

STREAM_DAILY_FATALITIES = f"""
SELECT event_date, event_type, count(*) AS n_rows, {SUM_FATALITIES} AS fatalities
FROM incidents WHERE event_date IS NOT NULL GROUP BY ALL
"""

STREAM_ACTOR_WEEKS = f"""
SELECT event_date - back::INT AS window_start, actor, count(*) AS n_events, {SUM_FATALITIES} AS fatalities
FROM incidents, range(7) AS days(back), (VALUES ('Russia'), ('Ukraine')) AS sides(actor)
WHERE event_date IS NOT NULL AND data_id IS NOT NULL AND contains(actor1, actor)
GROUP BY ALL
"""
