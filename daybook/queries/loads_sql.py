"""DuckDB reference SQL for the `loads` queries."""

from daybook.queries.dashboard_sql import SUM_FATALITIES, KPI_AGGREGATES
from daybook.queries.feed_sql import (
    EVENT_FIELDS,
    PAGE_RECORDS,
    REQUESTED_PAGES,
    TYPED_FIELDS,
    TYPED_RECORDS,
)
from daybook.schema import FEED_FIELDS

# `runs` holds each scheduled run's outcome; `loaded` holds the rows written by successful runs.
SCHEDULED_RUNS = f"""RECURSIVE {PAGE_RECORDS}, {REQUESTED_PAGES},
statuses AS (
    SELECT run_date, run_date - 10 AS event_date,
           CASE WHEN count(*) FILTER (page IS NOT NULL AND n_records IS NULL) > 0 THEN 'Failed'
                WHEN coalesce(sum(n_records), 0) = 0 THEN 'No data' ELSE 'Success' END AS status
    FROM (
        SELECT day::DATE AS run_date
        FROM generate_series(DATE '2022-10-10', DATE '2023-02-10', INTERVAL 1 DAY) AS days(day)
    )
    LEFT JOIN asked ON request_date = run_date - 10 AND iso = 804
    GROUP BY run_date
),
read AS (
    SELECT * FROM page_records
    WHERE response_id IN (SELECT response_id FROM asked WHERE iso = 804)
      AND request_date IN (SELECT event_date FROM statuses WHERE status = 'Success')
),
loaded AS (SELECT {EVENT_FIELDS} FROM read WHERE event_date = request_date),
runs AS (
    SELECT run_date, event_date, status,
           (SELECT count(*) FROM loaded WHERE loaded.event_date = statuses.event_date) AS n_rows,
           (SELECT count(*) FILTER (read.event_date IS DISTINCT FROM request_date) FROM read
            WHERE request_date = statuses.event_date) AS n_rejected,
           (SELECT count(*) FROM incidents WHERE incidents.event_date = statuses.event_date)
               AS n_stored
    FROM statuses
)"""

DAILY_INGEST = (
    f"WITH {SCHEDULED_RUNS} SELECT * FROM loaded WHERE event_date = '2023-01-05'"
)

SCHEDULED_CATCH_UP = f"WITH {SCHEDULED_RUNS} SELECT * EXCLUDE (n_stored) FROM runs"

BACKFILL_MISSING_DAYS = f"""
WITH {SCHEDULED_RUNS}
SELECT run_date, event_date, CASE WHEN n_stored > 0 THEN 'Present' ELSE status END AS status,
       CASE WHEN n_stored > 0 THEN n_stored ELSE n_rows END AS n_rows
FROM runs
"""

RESUME_UNFINISHED_RUNS = f"""
WITH {SCHEDULED_RUNS},
last_ingests AS (
    SELECT * FROM task_attempts WHERE task = 'ingest'
    QUALIFY attempt_id = max(attempt_id) OVER (PARTITION BY run_date)
),
actions AS (
    SELECT runs.*,
           CASE WHEN ingest.state IS DISTINCT FROM 'success' THEN 'reload'
                WHEN NOT EXISTS (
                    SELECT * FROM task_attempts AS later
                    WHERE later.run_date = runs.run_date AND later.task = 'catalog'
                      AND later.state = 'success' AND later.attempt_id > ingest.attempt_id
                ) THEN 'catalog' END AS action
    FROM runs LEFT JOIN last_ingests AS ingest ON ingest.run_date = runs.run_date
)
SELECT run_date, action, CASE WHEN action = 'reload' THEN status END AS status,
       CASE WHEN action = 'reload' AND status = 'Success' THEN n_rows ELSE n_stored END AS n_rows
FROM actions WHERE action IS NOT NULL
"""

FEED_TO_DASHBOARD = f"""
WITH {SCHEDULED_RUNS}
SELECT {KPI_AGGREGATES} FROM loaded WHERE event_date BETWEEN '2022-02-24' AND '2023-01-30'
"""

REPLACE_DAYS = f"""
WITH {TYPED_RECORDS},
incoming AS (SELECT * FROM typed WHERE event_date BETWEEN '2022-11-01' AND '2022-11-30'),
stored AS (
    SELECT event_date, fatalities, true AS replaced FROM incoming
    UNION ALL
    SELECT event_date, fatalities, false FROM incidents ANTI JOIN incoming USING (event_date)
)
SELECT event_date, count(*) AS n_rows, {SUM_FATALITIES} AS fatalities, replaced FROM stored GROUP BY ALL
"""

CATALOG_REFRESH = f"""
SELECT event_date, count(*) AS n_rows, {SUM_FATALITIES} AS fatalities,
       coalesce(event_date > '2022-11-30', false) AS added
FROM incidents GROUP BY event_date
"""

EVOLVE_TABLE_SCHEMA = f"""
WITH {PAGE_RECORDS},
known AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM (SELECT {EVENT_FIELDS} FROM page_records))
    ON COLUMNS(*) INTO NAME column_name VALUE n_filled
),
added AS (
    SELECT field, count(nullif(record ->> field, ''))
    FROM (SELECT record, unnest(json_keys(record)) AS field FROM raw_page_records)
    WHERE field NOT IN {FEED_FIELDS} GROUP BY field
)
SELECT column_name, n_filled, (SELECT count(*) FROM page_records) - n_filled AS n_null
FROM (FROM known UNION ALL FROM added)
"""

QUARANTINE_BAD_RECORDS = f"""
SELECT record_id, batch_date,
       concat_ws(',',
           CASE WHEN event_id_cnty IS NULL THEN 'no_id' END,
           CASE WHEN event_date IS NULL THEN 'bad_date' END,
           CASE WHEN upload_date IS NULL THEN 'bad_upload' END,
           CASE WHEN fatalities < 0 OR (fatalities IS NULL AND raw_toll <> '')
                THEN 'bad_fatalities' END,
           CASE WHEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 THEN NULL
                ELSE 'bad_position' END,
           CASE WHEN year <> year(event_date) THEN 'year_mismatch' END) AS reasons
FROM (SELECT record_id, batch_date, fatalities AS raw_toll, {TYPED_FIELDS} FROM feed_records)
WHERE reasons <> ''
"""
