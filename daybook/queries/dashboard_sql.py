"""DuckDB reference SQL for the `dashboard` queries."""

PUBLISHED_EVENTS = (
    "(SELECT * FROM incidents WHERE event_date BETWEEN '2022-02-24' AND '2023-01-09')"
)

SUM_FATALITIES = "coalesce(sum(fatalities), 0)::BIGINT"

# The six headline KPIs. A null event_date only occurs in unmatched rows of an outer join.
KPI_AGGREGATES = f"""
count(DISTINCT event_date) AS total_days,
count(DISTINCT data_id) + (count(*) FILTER (data_id IS NULL AND event_date IS NOT NULL) > 0)::INT
    AS total_events,
{SUM_FATALITIES} AS total_fatalities,
count(*) FILTER (event_type = 'Explosions/Remote violence') AS explosions,
count(*) FILTER (event_type = 'Battles') AS battles,
count(*) FILTER (event_type = 'Violence against civilians') AS civilian_violence
"""

UPLOAD_DAY = "(upload_date AT TIME ZONE 'UTC')::DATE"

TABLE_COLUMNS = """
actor1, actor2, admin1, admin2, admin3, assoc_actor_1, assoc_actor_2, country, data_id,
event_id_cnty, event_id_no_cnty, event_type, fatalities, geo_precision, inter1, inter2, interaction,
iso, iso3, latitude, location, longitude, notes, region, source, source_scale, sub_event_type,
time_precision, upload_date, year, event_date
"""

RANGE_QUERY = f"""
SELECT * REPLACE ({UPLOAD_DAY}::VARCHAR AS upload_date, event_date::VARCHAR AS event_date)
FROM (SELECT {TABLE_COLUMNS} FROM {PUBLISHED_EVENTS})
ORDER BY event_date
"""

KPI_SUMMARY = f"SELECT {KPI_AGGREGATES} FROM {PUBLISHED_EVENTS}"

MAP_POINTS = f"""
SELECT data_id, latitude, longitude, event_type,
       coalesce(fatalities::BIGINT, 0) + 10 AS marker_size,
       actor1, actor2, event_date, notes, source, fatalities
FROM {PUBLISHED_EVENTS}
"""

EVENT_LABELS = f"""
SELECT data_id,
       concat('<b>', data_id, '</b><br><br>Actor 1: ', actor1, '<br>Actor 2: ', actor2,
              '<br>Event Date: ', event_date, '<br>Event Type: ', event_type, '<br>Notes: ', notes,
              '<br>Source: ', source, '<br>Fatalities: ', fatalities) AS label
FROM {PUBLISHED_EVENTS}
"""

TIMELAPSE_FRAMES = f"""
SELECT (dense_rank() OVER (ORDER BY event_date))::INT AS frame, * FROM ({MAP_POINTS})
"""

DAILY_FATALITIES_BY_TYPE = f"""
SELECT event_date, event_type, {SUM_FATALITIES} AS fatalities FROM {PUBLISHED_EVENTS} GROUP BY ALL
"""

ALIGNED_ACTOR_SERIES = f"""
SELECT event_date, count(data_id) FILTER (contains(actor1, 'Russia')) AS russia,
       count(data_id) FILTER (contains(actor1, 'Ukraine')) AS ukraine
FROM {PUBLISHED_EVENTS} GROUP BY event_date
"""

ACTOR_COMPARISON = f"""
SELECT event_date, 'Russia' AS actor, russia AS n_events FROM ({ALIGNED_ACTOR_SERIES})
UNION ALL
SELECT event_date, 'Ukraine', ukraine FROM ({ALIGNED_ACTOR_SERIES})
"""

DASHBOARD_REPORT = f"""
SELECT 'headline' AS panel, NULL::DATE AS event_date, series, value
FROM (UNPIVOT ({KPI_SUMMARY}) ON COLUMNS(*) INTO NAME series VALUE value)
UNION ALL SELECT 'fatalities', * FROM ({DAILY_FATALITIES_BY_TYPE})
UNION ALL SELECT 'actors', * FROM ({ACTOR_COMPARISON})
UNION ALL SELECT 'map', event_date, 'points', count(*) FROM {PUBLISHED_EVENTS} GROUP BY event_date
"""

EVENTS_BY_TYPE_AND_ACTOR = """
SELECT data_id, event_id_cnty, event_date, actor1, actor2, admin1, location, fatalities
FROM incidents WHERE event_type = 'Battles' AND regexp_matches(actor1, 'Russia|Ukraine')
"""

PUBLISHED_WINDOW = """
WITH windows AS (
    SELECT DISTINCT (requested_at AT TIME ZONE 'UTC')::DATE AS as_of,
           DATE '2022-02-24' AS window_start, as_of - 11 AS window_end
    FROM range_requests
)
SELECT as_of, window_start, window_end, strftime(window_end, '%d %B, %Y') AS freshness_label,
       count(event_date) AS n_rows, max(event_date) AS latest_event_date
FROM windows LEFT JOIN incidents ON event_date BETWEEN window_start AND window_end
GROUP BY as_of, window_start, window_end
"""

KPIS_FOR_REQUESTED_RANGES = f"""
WITH answers AS (
    SELECT start_date, end_date, {KPI_AGGREGATES}
    FROM (SELECT DISTINCT start_date, end_date FROM range_requests)
    LEFT JOIN incidents ON event_date BETWEEN start_date AND end_date
    GROUP BY start_date, end_date
)
SELECT request_id, answers.* EXCLUDE (start_date, end_date)
FROM range_requests JOIN answers
  ON range_requests.start_date = answers.start_date
 AND range_requests.end_date IS NOT DISTINCT FROM answers.end_date
"""

DASHBOARD_STALENESS = f"""
WITH done AS (SELECT * FROM task_attempts WHERE state = 'success'),
visible AS (
    SELECT loads.run_date - 10 AS day, min(refreshes.ended_at) AS visible_at
    FROM done AS loads JOIN done AS refreshes ON refreshes.started_at >= loads.ended_at
    WHERE loads.task = 'ingest' AND refreshes.task = 'catalog' GROUP BY ALL
),
stored AS (SELECT event_date AS day, count(*) AS n, {SUM_FATALITIES} AS deaths FROM incidents GROUP BY ALL),
promised AS (
    SELECT request_id, requested_at, unnest(generate_series(
        greatest(start_date, DATE '2022-09-30'),
        least(end_date, (requested_at AT TIME ZONE 'UTC')::DATE - 11),
        INTERVAL 1 DAY
    ))::DATE AS day
    FROM range_requests WHERE start_date <= end_date
),
judged AS (
    SELECT request_id, day, n, deaths, (visible_at <= requested_at) IS NOT TRUE AS is_missing
    FROM promised LEFT JOIN visible USING (day) LEFT JOIN stored USING (day)
)
SELECT request_id, count(day) AS n_promised, count(*) FILTER (is_missing) AS n_missing,
       min(day) FILTER (is_missing) AS first_missing,
       coalesce(sum(n) FILTER (is_missing), 0)::BIGINT AS missing_rows,
       coalesce(sum(deaths) FILTER (is_missing), 0)::BIGINT AS missing_fatalities
FROM range_requests LEFT JOIN judged USING (request_id) GROUP BY request_id
"""
