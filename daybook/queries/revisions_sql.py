"""DuckDB reference SQL for the `revisions` queries."""

from daybook.queries.dashboard_sql import SUM_FATALITIES
from daybook.queries.feed_sql import EVENT_FIELDS, TYPED_RECORDS
from daybook.queries.loads_sql import QUARANTINE_BAD_RECORDS
from daybook.schema import EVENT_COLUMNS

LATEST_RECORDS = """
winners AS (
    SELECT * FROM typed WHERE event_id_cnty IS NOT NULL AND event_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id_cnty ORDER BY upload_date DESC NULLS LAST, record_id DESC
    ) = 1
)"""

_MERGED = f"""{TYPED_RECORDS}, {LATEST_RECORDS},
stored AS (
    SELECT event_id_cnty, max(upload_date) AS latest, true AS found FROM incidents GROUP BY ALL
),
changes AS (
    SELECT {EVENT_FIELDS}, CASE WHEN found THEN 'updated' ELSE 'inserted' END AS origin
    FROM winners LEFT JOIN stored USING (event_id_cnty)
    WHERE found IS NULL OR upload_date > latest OR (upload_date IS NOT NULL AND latest IS NULL)
),
merged AS (
    SELECT {EVENT_FIELDS}, 'kept' AS origin FROM incidents ANTI JOIN changes USING (event_id_cnty)
    UNION ALL SELECT * FROM changes
)"""

MERGE_REVISIONS = f"WITH {_MERGED} SELECT * FROM merged"

REFRESH_DAILY_SUMMARY = f"""
WITH {_MERGED}
SELECT event_date, event_type,
       count(*) FILTER (NOT later) AS rows_before, count(*) FILTER (later) AS rows_after,
       coalesce(sum(fatalities) FILTER (NOT later), 0)::BIGINT AS fatalities_before,
       coalesce(sum(fatalities) FILTER (later), 0)::BIGINT AS fatalities_after
FROM (
    SELECT event_date, event_type, fatalities, false AS later FROM incidents
    UNION ALL SELECT event_date, event_type, fatalities, true FROM merged
)
GROUP BY event_date, event_type
"""

# Recomputes a full table snapshot for each update and compares it with the previous snapshot.
WEEKLY_UPDATE_PUBLISH = f"""
WITH {TYPED_RECORDS},
quarantined AS ({QUARANTINE_BAD_RECORDS}),
sound AS (SELECT * FROM typed ANTI JOIN quarantined USING (record_id)),
updates AS (
    SELECT batch_date AS after, count(*) AS n_records,
           lag(batch_date, 1, DATE '0001-01-01') OVER (ORDER BY batch_date) AS previous
    FROM feed_records GROUP BY batch_date
),
moments AS (SELECT after FROM updates UNION SELECT previous FROM updates),
standing AS (
    SELECT after, sound.* FROM moments JOIN sound ON batch_date <= after
    WHERE NOT EXISTS (
        FROM incidents AS old
        WHERE old.event_id_cnty = sound.event_id_cnty AND old.upload_date >= sound.upload_date
    )
    QUALIFY row_number() OVER (
        PARTITION BY after, event_id_cnty ORDER BY upload_date DESC, batch_date, record_id DESC
    ) = 1
),
states AS MATERIALIZED (
    SELECT after, event_id_cnty, data_id, event_date, fatalities FROM standing
    UNION ALL
    SELECT after, event_id_cnty, data_id, event_date, fatalities
    FROM (FROM moments, incidents) ANTI JOIN standing USING (after, event_id_cnty)
),
touched AS (
    SELECT updates.after, event_id_cnty, states.event_date, states.after = previous AS was_there
    FROM standing JOIN updates USING (after) JOIN states USING (event_id_cnty)
    WHERE batch_date = updates.after AND states.after IN (previous, updates.after)
),
changes AS (
    SELECT after, count(DISTINCT event_id_cnty) AS n_changed,
           count(DISTINCT event_id_cnty) FILTER (was_there) AS n_updated,
           count(DISTINCT [event_date]) FILTER (event_id_cnty IS NOT NULL) AS n_days_changed
    FROM updates LEFT JOIN touched USING (after) GROUP BY after
),
levels AS (
    SELECT after, count(*) AS n_rows, count(DISTINCT [data_id]) FILTER (is_shown) AS n_ids,
           sum(fatalities) FILTER (is_shown) AS deaths
    FROM (SELECT *, event_date BETWEEN '2022-02-24' AND after - 11 AS is_shown FROM states)
    GROUP BY after
)
SELECT after AS batch_date, n_quarantined, n_changed - n_updated AS n_inserted, n_updated,
       n_records - n_quarantined - n_changed AS n_ignored, n_days_changed,
       coalesce(n_rows, 0) AS n_rows, coalesce(n_ids, 0) AS total_events,
       coalesce(deaths, 0)::BIGINT AS total_fatalities
FROM updates JOIN changes USING (after) LEFT JOIN levels USING (after),
     (SELECT count(*) AS n_quarantined FROM quarantined WHERE batch_date = updates.after)
"""

ROLLBACK_LOAD = f"""
WITH {TYPED_RECORDS},
late AS (SELECT {EVENT_FIELDS} FROM typed WHERE batch_date >= '2023-01-01'),
sound AS (
    SELECT {EVENT_FIELDS} FROM incidents
    UNION ALL SELECT {EVENT_FIELDS} FROM typed WHERE batch_date < '2023-01-01'
)
SELECT version, event_date, count(*) AS n_rows, count(DISTINCT data_id) AS n_ids,
       {SUM_FATALITIES} AS fatalities
FROM (
    SELECT 1 AS version, {EVENT_FIELDS} FROM incidents
    UNION ALL SELECT unnest([2, 4, 5]), * FROM sound
    UNION ALL SELECT 3, * FROM sound ANTI JOIN late USING (event_date)
    UNION ALL SELECT 3, * FROM late WHERE event_date IS NOT NULL
    UNION ALL SELECT 5, * FROM late
)
GROUP BY version, event_date
"""

_STANDARDIZED_COLUMNS = (
    "event_type",
    "sub_event_type",
    "actor1",
    "actor2",
    "assoc_actor_1",
    "assoc_actor_2",
)
_STANDARD_SPELLING_LOOKUP = """(
    SELECT standard FROM standards
    WHERE vocabulary = if('{0}' LIKE '%actor%', 'actors', '{0}') AND spelling = incidents.{0}
)""".format

STANDARDIZE_SPELLINGS = f"""
WITH counted AS (
    SELECT if(field LIKE '%actor%', 'actors', field) AS vocabulary, spelling, count(*) AS n
    FROM (UNPIVOT incidents ON {", ".join(_STANDARDIZED_COLUMNS)} INTO NAME field VALUE spelling) GROUP BY ALL
),
named AS (
    SELECT *, list_filter(string_split(
        translate(spelling, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' '
    ), lambda word: word <> '') AS words
    FROM counted
),
standards AS (
    SELECT vocabulary, spelling,
           first(spelling) OVER (PARTITION BY vocabulary, words ORDER BY -n, spelling) AS standard
    FROM named WHERE len(words) > 0
)
SELECT data_id, event_date, {", ".join(f"{_STANDARD_SPELLING_LOOKUP(column)} AS {column}" for column in _STANDARDIZED_COLUMNS)},
       {" + ".join(f"({_STANDARD_SPELLING_LOOKUP(column)} IS DISTINCT FROM incidents.{column})::INT" for column in _STANDARDIZED_COLUMNS)}
           AS n_changed
FROM incidents
"""

_DEDUP_ORDER_BY = ", ".join(
    f'"{name}" DESC NULLS LAST' for name in ("upload_date", *EVENT_COLUMNS)
)

DEDUPLICATE_EVENT_TABLE = f"""
SELECT {EVENT_FIELDS}, count(*) OVER (PARTITION BY event_id_cnty) AS n_copies
FROM incidents WHERE event_id_cnty IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id_cnty ORDER BY {_DEDUP_ORDER_BY}) = 1
UNION ALL
SELECT {EVENT_FIELDS}, count(*) FROM incidents WHERE event_id_cnty IS NULL GROUP BY ALL
"""

REVISION_HISTORY = f"""
WITH {TYPED_RECORDS},
versions AS (
    SELECT * FROM typed WHERE event_id_cnty IS NOT NULL AND upload_date IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY event_id_cnty, upload_date)
)
SELECT event_id_cnty, (row_number() OVER in_order)::INT AS version, record_id,
       upload_date AS valid_from, lead(upload_date) OVER in_order AS valid_to,
       event_date, event_type, fatalities,
       fatalities::BIGINT - lag(fatalities) OVER in_order AS fatalities_change
FROM versions WINDOW in_order AS (PARTITION BY event_id_cnty ORDER BY upload_date)
"""

TOTALS_AS_KNOWN = f"""
WITH {TYPED_RECORDS},
known AS (
    SELECT updates.batch_date, event_date, fatalities
    FROM (SELECT DISTINCT batch_date FROM feed_records) AS updates
    JOIN typed ON typed.batch_date <= updates.batch_date
    WHERE event_id_cnty IS NOT NULL AND event_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY updates.batch_date, event_id_cnty
        ORDER BY upload_date DESC NULLS LAST, record_id DESC
    ) = 1
)
SELECT batch_date, date_trunc('month', event_date)::DATE AS month, count(*) AS n_events,
       {SUM_FATALITIES} AS fatalities
FROM known GROUP BY ALL
"""

LATE_ARRIVAL_LOSS = f"""
WITH {TYPED_RECORDS},
first_records AS (
    SELECT *, (upload_date AT TIME ZONE 'UTC')::DATE - event_date AS delay FROM typed
    WHERE event_id_cnty IS NOT NULL AND event_date IS NOT NULL AND upload_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id_cnty ORDER BY upload_date, record_id) = 1
)
SELECT date_trunc('month', event_date)::DATE AS month, lag_days, count(*) AS n_events,
       count(*) FILTER (delay > lag_days) AS n_missed,
       coalesce(sum(fatalities) FILTER (delay > lag_days), 0)::BIGINT AS missed_fatalities
FROM (SELECT *, unnest([7, 8, 10, 11]) AS lag_days FROM first_records) GROUP BY ALL
"""

FEED_STORE_RECONCILIATION = f"""
WITH {TYPED_RECORDS},
stored AS (
    SELECT event_id_cnty, count(*) AS stored_rows, max(upload_date) AS stored_upload
    FROM incidents WHERE event_id_cnty IS NOT NULL GROUP BY ALL
),
feed AS (
    SELECT event_id_cnty, count(*) AS feed_rows, max(upload_date) AS feed_upload
    FROM typed WHERE event_id_cnty IS NOT NULL GROUP BY ALL
)
SELECT event_id_cnty,
       CASE WHEN stored.stored_rows IS NULL THEN 'feed_only'
            WHEN feed.feed_rows IS NULL THEN 'store_only'
            WHEN coalesce(feed_upload, '-infinity') > coalesce(stored_upload, '-infinity')
                THEN 'feed_newer'
            WHEN coalesce(feed_upload, '-infinity') < coalesce(stored_upload, '-infinity')
                THEN 'store_newer'
            ELSE 'same' END AS status,
       coalesce(stored.stored_rows, 0) AS stored_rows, coalesce(feed.feed_rows, 0) AS feed_rows,
       stored_upload, feed_upload
FROM stored FULL JOIN feed USING (event_id_cnty)
"""

DOUBLE_LOAD_AUDIT = f"""
WITH every_row AS (
    SELECT event_date, count(*) AS n_rows, {SUM_FATALITIES} AS deaths FROM incidents GROUP BY ALL
),
each_once AS (
    SELECT event_date, count(*) AS n_distinct, {SUM_FATALITIES} AS deaths, min(copies) AS min_copies
    FROM (SELECT *, count(*) AS copies FROM incidents GROUP BY ALL) GROUP BY ALL
)
SELECT every_row.event_date, n_rows, n_distinct, every_row.deaths AS fatalities,
       every_row.deaths - each_once.deaths AS excess_fatalities, min_copies
FROM every_row JOIN each_once ON every_row.event_date IS NOT DISTINCT FROM each_once.event_date
"""

COVERAGE_GAPS = """
WITH missing AS (
    SELECT day::DATE AS day, day::DATE - (row_number() OVER (ORDER BY day))::INT AS island
    FROM generate_series(DATE '2022-02-24', DATE '2023-01-09', INTERVAL 1 DAY) AS days(day)
    WHERE NOT EXISTS (SELECT * FROM incidents WHERE event_date = day::DATE)
),
gaps AS (
    SELECT min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS n_days
    FROM missing GROUP BY island
)
SELECT *, (SELECT count(*) FROM incidents WHERE event_date = gap_start - 1) AS rows_before,
       (SELECT count(*) FROM incidents WHERE event_date = gap_end + 1) AS rows_after
FROM gaps
"""

SUSPECTED_DOUBLE_REPORTS = """
SELECT event_date, admin1, location, event_type, notes, count(DISTINCT event_id_cnty) AS n_ids,
       min(event_id_cnty) AS first_event_id, max(event_id_cnty) AS last_event_id
FROM incidents WHERE event_id_cnty IS NOT NULL AND event_date IS NOT NULL AND notes IS NOT NULL
GROUP BY ALL HAVING n_ids >= 2
"""
