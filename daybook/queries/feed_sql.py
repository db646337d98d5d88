"""DuckDB reference SQL for the `feed` queries, plus SQL fragments shared across query modules."""

from daybook.schema import EVENT_COLUMNS, FEED_FIELDS

INT_FIELDS = (
    "fatalities",
    "geo_precision",
    "time_precision",
    "inter1",
    "inter2",
    "interaction",
)


def _day(field: str) -> str:
    return rf"""CASE WHEN regexp_full_match({field}, '\d{{4}}-\d\d-\d\d') AND {field} >= '0001'
        THEN try_cast({field} AS DATE) END"""


def _parse_number_sql(field: str, pattern: str, sql_type: str, suffix: str = "") -> str:
    extracted = rf"""regexp_extract("{field}", '^\s*({pattern}){suffix}\s*$', 1)"""
    return f"try_cast({extracted} AS {sql_type})"


def _parse_finite_sql(field: str) -> str:
    value = _parse_number_sql(field, r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", "DOUBLE")
    return f"CASE WHEN isfinite({value}) THEN {value} END"


_SECONDS = _parse_number_sql("timestamp", r"[+-]?\d+", "BIGINT")

# Type conversion expression for each non-string feed field.
FIELD_CONVERSIONS = {
    "event_date": _day("event_date"),
    "timestamp": f"""CASE WHEN {_SECONDS} BETWEEN 0 AND 253402300799
        THEN make_timestamptz({_SECONDS} * 1000000) END""",
    "year": f"""coalesce({_parse_number_sql("year", r"\d\d\d\d", "INT")}, year({_day('"year"')})::INT)""",
    **{
        field: _parse_number_sql(field, r"[+-]?\d+", "INT", r"(\.\d*)?")
        for field in INT_FIELDS
    },
    "latitude": _parse_finite_sql("latitude"),
    "longitude": _parse_finite_sql("longitude"),
}

RAW_FIELDS = ", ".join(f'"{field}"' for field in FEED_FIELDS)
EVENT_FIELDS = ", ".join(f'"{column}"' for column in EVENT_COLUMNS)
TYPED_FIELDS = ", ".join(
    f"""{FIELD_CONVERSIONS.get(field, f"nullif({field}, '')")} AS "{column}" """
    for field, column in zip(FEED_FIELDS, EVENT_COLUMNS, strict=True)
)

TYPED_RECORDS = (
    f"typed AS (SELECT record_id, batch_date, {TYPED_FIELDS} FROM feed_records)"
)

RESPONSES_WITH_COUNTS = """
sized AS MATERIALIZED (
    SELECT * EXCLUDE (items),
           CASE WHEN len(list_filter(items, lambda item: json_type(item) <> 'OBJECT')) = 0
                THEN items END AS records,
           len(records)::INT AS n_records
    FROM (
        SELECT *, CASE WHEN json_type(CASE WHEN json_valid(body) THEN body END, '$.data') = 'ARRAY'
                       THEN json_extract(body, '$.data[*]') END AS items
        FROM feed_pages
    )
)"""

_EXTRACTED_FIELDS = ", ".join(
    f"""record ->> '{field}' AS "{field}" """ for field in FEED_FIELDS
)

PAGE_RECORDS = f"""{RESPONSES_WITH_COUNTS},
raw_page_records AS (
    SELECT response_id, request_date, position::INT AS position, record, {_EXTRACTED_FIELDS}
    FROM (
        SELECT response_id, request_date, unnest(records) AS record,
               generate_subscripts(records, 1) AS position
        FROM sized
    )
),
page_records AS (
    SELECT response_id, request_date, position, {TYPED_FIELDS} FROM raw_page_records
)"""

# Paginates through each request sequentially, like a client. Requires `sized` and WITH RECURSIVE.
REQUESTED_PAGES = """
newest AS (
    SELECT feed_id, iso, request_date, page, response_id, n_records FROM sized
    QUALIFY response_id = max(response_id) OVER (PARTITION BY feed_id, iso, request_date, page)
),
wanted AS (
    SELECT DISTINCT feed_id, iso, request_date, 1 AS page FROM feed_pages
    UNION ALL
    SELECT feed_id, iso, request_date, page + 1
    FROM wanted JOIN newest USING (feed_id, iso, request_date, page)
    WHERE n_records >= 500
),
asked AS (SELECT * FROM wanted LEFT JOIN newest USING (feed_id, iso, request_date, page))"""

FEED_SCAN = f"""
WITH RECURSIVE {RESPONSES_WITH_COUNTS}, {REQUESTED_PAGES}
SELECT feed_id, request_date, page, response_id, n_records,
       CASE WHEN n_records IS NULL THEN 'failed' WHEN n_records >= 500 THEN 'full' ELSE 'last' END
           AS outcome
FROM asked
WHERE iso = 804 AND request_date BETWEEN '2022-09-30' AND '2023-01-31'
"""

FEED_PAGINATE = f"""
WITH RECURSIVE {RESPONSES_WITH_COUNTS}, {REQUESTED_PAGES},
answered AS (SELECT feed_id, iso, request_date, count(*) AS n FROM feed_pages GROUP BY ALL)
SELECT feed_id, iso, request_date, bool_and(n_records IS NOT NULL) AS complete,
       min(page) FILTER (n_records IS NULL) AS needed_page, count(n_records)::INT AS n_pages,
       coalesce(sum(n_records), 0)::BIGINT AS n_records, any_value(n) AS n_responses
FROM asked JOIN answered USING (feed_id, iso, request_date)
GROUP BY feed_id, iso, request_date
"""

PAGE_STATUS = f"""
WITH {RESPONSES_WITH_COUNTS}
SELECT response_id, request_date, page, n_records,
       CASE WHEN n_records IS NULL THEN 'unusable' WHEN n_records = 0 THEN 'empty'
            WHEN n_records < 500 THEN 'partial' ELSE 'full' END AS state
FROM sized
"""

UNUSABLE_RESPONSES = rf"""
WITH {RESPONSES_WITH_COUNTS}
SELECT response_id, request_date, page, http_status,
       CASE WHEN body IS NULL THEN 'no answer'
            WHEN regexp_full_match(body, '\s*') THEN 'blank body'
            WHEN NOT regexp_matches(body, '^\s*\{{') THEN 'not a JSON object'
            WHEN NOT json_valid(body) THEN 'broken JSON'
            ELSE 'no record array' END AS problem
FROM sized WHERE n_records IS NULL
"""

FEED_FAULT_ALERTS = rf"""
WITH {RESPONSES_WITH_COUNTS},
dated AS (
    SELECT *, (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_date,
           count(*) OVER (PARTITION BY fetch_date) AS n_fetched,
           CASE WHEN json_valid(body) THEN body END AS value,
           max(response_id) FILTER (n_records IS NOT NULL)
               OVER (PARTITION BY feed_id, iso, request_date, page) AS last_good
    FROM sized
),
faults AS (
    SELECT *, CASE WHEN http_status IS NULL AND body IS NULL THEN 'timeout'
        WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
        WHEN body IS NULL OR regexp_full_match(body, '[ \t\n\r]*') THEN 'empty_body'
        WHEN value IS NULL AND regexp_matches(body, '^[ \t\n\r]*\{{') THEN 'cut_off'
        WHEN json_type(value, '$.error') <> 'NULL' THEN 'feed_error'
        WHEN value IS NULL THEN 'not_json'
        WHEN json_type(value) = 'OBJECT' AND coalesce(json_type(value, '$.data'), 'NULL') = 'NULL'
            THEN 'data_missing'
        ELSE 'wrong_shape' END AS problem
    FROM dated WHERE n_records IS NULL
)
SELECT fetch_date, problem,
       if(problem IN ('not_json', 'data_missing', 'wrong_shape'), 'format', 'outage') AS cause,
       count(*) AS n_responses, count(DISTINCT feed_id) AS n_feeds,
       min(response_id) AS first_response_id,
       count(*) FILTER (last_good IS NULL OR last_good < response_id) AS n_unresolved,
       count(*) / any_value(n_fetched) AS share
FROM faults GROUP BY fetch_date, problem
"""

ENVELOPE_UNNEST = f"""
WITH {PAGE_RECORDS} SELECT response_id, position, {RAW_FIELDS} FROM raw_page_records
"""

FEED_FIELD_CENSUS = f"""
WITH {PAGE_RECORDS},
sent AS (SELECT request_date, record, unnest(json_keys(record)) AS field FROM raw_page_records)
SELECT field, count(*) AS n_records,
       count(*) FILTER (coalesce(record ->> field, '') = '') AS n_blank,
       (SELECT count(*) FROM raw_page_records) - count(*) AS n_absent,
       min(request_date) AS first_date, max(request_date) AS last_date,
       field IN {FEED_FIELDS} AS known
FROM sent GROUP BY field
"""

NORMALIZE_EVENTS = f"WITH {TYPED_RECORDS} SELECT * EXCLUDE (batch_date) FROM typed"

_CONVERSION_CHECKS = " UNION ALL ".join(
    f"""SELECT batch_date, '{field}' AS field, "{field}" AS raw, ({value}) IS NOT NULL AS valid
        FROM feed_records"""
    for field, value in FIELD_CONVERSIONS.items()
)

CONVERSION_LOSS_PROFILE = f"""
SELECT batch_date, field, count(*) FILTER (raw IS NULL OR raw = '') AS n_missing,
       count(*) FILTER (raw <> '' AND NOT valid) AS n_invalid, count(*) FILTER (valid) AS n_valid,
       min(raw) FILTER (raw <> '' AND NOT valid) AS example
FROM ({_CONVERSION_CHECKS}) GROUP BY batch_date, field
"""
