"""DuckDB reference SQL for the `analysis` queries."""

from daybook.queries.dashboard_sql import SUM_FATALITIES

WEEKLY_TYPE_TREND = f"""
WITH weekly AS (
    SELECT date_trunc('week', event_date)::DATE AS week_start, admin1, event_type,
           count(*) AS n_rows, {SUM_FATALITIES} AS fatalities
    FROM incidents WHERE event_date IS NOT NULL GROUP BY ALL
)
SELECT this.*,
       this.n_rows / sum(this.n_rows) OVER (PARTITION BY this.week_start, this.admin1) AS share,
       this.n_rows - coalesce(last.n_rows, 0) AS change
FROM weekly AS this LEFT JOIN weekly AS last
  ON last.week_start = this.week_start - 7 AND last.admin1 IS NOT DISTINCT FROM this.admin1
 AND last.event_type IS NOT DISTINCT FROM this.event_type
"""

ROLLING_DAILY_TOTALS = f"""
WITH calendar AS (
    SELECT admin1, admin2,
           unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS day
    FROM incidents WHERE event_date IS NOT NULL GROUP BY admin1, admin2
),
daily AS (
    SELECT calendar.admin1, calendar.admin2, day AS event_date,
           count(incidents.event_date) AS n_rows, {SUM_FATALITIES} AS fatalities
    FROM calendar LEFT JOIN incidents
      ON incidents.event_date = day AND incidents.admin1 IS NOT DISTINCT FROM calendar.admin1
     AND incidents.admin2 IS NOT DISTINCT FROM calendar.admin2
    GROUP BY ALL
)
SELECT *, (sum(n_rows) OVER week)::BIGINT AS rows_7d,
       (sum(fatalities) OVER week)::BIGINT AS fatalities_7d,
       (sum(fatalities) OVER (PARTITION BY admin1, admin2 ORDER BY event_date))::BIGINT
           AS fatalities_to_date
FROM daily
WINDOW week AS (PARTITION BY admin1, admin2 ORDER BY event_date ROWS 6 PRECEDING)
"""

DAILY_SPIKE_ALERTS = """
WITH counts AS (
    SELECT admin1, event_date, count(DISTINCT data_id) AS n_events FROM incidents
    WHERE admin1 IS NOT NULL AND event_date IS NOT NULL AND data_id IS NOT NULL GROUP BY ALL
)
SELECT today.admin1, today.event_date, today.n_events,
       avg(coalesce(earlier.n_events, 0)) AS baseline
FROM counts AS today
JOIN (SELECT DISTINCT event_date AS day FROM counts)
  ON day BETWEEN today.event_date - 28 AND today.event_date - 1
LEFT JOIN counts AS earlier ON earlier.admin1 = today.admin1 AND earlier.event_date = day
GROUP BY today.admin1, today.event_date, today.n_events
HAVING count(*) >= 14 AND today.n_events >= 3
   AND today.n_events * count(*) > 3 * sum(coalesce(earlier.n_events, 0))
"""

LOCATION_EPISODES = f"""
WITH stepped AS (
    SELECT *, event_date - lag(event_date) OVER by_day AS step FROM incidents
    WHERE location IS NOT NULL AND event_date IS NOT NULL
    WINDOW by_day AS (PARTITION BY admin1, admin2, location ORDER BY event_date)
),
numbered AS (
    SELECT *, count(*) FILTER (step > 3) OVER by_day AS episode FROM stepped
    WINDOW by_day AS (PARTITION BY admin1, admin2, location ORDER BY event_date)
)
SELECT admin1, admin2, location, min(event_date) AS start_date, max(event_date) AS end_date,
       count(DISTINCT event_date)::INT AS active_days, count(*) AS n_rows, {SUM_FATALITIES} AS fatalities
FROM numbered GROUP BY admin1, admin2, location, episode
"""

PLACE_ROLLUP = f"""
SELECT (4 - bit_count(grouping(admin1, admin2, admin3, location)))::INT AS level,
       admin1, admin2, admin3, location, count(*) AS n_rows,
       count(DISTINCT data_id) + (count(*) > count(data_id))::INT AS n_events,
       count(DISTINCT event_date) AS n_days, {SUM_FATALITIES} AS fatalities
FROM incidents GROUP BY ROLLUP (admin1, admin2, admin3, location)
"""

TOP_LOCATIONS = f"""
WITH places AS (
    SELECT admin1, admin2, location, count(*) AS n_rows, {SUM_FATALITIES} AS fatalities
    FROM incidents WHERE admin1 IS NOT NULL AND location IS NOT NULL GROUP BY ALL
)
SELECT admin1,
       (row_number() OVER (
           PARTITION BY admin1 ORDER BY n_rows DESC, fatalities DESC, location, admin2 NULLS FIRST
       ))::INT AS rank,
       admin2, location, n_rows, fatalities,
       n_rows / sum(n_rows) OVER (PARTITION BY admin1) AS share
FROM places QUALIFY rank <= 5
"""

DEADLIEST_EVENTS = """
WITH tolls AS (
    SELECT date_trunc('month', event_date)::DATE AS month, * FROM incidents
    WHERE event_id_cnty IS NOT NULL AND event_date IS NOT NULL AND fatalities > 0
    QUALIFY row_number() OVER (
        PARTITION BY month, event_type, event_id_cnty ORDER BY fatalities DESC, event_date
    ) = 1
)
SELECT month, event_type,
       (row_number() OVER (
           PARTITION BY month, event_type ORDER BY fatalities DESC, event_date, event_id_cnty
       ))::INT AS rank,
       event_id_cnty, event_date, fatalities
FROM tolls QUALIFY rank <= 10
"""

WATCHLIST_COMPARISON = """
WITH labels AS (SELECT label, list(pattern) AS patterns FROM actor_watchlist GROUP BY label),
judged AS (
    SELECT event_date, label, fatalities,
           data_id IS NOT NULL
               AND len(list_filter(patterns, lambda pattern: contains(actor1, pattern))) > 0 AS hit
    FROM incidents, labels WHERE event_date IS NOT NULL
)
SELECT event_date, label, count(*) FILTER (hit) AS n_events,
       coalesce(sum(fatalities) FILTER (hit), 0)::BIGINT AS fatalities
FROM judged GROUP BY event_date, label
"""

ACTOR_PAIR_TOTALS = f"""
SELECT actor_a, actor_b, count(*) FILTER (actor1 = actor_a) AS a_initiated,
       count(*) FILTER (actor1 = actor_b) AS b_initiated, {SUM_FATALITIES} AS fatalities,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM (
    SELECT *, least(actor1, actor2) AS actor_a, greatest(actor1, actor2) AS actor_b
    FROM incidents WHERE actor1 <> actor2
)
GROUP BY actor_a, actor_b
"""

ACTOR_NETWORK_GROUPS = """
WITH RECURSIVE links AS (
    SELECT actor1 AS actor, actor2 AS partner FROM incidents WHERE actor1 <> actor2
    UNION SELECT actor2, actor1 FROM incidents WHERE actor1 <> actor2
),
actors AS (
    SELECT actor1 AS actor FROM incidents WHERE actor1 IS NOT NULL
    UNION SELECT actor2 FROM incidents WHERE actor2 IS NOT NULL
),
reached AS (
    SELECT actor, actor AS origin FROM actors
    WHERE NOT EXISTS (
        SELECT * FROM links WHERE links.actor = actors.actor AND partner < actors.actor
    )
    UNION
    SELECT partner, origin FROM reached JOIN links USING (actor) WHERE partner > origin
),
named AS (SELECT actor, min(origin) AS group_name FROM reached GROUP BY actor)
SELECT actor, group_name, count(*) OVER (PARTITION BY group_name) AS group_size,
       (SELECT count(*) FROM links WHERE links.actor = named.actor) AS n_partners
FROM named
"""

ACTOR_NETWORK_RANK = """
WITH RECURSIVE edges AS (
    SELECT actor1, actor2, count(*) AS weight FROM incidents WHERE actor1 <> actor2 GROUP BY ALL
),
actors AS (
    SELECT actor, sum(outgoing)::BIGINT AS out_weight, sum(incoming)::BIGINT AS in_weight,
           count(*) OVER () AS n
    FROM (
        SELECT actor1 AS actor, weight AS outgoing, 0 AS incoming FROM edges
        UNION ALL SELECT actor2, 0, weight FROM edges
    )
    GROUP BY actor
),
scores AS (
    SELECT 0 AS step, actor, 1 / n AS score FROM actors
    UNION ALL
    SELECT step + 1, actor,
           0.15 / n + 0.85 * (
               coalesce(received, 0)
               + coalesce(sum(score) FILTER (out_weight = 0) OVER (), 0) / n
           )
    FROM scores JOIN actors USING (actor)
    LEFT JOIN (
        SELECT actor2 AS actor, sum(score * weight / out_weight) AS received
        FROM scores JOIN actors USING (actor) JOIN edges ON actor1 = scores.actor GROUP BY actor2
    ) USING (actor)
    WHERE step < 20
)
SELECT actor, score, out_weight, in_weight FROM scores JOIN actors USING (actor) WHERE step = 20
"""

SOURCE_COVERAGE = f"""
WITH listed AS (
    SELECT admin1, fatalities,
           list_distinct(list_filter(
               list_transform(string_split(source, ';'), lambda piece: trim(piece, ' ')),
               lambda piece: piece <> ''
           )) AS outlets
    FROM incidents
)
SELECT outlet, count(*) AS n_rows, count(*) FILTER (len(outlets) = 1) AS n_sole,
       {SUM_FATALITIES} AS fatalities, count(DISTINCT admin1) AS n_provinces
FROM (SELECT *, unnest(outlets) AS outlet FROM listed) GROUP BY outlet
"""

NOTES_SEARCH = r"""
WITH worded AS (
    SELECT data_id, event_date, location,
           regexp_extract_all(
               translate(notes, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[\pL\pN]+'
           ) AS words,
           unnest(['power line', 'bridge', 'substation']) AS term
    FROM incidents
)
SELECT data_id, event_date, location, term,
       len(list_filter(
           words, lambda word, place: term IN (word, word || ' ' || words[place + 1])
       ))::INT AS n_hits
FROM worded WHERE n_hits > 0
"""
