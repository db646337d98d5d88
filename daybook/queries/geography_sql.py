"""DuckDB reference SQL for the `geography` queries, except `map_sample`, which is random."""

from daybook.queries.dashboard_sql import SUM_FATALITIES

_VALID_COORDINATE_EVENTS = """(
    SELECT * FROM incidents WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)"""

_POINTS = f"""points AS (
    SELECT latitude, longitude, count(*) AS n_rows, {SUM_FATALITIES} AS fatalities,
           bool_or(geo_precision = 1) AS is_site
    FROM {_VALID_COORDINATE_EVENTS} GROUP BY latitude, longitude
)"""

MAP_TILE_TOTALS = f"""
SELECT zoom, tile_x, tile_y, event_type, count(*) AS n_rows, {SUM_FATALITIES} AS fatalities,
       avg(latitude) AS latitude, avg(longitude) AS longitude
FROM (
    SELECT *, floor((longitude + 180) / 360 * 2 ** zoom)::INT AS tile_x,
           floor(
               (1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2 * 2 ** zoom
           )::INT AS tile_y
    FROM (
        SELECT *, unnest([6, 9, 12]) AS zoom FROM incidents
        WHERE latitude BETWEEN -85 AND 85 AND longitude >= -180 AND longitude < 180
    )
)
GROUP BY zoom, tile_x, tile_y, event_type
"""

NEARBY_EVENT_TOTALS = f"""
WITH {_POINTS}
SELECT site.latitude, site.longitude, site.n_rows AS n_here, sum(other.n_rows)::BIGINT AS n_near,
       sum(other.fatalities)::BIGINT AS fatalities
FROM points AS site JOIN points AS other
  ON other.latitude BETWEEN site.latitude - 0.1 AND site.latitude + 0.1
WHERE site.is_site AND 2 * 6371 * asin(least(1, sqrt(
    sin(radians(other.latitude - site.latitude) / 2) ** 2
    + cos(radians(site.latitude)) * cos(radians(other.latitude))
      * sin(radians(other.longitude - site.longitude) / 2) ** 2
))) <= 10
GROUP BY site.latitude, site.longitude, site.n_rows
"""

HOTSPOT_CLUSTERS = f"""
WITH RECURSIVE cells AS (
    SELECT row_number() OVER (ORDER BY event_date, cell_y, cell_x) AS cell, * FROM (
        SELECT event_date, floor(latitude * 10)::INT AS cell_y,
               floor(longitude * 10)::INT AS cell_x,
               count(*) AS n_rows, {SUM_FATALITIES} AS fatalities
        FROM {_VALID_COORDINATE_EVENTS} WHERE event_date IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
    )
),
touching AS (
    SELECT one.cell, other.cell AS neighbour
    FROM (SELECT *, unnest([-1, 0, 1]) AS step FROM cells) AS one JOIN cells AS other
      ON other.event_date = one.event_date + step
     AND abs(other.cell_y - one.cell_y) <= 1 AND abs(other.cell_x - one.cell_x) <= 1
),
reached AS (
    SELECT cell, cell AS origin FROM touching GROUP BY cell HAVING min(neighbour) = cell
    UNION
    SELECT neighbour, origin FROM reached JOIN touching USING (cell) WHERE neighbour > origin
)
SELECT arg_min(event_date, cell) AS start_date, arg_min(cell_y, cell) AS cell_y,
       arg_min(cell_x, cell) AS cell_x, max(event_date) AS end_date, count(*) AS n_cells,
       sum(n_rows)::BIGINT AS n_rows, {SUM_FATALITIES} AS fatalities
FROM cells JOIN (SELECT cell, min(origin) AS cluster FROM reached GROUP BY cell) USING (cell)
GROUP BY cluster
"""

ACTIVITY_CENTRES = f"""
WITH RECURSIVE {_POINTS},
centres AS (
    SELECT 0 AS step,
           (row_number() OVER (ORDER BY points.n_rows DESC, latitude, longitude))::INT AS centre,
           latitude, longitude, 0::BIGINT AS n_rows, 0::BIGINT AS fatalities
    FROM points QUALIFY centre <= 8
    UNION ALL
    SELECT step + 1, centre, coalesce(moved.latitude, centres.latitude),
           coalesce(moved.longitude, centres.longitude), coalesce(moved.n_rows, 0),
           coalesce(moved.fatalities, 0)
    FROM centres LEFT JOIN (
        SELECT centre, sum(latitude * n_rows) / sum(n_rows) AS latitude,
               sum(longitude * n_rows) / sum(n_rows) AS longitude,
               sum(n_rows)::BIGINT AS n_rows, {SUM_FATALITIES} AS fatalities
        FROM (
            SELECT points.*, centre FROM points, centres
            QUALIFY row_number() OVER (
                PARTITION BY points.latitude, points.longitude
                ORDER BY (points.latitude - centres.latitude) ** 2
                         + (points.longitude - centres.longitude) ** 2, centre
            ) = 1
        )
        GROUP BY centre
    ) AS moved USING (centre)
    WHERE step < 10
)
SELECT * EXCLUDE (step) FROM centres WHERE step = 10
"""

REPAIR_MAP_POSITIONS = f"""
WITH usual AS (
    SELECT iso, admin1, admin2, location, latitude, longitude
    FROM {_VALID_COORDINATE_EVENTS} WHERE location IS NOT NULL
    GROUP BY iso, admin1, admin2, location, latitude, longitude
    QUALIFY 1 = row_number() OVER (
        PARTITION BY iso, admin1, admin2, location ORDER BY count(*) DESC, latitude, longitude
    )
),
judged AS (
    SELECT *, latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AS given FROM incidents
)
SELECT data_id, event_date, own.location,
       CASE WHEN given THEN own.latitude ELSE usual.latitude END AS latitude,
       CASE WHEN given THEN own.longitude ELSE usual.longitude END AS longitude,
       CASE WHEN given THEN 'given' WHEN usual.location IS NULL THEN 'none' ELSE 'place' END
           AS origin,
       CASE WHEN given AND usual.location IS NOT NULL THEN 2 * 6371 * asin(least(1, sqrt(
           sin(radians(usual.latitude - own.latitude) / 2) ** 2
           + cos(radians(own.latitude)) * cos(radians(usual.latitude))
             * sin(radians(usual.longitude - own.longitude) / 2) ** 2
       ))) END AS offset_km
FROM judged AS own LEFT JOIN usual
  ON own.location = usual.location AND own.iso IS NOT DISTINCT FROM usual.iso
 AND own.admin1 IS NOT DISTINCT FROM usual.admin1 AND own.admin2 IS NOT DISTINCT FROM usual.admin2
"""

# Computes great-circle distance from the chord length between unit vectors.
DISTANCE_TO_FIGHTING = f"""
WITH placed AS (
    SELECT *, cos(radians(latitude)) * cos(radians(longitude)) AS x,
           cos(radians(latitude)) * sin(radians(longitude)) AS y, sin(radians(latitude)) AS z
    FROM {_VALID_COORDINATE_EVENTS} WHERE event_date IS NOT NULL
)
SELECT data_id, event_date, event_type, latitude, longitude, fatalities, (
    SELECT min(2 * 6371 * asin(least(1, sqrt(
        (battle.x - harm.x) ** 2 + (battle.y - harm.y) ** 2 + (battle.z - harm.z) ** 2
    ) / 2)))
    FROM placed AS battle
    WHERE battle.event_type = 'Battles' AND harm.event_date - battle.event_date BETWEEN 0 AND 6
) AS distance_km
FROM placed AS harm
WHERE event_type IN ('Explosions/Remote violence', 'Violence against civilians')
"""
