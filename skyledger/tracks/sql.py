"""DuckDB reference queries for the track analyses.

Simplification and repair are omitted because they have no single correct result.
"""

from skyledger.plans.sql import HAS_VALID_COORDINATES, POINTS_CTE, distance, seconds


def _build_steps_cte(condition: str = "true") -> str:
    """Build the ``track`` and ``steps`` CTEs.

    ``track`` numbers the points matching ``condition``; ``steps`` pairs each point ``b`` with its predecessor ``a``.
    """
    return f"""{POINTS_CTE},
track AS (
    SELECT *, row_number() OVER (PARTITION BY aircraft_id ORDER BY LastUpdate) AS n FROM points WHERE {condition}),
steps AS (
    SELECT b.aircraft_id, b.n, a, b, {seconds("a.LastUpdate", "b.LastUpdate")} AS gap, {distance("a", "b")} AS km
    FROM track b LEFT JOIN track a ON a.aircraft_id = b.aircraft_id AND a.n + 1 = b.n)"""


FLOWN_LEGS = f"""WITH {_build_steps_cte("Onground IS NOT NULL")},
marked AS (
    SELECT *, coalesce(a.Onground = 0 AND gap <= 3600, false) AS continues,
           count(*) FILTER (NOT continues) OVER w AS leg,
           coalesce(lead(b.Onground <> 0 AND gap <= 3600) OVER w, false) AS lands
    FROM steps WINDOW w AS (PARTITION BY aircraft_id ORDER BY n))
SELECT aircraft_id, min(b.LastUpdate) AS start_time, max(b.LastUpdate) AS end_time, count(*) AS points,
       max(b.Altitude) AS max_altitude, sum(if(continues, km, 0)) AS distance_km, bool_or(lands) AS landed
FROM marked WHERE b.Onground = 0 GROUP BY aircraft_id, leg"""

TAKEOFFS_AND_LANDINGS = f"""WITH {_build_steps_cte("Onground IS NOT NULL")},
movements AS (
    SELECT aircraft_id, b.LastUpdate AS movement_time, if(b.Onground = 0, 'takeoff', 'landing') AS kind,
           if(b.Onground = 0, a, b) AS ground
    FROM steps WHERE gap <= 900 AND (a.Onground = 0) <> (b.Onground = 0))
SELECT aircraft_id, movement_time, kind, airport_id, iata_code AS airport_iata, {distance("ground", "r")} AS distance_km
FROM movements LEFT JOIN (SELECT * FROM airport_register WHERE {HAS_VALID_COORDINATES}) r ON {distance("ground", "r")} <= 10
QUALIFY row_number() OVER (PARTITION BY aircraft_id, movement_time ORDER BY distance_km, airport_id) = 1"""

AIRCRAFT_DAILY_USAGE = f"""WITH {_build_steps_cte()},
days AS (SELECT *, unnest(list_distinct([a.LastUpdate::DATE, b.LastUpdate::DATE])) AS day FROM steps WHERE gap <= 900),
parts AS (
    SELECT *, {seconds("greatest(a.LastUpdate, day::TIMESTAMP)", "least(b.LastUpdate, day + INTERVAL 1 DAY)")} AS s
    FROM days)
SELECT aircraft_id, day AS usage_date, sum(if(a.Onground = 0, s, 0)) AS airborne_seconds,
       sum(if(a.Onground <> 0, s, 0)) AS ground_seconds, sum(if(a.Onground IS NULL, s, 0)) AS unknown_seconds
FROM parts GROUP BY 1, 2 HAVING sum(s) > 0"""

HOLDING_PATTERNS = f"""WITH {_build_steps_cte("Track BETWEEN 0 AND 360")},
turns AS (
    SELECT *, b.Track - a.Track AS change,
           CASE WHEN change > 180 THEN change - 360 WHEN change <= -180 THEN change + 360 ELSE change END AS turn,
           if(a.Onground = 0 AND b.Onground = 0 AND gap <= 120 AND abs(turn) >= 10, sign(turn), 0) AS side
    FROM steps),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY aircraft_id, side ORDER BY n) AS run FROM turns WHERE side <> 0)
SELECT aircraft_id, min(a.LastUpdate) AS start_time, max(b.LastUpdate) AS end_time,
       if(side > 0, 'right', 'left') AS direction, abs(sum(turn))::BIGINT AS degrees_turned,
       first(a.Destination ORDER BY n) AS destination
FROM runs GROUP BY aircraft_id, side, run HAVING degrees_turned >= 360"""

IMPOSSIBLE_JUMPS = f"""WITH {_build_steps_cte()}
SELECT b.report_id AS report_id, a.report_id AS previous_report_id, aircraft_id, km AS distance_km,
       gap AS gap_seconds, km / gap * 3600 AS speed_kmh
FROM steps WHERE km > 10 AND speed_kmh > 1500"""

CONFLICTING_POSITIONS = f"""WITH {POINTS_CTE}
SELECT aircraft_id, LastUpdate AS last_update, count(DISTINCT (r.Latitude, r.Longitude)) AS places,
       count(*) AS reports, min(r.report_id) AS first_report_id, max({distance("p", "r")}) AS spread_km
FROM located r JOIN points p USING (aircraft_id, LastUpdate) GROUP BY 1, 2 HAVING places > 1"""

RESAMPLE_TRACKS = f"""WITH {_build_steps_cte()},
ticks AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 5 MINUTE, a.LastUpdate) + INTERVAL 5 MINUTE, b.LastUpdate,
                           INTERVAL 5 MINUTE)) AS grid_time
    FROM steps WHERE gap <= 900),
shares AS (
    SELECT *, {seconds("a.LastUpdate", "grid_time")} / gap AS share, b.Longitude - a.Longitude AS east FROM ticks),
grid AS (
    SELECT aircraft_id, grid_time, a.Latitude + share * (b.Latitude - a.Latitude) AS latitude,
           a.Longitude + share * if(abs(east) > 180, east - 360.0 * sign(east), east) AS longitude,
           a.Altitude + share * (b.Altitude::DOUBLE - a.Altitude) AS altitude, true AS interpolated
    FROM shares
    UNION ALL
    SELECT aircraft_id, LastUpdate, Latitude, Longitude, Altitude, false
    FROM points WHERE epoch_us(LastUpdate) % 300000000 = 0)
SELECT * REPLACE (longitude - 360 * floor((longitude + 180) / 360) AS longitude) FROM grid"""
