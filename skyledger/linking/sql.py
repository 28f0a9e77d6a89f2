"""DuckDB SQL equivalents of the queries that join the position and schedule feeds."""

from skyledger.plans.sql import (
    FLIGHTS_CTE,
    HAS_VALID_COORDINATES,
    OUT_FLAG,
    REPORTS_CTE,
    seconds,
    tail,
)

MATCH_POSITIONS_TO_FLIGHTS = f"""WITH {FLIGHTS_CTE}, {REPORTS_CTE},
named AS (
    SELECT DISTINCT record_id, departure_airport_iata, scheduled_departure, scheduled_arrival,
           upper(replace(unnest([carrier.iata, carrier.icao]) || flight_number, ' ', '')) AS name
    FROM flights),
chosen AS (
    SELECT report_id, count(*) AS candidates,
           first(record_id ORDER BY departure_airport_iata IS DISTINCT FROM Origin,
                                    abs({seconds("scheduled_departure", "LastUpdate")}), record_id DESC) AS record_id
    FROM reports JOIN named ON name = upper(replace(Flight, ' ', ''))
    WHERE LastUpdate BETWEEN scheduled_departure - INTERVAL 1 HOUR AND scheduled_arrival + INTERVAL 6 HOUR
    GROUP BY report_id)
SELECT report_id, record_id, coalesce(candidates, 0) AS candidates FROM reports LEFT JOIN chosen USING (report_id)"""

FLIGHT_TRACKING_COVERAGE = f"""WITH {FLIGHTS_CTE}, {REPORTS_CTE},
heard AS (SELECT DISTINCT {tail("Registration")} AS mark, date_trunc('second', LastUpdate) AS t FROM reports),
fixes AS (
    SELECT record_id, tail, off_ground, on_ground, t,
           coalesce(lag(t) OVER (PARTITION BY record_id ORDER BY t), off_ground) AS earlier
    FROM flights LEFT JOIN heard ON mark = tail AND t BETWEEN off_ground AND on_ground
    WHERE tail IS NOT NULL AND off_ground < on_ground)
SELECT record_id, tail, {seconds("off_ground", "on_ground")}::BIGINT AS airborne_seconds, count(t) AS fixes,
       greatest(max({seconds("earlier", "t")}), {seconds("coalesce(max(t), off_ground)", "on_ground")})::BIGINT
           AS longest_gap_seconds
FROM fixes GROUP BY record_id, tail, off_ground, on_ground"""

POSITION_AT_DELAY_NOTICE = f"""WITH {FLIGHTS_CTE}, {REPORTS_CTE},
notices AS (
    SELECT record_id, updated_at AS notice_at, {tail("u.equipment.aircraftRegistrationNumber")} AS tail
    FROM timed_updates WHERE u.{OUT_FLAG} = 'Delayed'
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY updated_at, update_index) = 1),
fixes AS (SELECT *, {tail("Registration")} AS mark FROM reports WHERE {HAS_VALID_COORDINATES})
SELECT record_id, notice_at, report_id, LastUpdate AS last_update, Latitude AS latitude, Longitude AS longitude,
       Onground <> 0 AS onground
FROM notices LEFT JOIN fixes ON mark = tail AND LastUpdate <= notice_at
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY LastUpdate DESC, report_id) = 1"""

ETA_ACCURACY = f"""WITH {FLIGHTS_CTE}, {REPORTS_CTE},
matched AS (
    SELECT record_id, ETA - epoch(on_ground) AS miss, {seconds("LastUpdate", "on_ground")} AS to_go
    FROM reports r JOIN flights ON tail = {tail("r.Registration")} AND LastUpdate BETWEEN off_ground AND on_ground
    WHERE ETA > 0 QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY record_id DESC) = 1)
SELECT floor(to_go / 900)::BIGINT * 15 AS minutes_to_go, count(*) AS reports, count(DISTINCT record_id) AS flights,
       avg(miss) AS mean_error_seconds, avg(abs(miss)) AS mean_abs_error_seconds,
       count(*) FILTER (abs(miss) <= 300) AS within_5_minutes
FROM matched GROUP BY ALL"""
