"""DuckDB batch queries that compute each streaming job's final result from the full input tables."""

from skyledger.plans.sql import (
    DELAY_SUMS,
    FLIGHT_KEY_SQL,
    FLIGHTS_CTE,
    IN_FLAG,
    OUT_FLAG,
    RECORDS_CTE,
    REPORTS_CTE,
    UPDATES_CTE,
    seconds,
)
from skyledger.sources.sql import FILE_REPORTS_CTE

_TIMELY_CTE = f"{REPORTS_CTE}, timely AS (FROM reports WHERE LastUpdate BETWEEN received_at - INTERVAL 1 HOUR AND received_at)"

STREAM_POSITION_FILES = f"""WITH {FILE_REPORTS_CTE}
SELECT date_trunc('hour', LastUpdate) AS report_hour, count(*) AS stored_rows, count(DISTINCT AircraftId) AS aircraft,
       count(*) FILTER (Onground <> 0) AS ground_rows
FROM file_reports GROUP BY ALL"""

STREAM_UNIQUE_POSITIONS = f"""WITH {_TIMELY_CTE}
SELECT DISTINCT AircraftId AS aircraft_id, LastUpdate AS last_update, Latitude AS latitude, Longitude AS longitude,
       Altitude AS altitude
FROM timely"""

STREAM_INBOUND_TRAFFIC = f"""WITH {_TIMELY_CTE}
SELECT Destination AS destination, time_bucket(INTERVAL 15 MINUTE, LastUpdate) - to_minutes(back) AS window_start,
       count(*) AS reports, count(DISTINCT AircraftId) AS aircraft
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM timely)
WHERE Onground = 0 AND AircraftId <> '' AND Destination <> '' GROUP BY ALL"""

STREAM_EMERGENCY_EPISODES = f"""WITH {_TIMELY_CTE},
calls AS (
    SELECT *, LastUpdate > lag(LastUpdate) OVER w + INTERVAL 15 MINUTE AS opens
    FROM timely WHERE AircraftId IS NOT NULL AND Squawk IN (7500, 7600, 7700)
    WINDOW w AS (PARTITION BY AircraftId, Squawk ORDER BY LastUpdate)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY AircraftId, Squawk ORDER BY LastUpdate) AS episode FROM calls)
SELECT AircraftId AS aircraft_id, Squawk AS squawk, min(LastUpdate) AS start_time, max(LastUpdate) AS end_time,
       count(*) AS reports, min(Altitude) AS min_altitude
FROM numbered GROUP BY AircraftId, Squawk, episode"""

STREAM_OUT_OF_ORDER_REPORTS = f"""WITH {REPORTS_CTE},
assessed AS (
    SELECT *, {seconds("LastUpdate", "max(LastUpdate) OVER (PARTITION BY AircraftId ORDER BY report_id)")} AS behind
    FROM reports WHERE AircraftId IS NOT NULL AND LastUpdate <= received_at)
SELECT AircraftId AS aircraft_id, count(*) AS reports, count(*) FILTER (behind > 0) AS out_of_order,
       max(behind) AS max_behind_seconds, max(LastUpdate) AS newest_update
FROM assessed GROUP BY ALL"""

STREAM_DELAY_COUNTS = f"""WITH {RECORDS_CTE}
SELECT departure_date, {DELAY_SUMS} FROM (SELECT DISTINCT * FROM records) WHERE late_out + late_in > 0 GROUP BY ALL"""

STREAM_FLIGHT_BOARD = f"""WITH {FLIGHTS_CTE}
SELECT {FLIGHT_KEY_SQL}, record_id, updated_at, u.state AS state, u.{OUT_FLAG} AS out_gate_timeliness,
       u.{IN_FLAG} AS in_gate_timeliness
FROM updates SEMI JOIN flights USING ({FLIGHT_KEY_SQL}) WHERE updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {FLIGHT_KEY_SQL} ORDER BY updated_at DESC, record_id DESC, update_index DESC) = 1"""

STREAM_DELAYED_FLIGHT_POSITIONS = f"""WITH {UPDATES_CTE}, {REPORTS_CTE},
alerts AS (
    SELECT record_id, last(u.equipment.aircraftRegistrationNumber ORDER BY update_index) AS mark
    FROM updates WHERE 'Delayed' IN (u.{OUT_FLAG}, u.{IN_FLAG}) GROUP BY record_id)
SELECT DISTINCT record_id, report_id, mark AS registration, LastUpdate AS last_update, Latitude AS latitude,
       Longitude AS longitude
FROM alerts JOIN records USING (record_id) JOIN reports ON Registration = mark
WHERE mark <> '' AND abs({seconds("records.received_at", "reports.received_at")}) <= 1800"""
