"""DuckDB SQL definitions of the airport and fleet reports."""

from skyledger.plans.sql import (
    FLIGHT_KEY_SQL,
    FLIGHTS_CTE,
    IN_FLAG,
    OUT_FLAG,
    UPDATES_CTE,
    seconds,
    tail,
    parse_variation_sql,
)

EXPLODE_STATUS = f"""WITH {UPDATES_CTE}
SELECT record_id, update_index, carrier_iata, flight_number, departure_date, u.state AS state, updated_at,
       u.equipment.aircraftRegistrationNumber AS registration,
       u.{OUT_FLAG} AS out_gate_timeliness, u.{IN_FLAG} AS in_gate_timeliness,
       {parse_variation_sql("u.departure.actualTime.outGateVariation")} AS out_gate_seconds,
       {parse_variation_sql("u.arrival.actualTime.inGateVariation")} AS in_gate_seconds
FROM updates"""

LATEST_FLIGHT_STATUS = f"""WITH {FLIGHTS_CTE}
SELECT {FLIGHT_KEY_SQL}, record_id, coalesce(len(statusDetails), 0)::INTEGER AS updates, state, updated_at, registration,
       out_gate_timeliness, in_gate_timeliness, out_gate, off_ground, on_ground, in_gate
FROM flights"""

FLIGHT_OUTCOMES = f"""WITH {FLIGHTS_CTE}
SELECT carrier_iata, date_trunc('week', departure_date_local)::DATE AS week_start, count(*) AS flights,
       count(*) FILTER (state IN ('Landed', 'AtGate')) AS completed,
       count(*) FILTER (state = 'Cancelled') AS cancelled, count(*) FILTER (state = 'Diverted') AS diverted,
       count(updated_at) - completed - cancelled - diverted AS unfinished, count(*) - count(updated_at) AS no_status
FROM flights GROUP BY 1, 2"""

STATUS_TRANSITIONS = f"""WITH {FLIGHTS_CTE},
steps AS (
    SELECT record_id, lag(u.state) OVER w AS from_state, u.state AS to_state,
           {seconds("lag(updated_at) OVER w", "updated_at")} AS taken
    FROM timed_updates WHERE u.state IS NOT NULL
    WINDOW w AS (PARTITION BY record_id ORDER BY updated_at, update_index))
SELECT from_state, to_state, count(*) AS transitions, count(DISTINCT record_id) AS flights, avg(taken) AS mean_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS share
FROM steps WHERE from_state IS NOT NULL GROUP BY 1, 2"""

AIRPORT_TAXI_TIMES = f"""WITH {FLIGHTS_CTE},
taxis AS (
    SELECT departure_airport_iata AS airport_iata, 'out' AS direction, {seconds("out_gate", "off_ground")} AS taken
    FROM flights
    UNION ALL SELECT arrival_airport_iata, 'in', {seconds("on_ground", "in_gate")} FROM flights)
SELECT airport_iata, direction, count(*) AS flights, avg(taken) AS mean_seconds, median(taken) AS median_seconds,
       max(taken)::BIGINT AS max_seconds
FROM taxis WHERE airport_iata IS NOT NULL AND taken >= 0 GROUP BY ALL"""

AIRPORT_PEAK_MOVEMENTS = f"""WITH {FLIGHTS_CTE},
movements AS (
    SELECT departure_airport_iata AS airport_iata, scheduled_departure AS t, true AS leaves FROM flights
    UNION ALL SELECT arrival_airport_iata, scheduled_arrival, false FROM flights),
loaded AS (
    SELECT *, (SELECT count(*) FROM movements o
               WHERE o.airport_iata = m.airport_iata AND o.t >= m.t AND o.t < m.t + INTERVAL 60 MINUTE) AS n
    FROM movements m WHERE airport_iata IS NOT NULL AND t IS NOT NULL)
SELECT airport_iata, t::DATE AS movement_date, count(*) FILTER (leaves) AS departures,
       count(*) FILTER (NOT leaves) AS arrivals, max(n) AS peak_movements, first(t ORDER BY n DESC, t) AS peak_start
FROM loaded GROUP BY ALL"""

EQUIPMENT_SWAPS = f"""WITH {FLIGHTS_CTE},
tails AS (SELECT *, {tail("u.equipment.aircraftRegistrationNumber")} AS mark FROM timed_updates),
compared AS (
    SELECT record_id, list(mark ORDER BY updated_at, update_index) AS marks, marks[1] <> marks[-1] AS swapped
    FROM tails WHERE mark IS NOT NULL GROUP BY record_id HAVING count(*) >= 2)
SELECT carrier_iata, aircraftType.iata AS planned_type, count(*) AS comparable_flights,
       count(*) FILTER (swapped) AS swapped_flights, count(*) FILTER (swapped AND late_out > 0) AS delayed_swapped,
       count(*) FILTER (NOT swapped AND late_out > 0) AS delayed_kept
FROM flights JOIN compared USING (record_id) GROUP BY ALL"""

_ROTATIONS_CTE = """rotations AS (
    SELECT *, row_number() OVER (PARTITION BY tail ORDER BY out_gate, record_id) AS n
    FROM flights WHERE tail IS NOT NULL AND out_gate IS NOT NULL)"""

AIRCRAFT_TURNAROUNDS = f"""WITH {FLIGHTS_CTE}, {_ROTATIONS_CTE}
SELECT b.record_id AS outbound_record_id, a.record_id AS inbound_record_id, a.tail,
       b.departure_airport_iata AS airport_iata, {seconds("a.in_gate", "b.out_gate")}::BIGINT AS ground_seconds,
       a.in_gate_seconds AS inbound_delay_seconds, b.out_gate_seconds AS outbound_delay_seconds
FROM rotations a JOIN rotations b ON a.tail = b.tail AND a.n + 1 = b.n
WHERE a.arrival_airport_iata = b.departure_airport_iata AND a.in_gate <= b.out_gate"""

KNOCK_ON_DELAY_CHAINS = f"""WITH RECURSIVE {FLIGHTS_CTE}, {_ROTATIONS_CTE},
linked AS (
    SELECT b.*, a.record_id AS parent
    FROM rotations b LEFT JOIN rotations a ON a.tail = b.tail AND a.n + 1 = b.n AND b.out_gate_timeliness = 'Delayed'
         AND a.in_gate_timeliness = 'Delayed' AND a.arrival_airport_iata = b.departure_airport_iata),
chains AS (
    SELECT record_id, tail, record_id AS root_record_id, departure_airport_iata AS root_airport_iata, 0 AS depth
    FROM linked WHERE parent IS NULL
    UNION ALL
    SELECT linked.record_id, linked.tail, root_record_id, root_airport_iata, depth + 1
    FROM chains JOIN linked ON linked.parent = chains.record_id)
SELECT * FROM chains WHERE record_id IN (SELECT record_id FROM flights WHERE out_gate_timeliness = 'Delayed')"""

MISSED_CONNECTIONS = f"""WITH {FLIGHTS_CTE}
SELECT a.arrival_airport_iata AS airport_iata, a.carrier_iata, a.scheduled_arrival::DATE AS arrival_date,
       count(*) AS connections, count(b.out_gate - a.in_gate) AS measured,
       count(*) FILTER (b.out_gate < a.in_gate + INTERVAL 45 MINUTE) AS missed
FROM flights a JOIN flights b ON a.carrier_iata = b.carrier_iata AND a.arrival_airport_iata = b.departure_airport_iata
WHERE a.record_id <> b.record_id AND {seconds("a.scheduled_arrival", "b.scheduled_departure")} / 60 BETWEEN 45 AND 180
GROUP BY ALL"""
