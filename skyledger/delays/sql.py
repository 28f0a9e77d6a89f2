"""DuckDB reference SQL for the delay reports."""

from skyledger.plans.sql import DELAY_SUMS, FLIGHTS_CTE, IN_FLAG, OUT_FLAG, RECORDS_CTE

DELAYED_FLIGHTS = f"""WITH {RECORDS_CTE}
SELECT departure_date, {DELAY_SUMS} FROM records WHERE late_out + late_in > 0 GROUP BY ALL"""

_UPDATES_BY_DATE_TEXT = "SELECT departure.date.utc AS departure_date, unnest(statusDetails) AS u FROM schedule_flights"

LATE_DEPARTURES = f"SELECT departure_date FROM ({_UPDATES_BY_DATE_TEXT}) WHERE u.{OUT_FLAG} = 'Delayed'"

LATE_ARRIVALS = f"SELECT departure_date FROM ({_UPDATES_BY_DATE_TEXT}) WHERE u.{IN_FLAG} = 'Delayed'"

DEPARTURE_DELAY_COUNTS = (
    f"SELECT *, count(*) AS departure_delay_count FROM ({LATE_DEPARTURES}) GROUP BY ALL"
)

ARRIVAL_DELAY_COUNTS = (
    f"SELECT *, count(*) AS arrival_delay_count FROM ({LATE_ARRIVALS}) GROUP BY ALL"
)

DELAY_COUNTS_JOINED = f"""
SELECT * FROM ({DEPARTURE_DELAY_COUNTS}) FULL JOIN ({ARRIVAL_DELAY_COUNTS}) USING (departure_date)"""

FILL_MISSING_COUNTS = f"""
SELECT departure_date, coalesce(departure_delay_count, 0) AS departure_delay_count,
       coalesce(arrival_delay_count, 0) AS arrival_delay_count
FROM ({DELAY_COUNTS_JOINED})"""

DISTINCT_DELAYED_FLIGHTS = f"""WITH {FLIGHTS_CTE}
SELECT departure_date, count(*) AS flights, count(*) FILTER (late_out > 0) AS delayed_departures,
       count(*) FILTER (late_in > 0) AS delayed_arrivals, count(*) FILTER (late_out + late_in > 0) AS delayed_either,
       delayed_either / count(*) AS delayed_share
FROM flights GROUP BY departure_date"""

DELAYS_BY_LOCAL_HOUR = f"""WITH {FLIGHTS_CTE}
SELECT departure_airport_iata AS airport_iata, isodow(departure_date_local)::INTEGER AS weekday,
       left(departure_time_local, 2)::INTEGER AS local_hour, count(*) AS flights,
       count(*) FILTER (late_out > 0) AS delayed_flights, avg(sign(late_out)) AS delayed_share,
       any_value(overall) AS airport_share
FROM (SELECT *, avg(sign(late_out)) OVER (PARTITION BY departure_airport_iata) AS overall FROM flights)
GROUP BY ALL"""

ROLLING_DELAY_TREND = f"""WITH {FLIGHTS_CTE},
spans AS (
    SELECT d.*, d.departure_date - f.departure_date AS age, sign(f.late_out) AS late
    FROM (SELECT DISTINCT carrier_iata, departure_date FROM flights) d JOIN flights f USING (carrier_iata))
SELECT carrier_iata, departure_date, count(*) FILTER (age = 0) AS flights, count(*) FILTER (age < 7) AS flights_7d,
       count(*) FILTER (age < 7 AND late = 1) AS delayed_7d, avg(late) FILTER (age < 7) AS share_7d,
       avg(late) FILTER (age >= 7) AS previous_share_7d
FROM spans WHERE age BETWEEN 0 AND 13 GROUP BY ALL"""

AIRPORT_DISRUPTION_SPELLS = f"""WITH {FLIGHTS_CTE},
bad AS (
    SELECT departure_airport_iata AS airport_iata, departure_date_local AS day, count(*) AS n,
           count(*) FILTER (late_out > 0) AS late
    FROM flights GROUP BY ALL HAVING late >= n / 2),
marked AS (
    SELECT *, lag(day) OVER (PARTITION BY airport_iata ORDER BY day) IS DISTINCT FROM day - 1 AS opens FROM bad),
spells AS (
    SELECT *, max(day) FILTER (opens) OVER (PARTITION BY airport_iata ORDER BY day) AS first_date FROM marked)
SELECT airport_iata, first_date, max(day) AS last_date, count(*)::INTEGER AS days, sum(n)::BIGINT AS flights,
       sum(late)::BIGINT AS delayed_flights
FROM spells GROUP BY ALL"""

CARRIER_PUNCTUALITY = f"""WITH {FLIGHTS_CTE},
carriers AS (
    SELECT carrier_iata, count(*) AS rated_flights, count(*) FILTER (in_gate_timeliness = 'Delayed') AS late_flights,
           late_flights / rated_flights AS late_share, avg(in_gate_seconds) AS mean_delay_seconds
    FROM flights WHERE in_gate_timeliness IS NOT NULL GROUP BY carrier_iata)
SELECT carrier_iata,
       (SELECT name FROM airline_register WHERE iata_code = carrier_iata ORDER BY airline_id LIMIT 1) AS carrier_name,
       * EXCLUDE (carrier_iata), (rank() OVER (ORDER BY late_share))::INTEGER AS punctuality_rank
FROM carriers"""

AIRPORT_DELAY_ROLLUP = f"""WITH {FLIGHTS_CTE},
placed AS (
    SELECT (SELECT country FROM airport_register WHERE iata_code = departure_airport_iata
            ORDER BY airport_id LIMIT 1) AS country,
           departure_airport_iata AS airport_iata, late_out, late_in, carrier_iata
    FROM flights)
SELECT ['airport', 'country', 'total'][1 + grouping(country) + grouping(airport_iata)] AS scope, country, airport_iata,
       count(*) AS flights, count(*) FILTER (late_out > 0) AS delayed_departures,
       count(*) FILTER (late_in > 0) AS delayed_arrivals, count(DISTINCT carrier_iata) AS carriers
FROM placed GROUP BY ROLLUP (country, airport_iata)"""

ROUTE_DELAY_PERCENTILES = f"""WITH {FLIGHTS_CTE},
routes AS (
    SELECT departure_airport_iata AS origin, arrival_airport_iata AS destination, count(*) AS n,
           list(in_gate_seconds ORDER BY in_gate_seconds) AS delays
    FROM flights WHERE arrival_airport_iata IS NOT NULL AND in_gate_seconds IS NOT NULL GROUP BY ALL)
SELECT origin, destination, n AS flights, delays[(n * 50 + 99) // 100] AS p50_seconds,
       delays[(n * 90 + 99) // 100] AS p90_seconds, delays[(n * 99 + 99) // 100] AS p99_seconds,
       delays[n] AS max_seconds
FROM routes"""

MOST_DELAYED_SERVICES = f"""WITH {FLIGHTS_CTE},
services AS (
    SELECT departure_airport_iata AS airport_iata, carrier_iata, flight_number, count(*) AS flights,
           count(*) FILTER (out_gate_timeliness = 'Delayed') AS late_flights,
           (sum(out_gate_seconds) FILTER (out_gate_timeliness = 'Delayed' AND out_gate_seconds > 0))::BIGINT
               AS lost_seconds
    FROM flights GROUP BY ALL)
SELECT airport_iata, (row_number() OVER worst_first)::INTEGER AS place, * EXCLUDE (airport_iata)
FROM services WHERE lost_seconds > 0
WINDOW worst_first AS (PARTITION BY airport_iata ORDER BY lost_seconds DESC, carrier_iata, flight_number)
QUALIFY place <= 5"""

TIMELINESS_DISAGREEMENTS = f"""WITH {FLIGHTS_CTE}
SELECT 'departure' AS direction, {OUT_FLAG} AS record_flag, out_gate_timeliness AS last_flag,
       late_out > 0 AS ever_delayed, count(*) AS flights
FROM flights GROUP BY ALL
UNION ALL SELECT 'arrival', {IN_FLAG}, in_gate_timeliness, late_in > 0, count(*) FROM flights GROUP BY ALL"""
