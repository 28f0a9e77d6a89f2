"""DuckDB reference SQL for the graph queries. PageRank is validated against a linear solver instead."""

from skyledger.plans.sql import FLIGHTS_CTE, tail

FEWEST_LEGS = """WITH RECURSIVE
routes AS (
    SELECT DISTINCT departure.airport.iata AS a, arrival.airport.iata AS b FROM schedule_flights
    WHERE a <> '' AND b <> '' AND a <> b),
journeys(origin, destination, legs, first_stop) USING KEY (origin, destination) AS (
    SELECT a, b, 1, b FROM routes
    UNION ALL
    SELECT j.origin, b, min(j.legs) + 1, min(j.first_stop) FROM journeys j JOIN routes ON a = j.destination
    WHERE b <> j.origin
      AND NOT EXISTS (SELECT 1 FROM recurring.journeys k WHERE k.origin = j.origin AND k.destination = b)
    GROUP BY j.origin, b)
SELECT * FROM journeys"""

EARLIEST_ARRIVALS = f"""WITH RECURSIVE {FLIGHTS_CTE},
usable AS (
    SELECT departure_airport_iata AS a, arrival_airport_iata AS b, scheduled_departure, scheduled_arrival
    FROM flights WHERE a <> '' AND b <> '' AND scheduled_departure < scheduled_arrival),
home AS (SELECT a AS origin FROM usable GROUP BY a ORDER BY count(*) DESC, a LIMIT 1),
reached AS (
    SELECT origin, origin AS destination, TIMESTAMP '2024-02-12' - INTERVAL 45 MINUTE AS t FROM home
    UNION
    SELECT origin, b, min(scheduled_arrival) FROM reached JOIN usable ON a = destination
    WHERE scheduled_departure >= t + INTERVAL 45 MINUTE GROUP BY origin, b)
SELECT destination, origin, min(t) AS arrival_time FROM reached WHERE destination <> origin GROUP BY ALL"""

AIRCRAFT_IDENTITY_GROUPS = f"""WITH RECURSIVE
links AS (
    SELECT DISTINCT {tail("AircraftId")} AS aircraft_id, {tail("Registration")} AS mark
    FROM position_reports WHERE aircraft_id IS NOT NULL),
tied AS (
    SELECT aircraft_id, aircraft_id AS other FROM links
    UNION
    SELECT tied.aircraft_id, b.aircraft_id FROM tied JOIN links a ON a.aircraft_id = other JOIN links b USING (mark))
SELECT tied.aircraft_id, min(other) AS group_id, count(DISTINCT other) AS group_ids,
       count(DISTINCT mark) AS group_registrations
FROM tied JOIN links ON links.aircraft_id = other GROUP BY ALL"""
