"""DuckDB reference queries for the traffic views.

Sketch-based views are omitted because they have no single correct result.
"""

from skyledger.plans.sql import HAS_VALID_COORDINATES, POINTS_CTE, REPORTS_CTE, distance

LATEST_AIRCRAFT_POSITION = f"""WITH {POINTS_CTE}
SELECT aircraft_id, report_id, LastUpdate AS last_update, Latitude AS latitude, Longitude AS longitude,
       Altitude AS altitude, Speed AS speed, Flight AS flight, Onground <> 0 AS onground
FROM located WHERE LastUpdate <= received_at
QUALIFY row_number() OVER (PARTITION BY aircraft_id ORDER BY LastUpdate DESC, report_id) = 1"""

NEAREST_AIRPORT = f"""WITH {REPORTS_CTE},
nearest AS (
    SELECT report_id, airport_id, iata_code AS airport_iata, {distance("r", "a")} AS distance_km
    FROM (SELECT * FROM reports WHERE {HAS_VALID_COORDINATES}) r JOIN (SELECT * FROM airport_register WHERE {HAS_VALID_COORDINATES}) a
      ON a.latitude BETWEEN r.Latitude - 1 AND r.Latitude + 1
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY distance_km, airport_id) = 1 AND distance_km <= 100)
SELECT report_id, airport_id, airport_iata, distance_km FROM reports LEFT JOIN nearest USING (report_id)"""

TRAFFIC_DENSITY_GRID = f"""WITH {REPORTS_CTE}
SELECT cell_degrees, floor(Latitude / cell_degrees)::INTEGER AS lat_cell,
       floor(if(Longitude = 180, -180, Longitude) / cell_degrees)::INTEGER AS lon_cell,
       count(*) AS reports, count(DISTINCT AircraftId) AS aircraft, avg(Altitude) AS mean_altitude
FROM (SELECT *, unnest([0.25, 1, 4]::DOUBLE[]) AS cell_degrees FROM reports WHERE Onground = 0 AND {HAS_VALID_COORDINATES})
GROUP BY ALL"""

CLOSE_ENCOUNTERS = f"""WITH {POINTS_CTE},
airborne AS (SELECT * FROM points WHERE Onground = 0),
pairs AS (
    SELECT a.aircraft_id AS aircraft_a, b.aircraft_id AS aircraft_b, least(a.LastUpdate, b.LastUpdate) AS t,
           {distance("a", "b")} AS km
    FROM airborne a JOIN airborne b
      ON b.LastUpdate BETWEEN a.LastUpdate - INTERVAL 30 SECOND AND a.LastUpdate + INTERVAL 30 SECOND
    WHERE if(abs(a.Altitude::BIGINT - b.Altitude) < 1000, a.aircraft_id < b.aircraft_id, false))
SELECT aircraft_a, aircraft_b, t::DATE AS encounter_date, count(*) AS close_pairs, min(t) AS first_time,
       min(km) AS min_distance_km
FROM pairs WHERE km <= 9.26 GROUP BY ALL"""

RECEIVER_CONTRIBUTION = f"""WITH {REPORTS_CTE},
heard AS (
    SELECT *, count(DISTINCT RadarId) OVER w AS receivers, min(report_id) OVER w AS first_id
    FROM reports WHERE RadarId IS NOT NULL AND AircraftId IS NOT NULL AND LastUpdate IS NOT NULL
    WINDOW w AS (PARTITION BY AircraftId, LastUpdate))
SELECT RadarId AS radar_id, count(*) AS reports, count(DISTINCT AircraftId) AS aircraft,
       count(DISTINCT (AircraftId, LastUpdate)) AS sightings,
       count(DISTINCT (AircraftId, LastUpdate)) FILTER (receivers = 1) AS sole_sightings,
       count(*) FILTER (report_id = first_id) AS first_sightings
FROM heard GROUP BY ALL"""

FREQUENT_ROUTES = """
SELECT Origin AS origin, Destination AS destination, count(*) AS estimated_reports,
       (sum(count(*)) OVER ())::BIGINT AS total_reports
FROM position_reports WHERE Origin <> '' AND Destination <> ''
GROUP BY 1, 2 QUALIFY estimated_reports * 200 >= total_reports"""
