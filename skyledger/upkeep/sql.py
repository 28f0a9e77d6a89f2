"""DuckDB reference queries for the maintenance jobs' output tables. Arbitrary surrogate ids are omitted."""

from skyledger.plans.sql import (
    DELAY_SUMS,
    FLIGHT_KEY_SQL,
    FLIGHTS_CTE,
    POSITION_COLUMNS,
    RECORDS_CTE,
    REPORTS_CTE,
)

ASSIGN_ROW_IDS = f"""WITH {REPORTS_CTE}
SELECT report_id, if(received_at < TIMESTAMP '2024-03-01', 1, 2) AS run_number FROM deliveries"""

DEDUPE_POSITIONS = f"WITH {REPORTS_CTE} SELECT min(report_id) AS report_id, {POSITION_COLUMNS} FROM reports GROUP BY ALL"

ARCHIVE_POSITIONS_BY_DAY = f"""WITH {REPORTS_CTE}
SELECT LastUpdate::DATE AS report_date, count(*) AS reports, count(DISTINCT AircraftId) AS aircraft,
       count(*) FILTER (received_at::DATE > LastUpdate::DATE) AS late_reports, max(received_at) AS last_received
FROM reports GROUP BY ALL"""

UPSERT_FLIGHTS = f"""WITH {FLIGHTS_CTE},
firsts AS (SELECT {FLIGHT_KEY_SQL}, min(record_id) AS first_record_id FROM records GROUP BY ALL)
SELECT {FLIGHT_KEY_SQL}, departure_time_local, arrival_airport_iata, arrival_date_local, arrival_time_local,
       first_record_id, record_id AS last_record_id
FROM flights JOIN firsts USING ({FLIGHT_KEY_SQL})"""

SCHEDULE_CHANGE_HISTORY = f"""WITH {FLIGHTS_CTE},
plans AS (
    SELECT DISTINCT {FLIGHT_KEY_SQL}, record_id, received_at,
           [departure.time.local, departure.terminal, arrival.airport.iata, aircraftType.iata] AS texts
    FROM records SEMI JOIN flights USING ({FLIGHT_KEY_SQL})),
versions AS (
    SELECT * FROM plans QUALIFY texts IS DISTINCT FROM lag(texts) OVER (PARTITION BY {FLIGHT_KEY_SQL} ORDER BY record_id))
SELECT {FLIGHT_KEY_SQL}, (row_number() OVER w)::INTEGER AS version_number, texts[1] AS departure_time_local,
       texts[2] AS departure_terminal, texts[3] AS arrival_airport_iata, texts[4] AS aircraft_type_iata,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY {FLIGHT_KEY_SQL} ORDER BY record_id)"""

LINK_FLIGHTS_TO_REGISTERS = f"""WITH {FLIGHTS_CTE},
airports AS (SELECT * FROM airport_register QUALIFY airport_id = min(airport_id) OVER (PARTITION BY iata_code))
SELECT record_id, l.airline_id, l.name AS airline_name, d.airport_id AS departure_airport_id,
       d.country AS departure_country, a.airport_id AS arrival_airport_id, a.country AS arrival_country,
       d.country <> a.country AS international
FROM flights LEFT JOIN airline_register l ON l.iata_code = carrier_iata
             LEFT JOIN airports d ON d.iata_code = departure_airport_iata
             LEFT JOIN airports a ON a.iata_code = arrival_airport_iata
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY (l.icao_code = carrier.icao) IS NOT TRUE, airline_id) = 1"""


def _most_frequent_code_sql(code_type: str) -> str:
    return f"""(SELECT e.{code_type} FROM ends WHERE e.iata = codes.iata_code AND e.{code_type} IS NOT NULL
                GROUP BY e.{code_type} ORDER BY count(*) DESC, e.{code_type} LIMIT 1)"""


MERGE_AIRPORTS = f"""WITH
ends AS (SELECT unnest([departure.airport, arrival.airport]) AS e FROM (SELECT DISTINCT * FROM schedule_flights)),
kept AS (SELECT * FROM airport_register QUALIFY airport_id = min(airport_id) OVER (PARTITION BY iata_code)),
codes AS (SELECT iata_code FROM kept UNION SELECT e.iata FROM ends)
SELECT codes.iata_code, airport_id AS kept_id, coalesce(icao_code, {_most_frequent_code_sql("icao")}) AS icao_code,
       coalesce(faa_code, {_most_frequent_code_sql("faa")}) AS faa_code, name, country,
       (SELECT count(*) FROM ends WHERE e.iata = codes.iata_code) AS mentions
FROM codes LEFT JOIN kept USING (iata_code) WHERE codes.iata_code IS NOT NULL"""

MERGE_AIRLINES = f"""WITH {RECORDS_CTE},
seen AS (
    SELECT carrier.iata AS iata, carrier.icao AS icao, min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM records GROUP BY ALL),
kept AS (SELECT * FROM airline_register QUALIFY airline_id = min(airline_id) OVER (PARTITION BY iata_code, icao_code))
SELECT coalesce(iata, kept.iata_code) AS iata_code, coalesce(icao, kept.icao_code) AS icao_code,
       if(airline_id IS NULL, 'new', if(first_seen IS NULL, 'register_only', 'both')) AS presence,
       airline_id AS kept_id, name, first_seen, last_seen
FROM kept FULL JOIN seen ON iata IS NOT DISTINCT FROM kept.iata_code AND icao IS NOT DISTINCT FROM kept.icao_code
WHERE coalesce(iata, icao, kept.iata_code, kept.icao_code) IS NOT NULL"""

PUBLISH_DELAYS_TO_DATABASE = f"""WITH {RECORDS_CTE}
SELECT departure_date, carrier_iata, {DELAY_SUMS} FROM records WHERE late_out + late_in > 0 GROUP BY ALL"""
