"""DuckDB SQL equivalents of the load's output. Serial ids are omitted because their values are arbitrary."""

from skyledger.loads.targets import TARGETS
from skyledger.plans.sql import (
    POSITION_COLUMNS,
    RECORDS_CTE,
    REPORTS_CTE,
    date,
    build_records_cte,
)
from skyledger.sources.sql import FILE_RECORDS_CTE, FILE_REPORTS_CTE, documents

# The "records" and "deliveries" CTEs, built from either the raw files or the decoded tables.
_RAW_CTES = f"WITH {FILE_RECORDS_CTE}, {build_records_cte('file_records')}, {FILE_REPORTS_CTE}, deliveries AS (FROM file_reports)"
_DECODED_CTES = f"WITH {RECORDS_CTE}, {REPORTS_CTE}"

_INPUT_ROWS_SQL = {
    "delayed_flights": f"""
        SELECT {date("text")} AS departure_date, coalesce(d.n, 0)::BIGINT AS departure_delay_count,
               coalesce(a.n, 0)::BIGINT AS arrival_delay_count
        FROM (SELECT departure.date.utc AS text, sum(late_out) AS n FROM records GROUP BY 1 HAVING n > 0) d
        FULL JOIN (SELECT departure.date.utc AS text, sum(late_in) AS n FROM records GROUP BY 1 HAVING n > 0) a
        USING (text)""",
    "airports": """
        SELECT DISTINCT departure.airport.iata AS iata_code, departure.airport.icao AS icao_code,
               departure.airport.faa AS faa_code
        FROM records""",
    "airlines": "SELECT DISTINCT carrier.iata AS iata_code, carrier.icao AS icao_code FROM records",
    "flights": """
        SELECT carrier_iata, flight_number, departure_airport_iata, departure_date_local, departure_time_local,
               arrival_airport_iata, arrival_date_local, arrival_time_local
        FROM records""",
    "aircraft_positions": f"SELECT {POSITION_COLUMNS} FROM deliveries",
}
_OVERFLOW_PREDICATES = {
    "delayed_flights": "false",
    "airports": "greatest(length(iata_code), length(icao_code), length(faa_code)) > 16",
    "airlines": "greatest(length(iata_code), length(icao_code)) > 16",
    "flights": "greatest(length(carrier_iata), length(departure_airport_iata), length(arrival_airport_iata)) > 10",
    "aircraft_positions": """length(aircraft_id) > 50 OR greatest(length(registration), length(callsign)) > 20
        OR greatest(length(type), length(origin), length(destination), length(flight)) > 10""",
}
_STORED_ROWS_SQL = {
    name: f"SELECT * FROM ({query}) WHERE ({_OVERFLOW_PREDICATES[name]}) IS NOT TRUE"
    for name, query in _INPUT_ROWS_SQL.items()
}
_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) FILTER (({_OVERFLOW_PREDICATES[name]}) IS NOT TRUE) AS stored_rows,
               count(*) - stored_rows AS refused_rows
        FROM ({query})"""
    for name, query in _INPUT_ROWS_SQL.items()
)

PROCESS_FEEDS = f"{_RAW_CTES} {_ROW_COUNTS_SQL}"

_ALWAYS_NULL_COLUMNS = (
    "name",
    "city",
    "country",
    "airports.latitude",
    "airports.longitude",
)


def _build_column_profile_sql(table: str, column: str, is_id: bool) -> str:
    value_sql = (
        "NULL::INTEGER"
        if column in _ALWAYS_NULL_COLUMNS or f"{table}.{column}" in _ALWAYS_NULL_COLUMNS
        else column
    )
    non_null_count, distinct_count = (
        ("count(*)", "count(*)")
        if is_id
        else (f"count({value_sql})", f"count(DISTINCT {value_sql})")
    )
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS stored_rows,
                      {non_null_count} AS filled_values, {distinct_count} AS distinct_values FROM stored_{table}"""


LOAD_PREPARED_DATABASE = ", ".join(
    [
        _RAW_CTES,
        *(
            f"stored_{name} AS MATERIALIZED ({query})"
            for name, query in _STORED_ROWS_SQL.items()
        ),
    ]
) + " UNION ALL ".join(
    _build_column_profile_sql(target.name, column, column == target.id_column)
    for target in TARGETS
    for column in filter(None, [target.id_column, *target.columns])
)

RESUME_STOPPED_RUN = f"""{_RAW_CTES}
SELECT table_name, if(table_name IN ('flights', 'aircraft_positions'), 'restart', 'first') AS finished_in, stored_rows,
       if(table_name = 'delayed_flights', NULL, stored_rows) AS distinct_ids
FROM ({_ROW_COUNTS_SQL})"""

SHARED_SCHEDULE_SCAN = f"""{_RAW_CTES}
SELECT table_name, stored_rows + refused_rows AS offered_rows
FROM ({_ROW_COUNTS_SQL}) WHERE table_name <> 'aircraft_positions'"""

LOAD_DELAYED_FLIGHTS = f"{_RAW_CTES} {_STORED_ROWS_SQL['delayed_flights']}"
LOAD_AIRPORTS = f"{_RAW_CTES} {_STORED_ROWS_SQL['airports']}"
LOAD_AIRLINES = f"{_RAW_CTES} {_STORED_ROWS_SQL['airlines']}"
LOAD_FLIGHTS = f"{_RAW_CTES} {_STORED_ROWS_SQL['flights']}"
LOAD_AIRCRAFT_POSITIONS = f"{_RAW_CTES} {_STORED_ROWS_SQL['aircraft_positions']}"
READ_DELAY_RESULTS = (
    f"{LOAD_DELAYED_FLIGHTS} UNION ALL {_STORED_ROWS_SQL['delayed_flights']}"
)

WRITE_DELAYED_FLIGHTS = f"{_DECODED_CTES} {_STORED_ROWS_SQL['delayed_flights']}"
WRITE_AIRPORTS = f"{_DECODED_CTES} {_STORED_ROWS_SQL['airports']}"
WRITE_AIRLINES = f"{_DECODED_CTES} {_STORED_ROWS_SQL['airlines']}"
WRITE_FLIGHTS = f"{_DECODED_CTES} {_STORED_ROWS_SQL['flights']}"
WRITE_POSITIONS = f"{_DECODED_CTES} {_STORED_ROWS_SQL['aircraft_positions']}"

AIRPORTS = f"{_DECODED_CTES} {_INPUT_ROWS_SQL['airports']}"
AIRLINES = f"{_DECODED_CTES} {_INPUT_ROWS_SQL['airlines']}"
FLIGHTS = f"{_DECODED_CTES} {_INPUT_ROWS_SQL['flights']}"
AIRCRAFT_POSITIONS = f"{_DECODED_CTES} {_INPUT_ROWS_SQL['aircraft_positions']}"
PREVIEW_DELAYS = f"{WRITE_DELAYED_FLIGHTS} ORDER BY 1 NULLS LAST, 2, 3 LIMIT 20"

PARSE_DATES = f"{_DECODED_CTES} SELECT record_id, departure_date, departure_date_local, arrival_date_local FROM records"
PARSE_CLOCK_TIMES = f"{_DECODED_CTES} SELECT record_id, departure_time_local, arrival_time_local FROM records"
GROUND_FLAG = "SELECT report_id, Onground AS flag, Onground <> 0 AS onground FROM position_reports"

EPOCH_TO_TIMESTAMP = f"""WITH {FILE_REPORTS_CTE}
SELECT file_id, LastUpdate AS epoch_seconds, try(to_timestamp(LastUpdate)::TIMESTAMP) AS last_update FROM raw_reports"""

SCAN_POSITIONS_JSON = (
    f"WITH {FILE_REPORTS_CTE} SELECT * EXCLUDE (file_id) FROM file_reports"
)

UNWRAP_SCHEDULE = f"""WITH {FILE_RECORDS_CTE}
SELECT file_id, record_index, flightNumber AS flight_number, carrier.iata AS carrier_iata,
       serviceSuffix AS service_suffix, sequenceNumber AS sequence_number, flightType AS flight_type,
       elapsedTime AS elapsed_time, aircraftType.iata AS aircraft_type_iata, serviceType.iata AS service_type_iata,
       departure.terminal AS departure_terminal, departure.date.utc AS departure_date_utc,
       departure.time.utc AS departure_time_utc, arrival.terminal AS arrival_terminal,
       arrival.date.utc AS arrival_date_utc, arrival.time.utc AS arrival_time_utc,
       len(statusDetails)::INTEGER AS updates
FROM file_records"""

SCAN_SCHEDULE_JSON = UNWRAP_SCHEDULE

LOAD_NEW_FILES_ONLY = f"""WITH
assessed AS (
    SELECT *, min(file_id) OVER (PARTITION BY body) AS original,
           CASE WHEN json_type(doc, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'unusable'
                WHEN original < file_id THEN 'repeat' ELSE 'loaded' END AS action
    FROM {documents("schedule_files")})
SELECT file_id, action, if(action = 'repeat', original, NULL) AS same_as,
       if(action = 'loaded', json_array_length(doc, '$.data'), 0)::BIGINT AS flights_stored
FROM assessed"""
