"""DuckDB reference queries for the data quality checks."""

from skyledger.plans.sql import (
    HAS_VALID_COORDINATES,
    REPORTS_CTE,
    clock,
    date,
    scheduled_time_sql,
)
from skyledger.schemas import FLIGHT_RECORD, POSITION_REPORT
from skyledger.sources.sql import documents

_COLUMN_LIMITS = {
    ("aircraft_positions", "position_reports", "report_id"): {
        "aircraft_id": ("AircraftId", 50),
        **{name: (name, 20) for name in ("registration", "callsign")},
        **{name: (name, 10) for name in ("type", "origin", "destination", "flight")},
    },
    ("flights", "schedule_flights", "record_id"): {
        path.replace(".", "_"): (path, 10)
        for path in ("carrier.iata", "departure.airport.iata", "arrival.airport.iata")
    },
    ("airports", "schedule_flights", "record_id"): {
        f"{code}_code": (f"departure.airport.{code}", 16)
        for code in ("iata", "icao", "faa")
    },
    ("airlines", "schedule_flights", "record_id"): {
        f"{code}_code": (f"carrier.{code}", 16) for code in ("iata", "icao")
    },
}

CHECK_COLUMN_LIMITS = " UNION ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {source_id} AS source_id,
               length({field})::INTEGER AS actual_length, {max_length} AS max_length
        FROM {source} WHERE actual_length > max_length"""
    for (table, source, source_id), columns in _COLUMN_LIMITS.items()
    for column, (field, max_length) in columns.items()
)

_FILES_CTE = f"""files AS (
    SELECT 'positions' AS feed, *, doc AS items FROM {documents("position_files")}
    UNION ALL SELECT 'schedule', *, doc -> '$.data' FROM {documents("schedule_files")})"""

VALIDATE_FEED_FILES = rf"""WITH {_FILES_CTE},
counted AS (SELECT *, if(json_type(items) = 'ARRAY', json_array_length(items)::BIGINT, NULL) AS records FROM files)
SELECT feed, file_id,
       CASE WHEN regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') THEN 'empty' WHEN doc IS NULL THEN 'malformed'
            WHEN records IS NULL THEN 'wrong_shape' WHEN records = 0 THEN 'no_records' ELSE 'ok' END AS verdict,
       records, coalesce(strlen(body), 0) AS body_bytes
FROM counted"""

FEED_SCHEMA_DRIFT = f"""WITH {_FILES_CTE},
elements AS (SELECT feed, file_id, unnest(json_extract(items, '$[*]')) AS item FROM files),
fields AS (SELECT *, unnest(json_keys(item)) AS field_name FROM elements),
typed AS (SELECT *, json_type(item, '/' || field_name) AS json_kind FROM fields)
SELECT feed, field_name,
       CASE WHEN json_kind LIKE '%INT' THEN 'integer' WHEN json_kind = 'DOUBLE' THEN 'decimal'
            WHEN json_kind = 'VARCHAR' THEN 'string' ELSE lower(json_kind) END AS kind,
       list_contains(if(feed = 'positions', {POSITION_REPORT.names}, {FLIGHT_RECORD.names}), field_name) AS declared,
       count(*) AS records, count(DISTINCT file_id) AS files, min(file_id) AS first_file_id
FROM typed GROUP BY ALL"""

UNREADABLE_SCHEDULE_VALUES = " UNION ALL ".join(
    f"""SELECT '{path}' AS field_path, {path} AS raw_value, count(*) AS occurrences, min(record_id) AS first_record_id
        FROM schedule_flights WHERE {path} IS NOT NULL AND {parse(path)} IS NULL GROUP BY ALL"""
    for part, parse in (("date", date), ("time", clock))
    for path in [
        f"{endpoint}.{part}.{zone}"
        for endpoint in ("departure", "arrival")
        for zone in ("local", "utc")
    ]
)

SCHEDULE_TIME_MISMATCHES = f"""
SELECT DISTINCT record_id, date_diff('minute', {scheduled_time_sql("departure")}, {scheduled_time_sql("arrival")}) AS utc_minutes,
       elapsedTime AS elapsed_minutes,
       date_diff('minute', {scheduled_time_sql("departure")}, {scheduled_time_sql("departure", "local")}) AS departure_offset,
       date_diff('minute', {scheduled_time_sql("arrival")}, {scheduled_time_sql("arrival", "local")}) AS arrival_offset,
       coalesce(utc_minutes <= 0, false) AS bad_order, coalesce(utc_minutes <> elapsed_minutes, false) AS bad_duration,
       least(departure_offset, arrival_offset, 0) < -720 OR greatest(departure_offset, arrival_offset, 0) > 840
           AS bad_offset
FROM schedule_flights WHERE bad_order OR bad_duration OR bad_offset"""

QUARANTINE_POSITIONS = f"""
SELECT report_id, concat_ws(',',
    if(regexp_full_match(coalesce(AircraftId, ''), ' *'), 'aircraft', NULL),
    if(LastUpdate IS NULL OR LastUpdate > received_at, 'time', NULL),
    if(({HAS_VALID_COORDINATES}) IS NOT TRUE OR (Latitude = 0 AND Longitude = 0), 'place', NULL),
    if(Track NOT BETWEEN 0 AND 360, 'track', NULL),
    if(Speed < 0, 'speed', NULL),
    if(NOT regexp_full_match(Squawk::VARCHAR, '[0-7]{{1,4}}'), 'squawk', NULL)) AS reasons
FROM position_reports WHERE reasons <> ''"""

PROFILE_POSITION_FEED = f"WITH {REPORTS_CTE} " + " UNION ALL ".join(
    f"""SELECT received_at::DATE AS received_date, '{name}' AS field_name, count(*) AS total_rows,
               count(*) - count({name}) AS null_values,
               count(*) FILTER (regexp_full_match({name}::VARCHAR, ' *')) AS blank_values,
               count(DISTINCT {name}) AS distinct_values
        FROM deliveries GROUP BY ALL"""
    for name in POSITION_REPORT.names
)
