"""Shared pieces of the DuckDB SQL that states what the queries return.

Each package's ``sql`` module says the same as its jobs in the plainest way, with whole-key windows
and all pairs where those are plainest. It serves as a specification and for cross-checks on small
data, with the tables as views under their names and the session's time zone set to UTC.
"""

FLIGHT_KEY_SQL = (
    "carrier_iata, flight_number, departure_airport_iata, departure_date_local"
)
OUT_FLAG = "departure.actualTime.outGateTimeliness"
IN_FLAG = "arrival.actualTime.inGateTimeliness"
HAS_VALID_COORDINATES = "Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180"


def date(text: str) -> str:
    """A feed date, or null."""
    form = r" *\d{4}(-\d{1,2})? *| *\d{4}-\d{1,2}-\d{1,2}([ T](?s:.*))?"
    parts = (
        rf"string_split(regexp_extract({text}, '\d{{4}}(-\d\d?)*') || '-1-1', '-')[1:3]"
    )
    return f"""(CASE WHEN regexp_full_match({text}, '{form}') AND trim({text}) NOT LIKE '0000%'
                     THEN try_cast(array_to_string({parts}, '-') AS DATE) END)"""


def clock(text: str) -> str:
    """A feed time of day as ``HH:mm:00``, or null."""
    return f"(CASE WHEN regexp_full_match({text}, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN {text} || ':00' END)"


def scheduled_time_sql(end: str, zone: str = "utc") -> str:
    """The planned time at one end of a flight."""
    return (
        f"({date(f'{end}.date.{zone}')} + CAST({clock(f'{end}.time.{zone}')} AS TIME))"
    )


def parse_timestamp_sql(text: str) -> str:
    """A feed instant, or null."""
    form = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ"
    return f"""(CASE WHEN regexp_full_match({text}, '{form}') AND {text} NOT LIKE '0000%'
                     THEN try_cast(left({text}, 19) AS TIMESTAMP) END)"""


def parse_variation_sql(text: str) -> str:
    """A feed variation in signed seconds, or null."""
    return rf"""(CASE WHEN regexp_full_match({text}, '-?\d\d:[0-5]\d:[0-5]\d')
                      THEN CAST(epoch(try_cast({text} AS INTERVAL)) AS BIGINT) END)"""


def tail(text: str) -> str:
    """A cleaned registration, or null."""
    return f"nullif(upper(regexp_replace({text}, '[- ]', '', 'g')), '')"


def seconds(earlier: str, later: str) -> str:
    """The seconds between two times."""
    return f"((epoch_us({later}) - epoch_us({earlier})) / 1e6)"


def distance(one: str, other: str) -> str:
    """Kilometres between two rows or structs that each have a latitude and a longitude."""
    haversine = f"""pow(sin(radians({other}.latitude - {one}.latitude) / 2), 2)
        + cos(radians({one}.latitude)) * cos(radians({other}.latitude))
          * pow(sin(radians({other}.longitude - {one}.longitude) / 2), 2)"""
    return f"(2 * 6371 * atan2(sqrt({haversine}), sqrt(abs(1 - ({haversine})))))"


def count_delayed_updates_sql(flag: str) -> str:
    """The number of a record's updates whose flag says delayed."""
    return f"coalesce(len([u FOR u IN statusDetails IF u.{flag} = 'Delayed']), 0)"


def build_records_cte(source: str) -> str:
    """The common table ``records``: every record of ``source`` with its most used readings."""
    return f"""records AS (
    SELECT *, carrier.iata AS carrier_iata, flightNumber AS flight_number,
           departure.airport.iata AS departure_airport_iata, arrival.airport.iata AS arrival_airport_iata,
           {date("departure.date.local")} AS departure_date_local, {date("departure.date.utc")} AS departure_date,
           {clock("departure.time.local")} AS departure_time_local,
           {date("arrival.date.local")} AS arrival_date_local, {clock("arrival.time.local")} AS arrival_time_local,
           {count_delayed_updates_sql(OUT_FLAG)} AS late_out, {count_delayed_updates_sql(IN_FLAG)} AS late_in
    FROM {source})"""


RECORDS_CTE = build_records_cte(
    "(SELECT * REPLACE (CAST(received_at AS TIMESTAMP) AS received_at) FROM schedule_flights)"
)

UPDATES_CTE = f"""{RECORDS_CTE},
updates AS (
    SELECT *, {parse_timestamp_sql("u.updatedAt")} AS updated_at
    FROM (SELECT record_id, {FLIGHT_KEY_SQL}, departure_date, unnest(statusDetails) AS u,
                 CAST(generate_subscripts(statusDetails, 1) - 1 AS INTEGER) AS update_index
          FROM records))"""

FLIGHTS_CTE = f"""{UPDATES_CTE},
newest AS (
    SELECT * FROM records
    WHERE carrier_iata IS NOT NULL AND flight_number IS NOT NULL
      AND departure_airport_iata IS NOT NULL AND departure_date_local IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {FLIGHT_KEY_SQL} ORDER BY record_id DESC) = 1),
timed_updates AS (
    SELECT DISTINCT record_id, update_index, updated_at, u FROM updates
    WHERE updated_at IS NOT NULL AND record_id IN (SELECT record_id FROM newest)),
last_updates AS (
    SELECT * FROM timed_updates
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY updated_at DESC, update_index DESC) = 1),
flights AS (
    SELECT newest.*, updated_at, u.state AS state,
           {scheduled_time_sql("departure")} AS scheduled_departure, {scheduled_time_sql("arrival")} AS scheduled_arrival,
           u.equipment.aircraftRegistrationNumber AS registration,
           {tail("u.equipment.aircraftRegistrationNumber")} AS tail,
           u.{OUT_FLAG} AS out_gate_timeliness, u.{IN_FLAG} AS in_gate_timeliness,
           {parse_variation_sql("u.departure.actualTime.outGateVariation")} AS out_gate_seconds,
           {parse_variation_sql("u.arrival.actualTime.inGateVariation")} AS in_gate_seconds,
           {parse_timestamp_sql("u.departure.actualTime.outGate.utc")} AS out_gate,
           {parse_timestamp_sql("u.departure.actualTime.offGround.utc")} AS off_ground,
           {parse_timestamp_sql("u.arrival.actualTime.onGround.utc")} AS on_ground,
           {parse_timestamp_sql("u.arrival.actualTime.inGate.utc")} AS in_gate
    FROM newest LEFT JOIN last_updates USING (record_id))"""

REPORTS_CTE = """deliveries AS (
    SELECT * REPLACE (CAST(received_at AS TIMESTAMP) AS received_at, CAST(LastUpdate AS TIMESTAMP) AS LastUpdate)
    FROM position_reports),
reports AS (SELECT DISTINCT * FROM deliveries)"""

POINTS_CTE = f"""{REPORTS_CTE},
located AS (
    SELECT *, AircraftId AS aircraft_id FROM reports
    WHERE AircraftId IS NOT NULL AND LastUpdate IS NOT NULL AND {HAS_VALID_COORDINATES}),
points AS (
    SELECT * FROM located QUALIFY row_number() OVER (PARTITION BY AircraftId, LastUpdate ORDER BY report_id) = 1)"""

POSITION_COLUMNS = """AircraftId AS aircraft_id, Latitude AS latitude, Longitude AS longitude, Altitude AS altitude,
    Speed AS speed, Track AS track, Squawk AS squawk, Type AS type, Registration AS registration,
    LastUpdate AS last_update, Origin AS origin, Destination AS destination, Flight AS flight,
    Onground <> 0 AS onground, Vspeed AS vspeed, Callsign AS callsign"""

DELAY_SUMS = "sum(late_out)::BIGINT AS departure_delay_count, sum(late_in)::BIGINT AS arrival_delay_count"
