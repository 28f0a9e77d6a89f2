"""Schemas for the two feeds and their archive tables.

Field names match the source feeds, and every field is nullable.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
INSTANT = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _position_report_schema(time_type: DataType) -> StructType:
    return _struct(
        AircraftId=TEXT,
        Latitude=DOUBLE,
        Longitude=DOUBLE,
        Track=INT,
        Altitude=INT,
        Speed=INT,
        Squawk=INT,
        Type=TEXT,
        Registration=TEXT,
        LastUpdate=time_type,
        Origin=TEXT,
        Destination=TEXT,
        Flight=TEXT,
        Onground=INT,
        Vspeed=INT,
        Callsign=TEXT,
        SourceType=TEXT,
        ETA=INT,
        RadarId=TEXT,
    )


_CODES = _struct(iata=TEXT, icao=TEXT)
_LOCAL_AND_UTC = _struct(local=TEXT, utc=TEXT)
_ACTUAL_DEPARTURE = _struct(
    outGateTimeliness=TEXT,
    outGateVariation=TEXT,
    outGate=_LOCAL_AND_UTC,
    offGround=_LOCAL_AND_UTC,
)
_ACTUAL_ARRIVAL = _struct(
    inGateTimeliness=TEXT,
    inGateVariation=TEXT,
    inGate=_LOCAL_AND_UTC,
    onGround=_LOCAL_AND_UTC,
)
_STATUS_UPDATE = _struct(
    state=TEXT,
    updatedAt=TEXT,
    equipment=_struct(aircraftRegistrationNumber=TEXT, actualAircraftType=_CODES),
    departure=_struct(actualTime=_ACTUAL_DEPARTURE),
    arrival=_struct(actualTime=_ACTUAL_ARRIVAL),
)


def _flight_endpoint_schema(actual_time_schema: StructType) -> StructType:
    return _struct(
        airport=_struct(iata=TEXT, icao=TEXT, faa=TEXT),
        terminal=TEXT,
        date=_LOCAL_AND_UTC,
        time=_LOCAL_AND_UTC,
        actualTime=actual_time_schema,
    )


def _with_ingestion_fields(id_column: str, payload_schema: StructType) -> StructType:
    return StructType(
        [
            StructField(id_column, LONG),
            StructField("received_at", INSTANT),
            *payload_schema,
        ]
    )


# LastUpdate is epoch seconds in the raw JSON and a timestamp in parsed reports.
POSITION_JSON = _position_report_schema(LONG)
POSITION_REPORT = _position_report_schema(INSTANT)
FLIGHT_RECORD = _struct(
    flightNumber=INT,
    carrier=_CODES,
    serviceSuffix=TEXT,
    sequenceNumber=INT,
    flightType=TEXT,
    elapsedTime=INT,
    aircraftType=_CODES,
    serviceType=_struct(iata=TEXT),
    departure=_flight_endpoint_schema(_ACTUAL_DEPARTURE),
    arrival=_flight_endpoint_schema(_ACTUAL_ARRIVAL),
    statusDetails=ArrayType(_STATUS_UPDATE),
)

TABLE_SCHEMAS = {
    "position_reports": _with_ingestion_fields("report_id", POSITION_REPORT),
    "schedule_flights": _with_ingestion_fields("record_id", FLIGHT_RECORD),
    "position_files": _with_ingestion_fields("file_id", _struct(body=TEXT)),
    "schedule_files": _with_ingestion_fields("file_id", _struct(body=TEXT)),
    "airport_register": _struct(
        airport_id=LONG,
        iata_code=TEXT,
        icao_code=TEXT,
        faa_code=TEXT,
        name=TEXT,
        city=TEXT,
        country=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
    "airline_register": _struct(
        airline_id=LONG, iata_code=TEXT, icao_code=TEXT, name=TEXT
    ),
}


def prune_schema(schema: DataType, paths: Iterable[str]) -> DataType:
    """Prune ``schema`` to the fields in the dotted ``paths``, recursing into array elements."""
    if isinstance(schema, ArrayType):
        return ArrayType(prune_schema(schema.elementType, paths))
    subpaths_by_field: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths_by_field.setdefault(name, []).append(subpath)
    return _struct(
        **{
            name: (
                prune_schema(schema[name].dataType, subpaths)
                if all(subpaths)
                else schema[name].dataType
            )
            for name, subpaths in subpaths_by_field.items()
        }
    )


def schedule_envelope_schema(fields: Iterable[str] | None = None) -> StructType:
    """Return the schema of a schedule file, optionally pruned to the given record fields.

    Spark does not automatically prune fields inside a JSON array, so passing ``fields`` reduces parsing.
    """
    return _struct(
        data=ArrayType(prune_schema(FLIGHT_RECORD, fields) if fields else FLIGHT_RECORD)
    )
