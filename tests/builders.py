"""Builders for synthetic feed rows used in tests."""

import itertools
import json
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.schemas import TABLE_SCHEMAS

START = datetime(2024, 3, 1, tzinfo=timezone.utc)
_ids = itertools.count(1)


def at(minutes=0, seconds=0):
    return START + timedelta(minutes=minutes, seconds=seconds)


def format_timestamp(time):
    return f"{time:%Y-%m-%dT%H:%M:%SZ}" if isinstance(time, datetime) else time


def make_report(time=START, place=(10.0, 20.0), **fields):
    return {
        "report_id": next(_ids),
        "received_at": time or START,
        "AircraftId": "A1",
        "LastUpdate": time,
        "Latitude": place[0],
        "Longitude": place[1],
        "Onground": 0,
        **fields,
    }


def update(
    out=None,
    into=None,
    time=START,
    state=None,
    tail=None,
    variations=(None, None),
    **actual_times,
):
    """Build a status update; ``out`` and ``into`` are the out-gate and in-gate timeliness flags."""
    times = {
        name: {"utc": format_timestamp(actual_times.get(name))}
        for name in ("outGate", "offGround", "onGround", "inGate")
    }
    departure_status = {"outGateTimeliness": out, "outGateVariation": variations[0]}
    arrival_status = {"inGateTimeliness": into, "inGateVariation": variations[1]}
    return {
        "state": state,
        "updatedAt": format_timestamp(time),
        "equipment": {"aircraftRegistrationNumber": tail},
        "departure": {
            "actualTime": {
                **departure_status,
                "outGate": times["outGate"],
                "offGround": times["offGround"],
            }
        },
        "arrival": {
            "actualTime": {
                **arrival_status,
                "inGate": times["inGate"],
                "onGround": times["onGround"],
            }
        },
    }


def make_flight_endpoint(airport, time, **overrides):
    date_str = f"{time:%Y-%m-%d}"
    time_str = f"{time:%H:%M}"
    scheduled = {
        "date": {"local": date_str, "utc": date_str},
        "time": {"local": time_str, "utc": time_str},
    }
    return {"airport": {"iata": airport}, **scheduled, **overrides}


def flight(
    *updates, number=1, route=("AAA", "BBB"), leaves=START, minutes=60, **fields
):
    """Build a flight record in the raw feed format."""
    return {
        "flightNumber": number,
        "carrier": {"iata": "XX", "icao": "XXX"},
        "departure": make_flight_endpoint(route[0], leaves),
        "arrival": make_flight_endpoint(route[1], leaves + timedelta(minutes=minutes)),
        "statusDetails": list(updates),
        **fields,
    }


def record(*updates, **fields):
    """Build an archived flight record, including ``record_id`` and ``received_at``."""
    return {"record_id": next(_ids), "received_at": START, **flight(*updates, **fields)}


def make_envelope(*flights):
    return json.dumps({"data": list(flights)})


def make_feed_files(*bodies):
    return [
        {"file_id": file_id, "received_at": at(file_id), "body": body}
        for file_id, body in enumerate(bodies, 1)
    ]


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def table(spark, table_name, rows):
    """Build a DataFrame with an archived table's schema from dicts; omitted fields are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_dataframe(spark, ddl, rows):
    schema = StructType.fromDDL(ddl)
    row_dicts = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )
