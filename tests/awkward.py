"""Small edge-case test tables. All data, including the corrupt files, is synthetic.

Values are drawn from small pools so that ties, overlaps and boundary values are common. The data is skewed
toward one aircraft, one tail number and one flight. Tracks cross midnight, the antimeridian and a pole.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

from tests.builders import (
    make_arrow_table,
    at,
    make_feed_files,
    make_flight_endpoint,
    format_timestamp,
    update,
)

AIRPORTS = (
    ["HUB"] * 12
    + ["AAA", "BBB", "CCC", "DDD"] * 3
    + ["EEE", "hub", "HUB ", "", "ÄÖÜ", "X" * 11, "✈" * 17]
)
CARRIERS = ["XX"] * 14 + ["YY"] * 4 + ["xx", "XX ", "", "X1", "O'X", "Z" * 12]
TAIL_NUMBERS = ["N-1"] * 6 + ["n1", " N 1", "N-2", "N-3", "N-4", "", "-"]
TIMELINESS_FLAGS = ["Delayed"] * 6 + ["OnTime", "Early", "delayed", "Delayed ", None]
STATES = [
    "Scheduled",
    "LeftGate",
    "Airborne",
    "Landed",
    "AtGate",
    "Cancelled",
    "Diverted",
    "landed",
]
EDGE_CASE_DATES = [
    "2024",
    "2024-3",
    " 2024-3-1 ",
    "2024-03-01T",
    "2024-03-01 x\ny",
    "1970-01-02",
    "2999-12-31",
    "2024-02-30",
]
EDGE_CASE_DATES += [
    "",
    "+2024-03-01",
    "\t2024-03-01",
    "02024-03-01",
    "2024-03 x",
    "2024-03-01x",
    "2024-03-01\n",
    "٢٠٢٤",
]
EDGE_CASE_TIMES = ["24:00", "7:05", "07:05:09", "", "07:60", " 07:05", "07:05\n"]
EDGE_CASE_TIMESTAMPS = [
    "",
    "2024-03-01T24:00:00Z",
    "2024-03-01T10:00:60Z",
    "2024-02-30T10:00:00Z",
    "2024-03-01 10:00:00Z",
]
EDGE_CASE_TIMESTAMPS += [
    "2024-03-01T10:00:00+00:00",
    "2024-03-01T10:00:00.5Z",
    "1969-12-31T23:00:00Z",
    "2999-01-01T00:00:00Z",
]
VARIATIONS = [
    "00:20:00",
    "-00:04:00",
    "00:00:00",
    "99:59:59",
    "01:00:01",
    "-12:30:00",
    "00:60:00",
    "0:20:00",
    "n/a",
]
BASE_COORDINATES = [
    (10.0, 179.98),
    (10.0, -179.98),
    (89.97, 30.0),
    (89.97, -150.0),
    (0.0, 0.0),
    (-33.0, 20.0),
]
EDGE_CASE_COORDINATES = [
    (math.nan, 1.0),
    (1.0, math.inf),
    (90.0, 180.0),
    (-90.0, -180.0),
    (90.01, 0.0),
    (0.0, 0.0),
    (-0.0, 0.0),
]
EXTREME_INTS = [-(2**31), 2**31 - 1, -1, 361]
EDGE_CASE_BODIES = [
    None,
    "",
    " \t\r\n",
    "[]",
    "{}",
    "null",
    "42",
    '"text"',
    "<html>",
    '{"data": null}',
    '{"data": []}',
]
EDGE_CASE_BODIES += [
    '{"data": {}}',
    '{"Data": [{}]}',
    '{"data": [null, {}]}',
    "[null]",
    "[{}, 3]",
]
EDGE_CASE_BODIES += [
    "{'data': []}",
    '{"data": [true, {"flightNumber": 5}]}',
    '[{"a": 1',
]


class _EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def rarely(self, default, edge_cases, probability=0.04):
        return self.pick(edge_cases) if self.random.random() < probability else default

    def with_holes(self, value, null_rate=0.01):
        if self.random.random() < null_rate:
            return None
        if isinstance(value, dict):
            return {
                key: self.with_holes(item, null_rate) for key, item in value.items()
            }
        return (
            [self.with_holes(item, null_rate) for item in value]
            if isinstance(value, list)
            else value
        )

    def end(self, time):
        endpoint = make_flight_endpoint(
            self.pick(AIRPORTS), time, terminal=self.pick(["1", "1", "2", None])
        )
        endpoint["airport"] |= {
            "icao": self.pick(["KAAA", "KBBB", "Ka", None]),
            "faa": self.pick([None, None, "F", ""]),
        }
        for field, edge_cases in (("date", EDGE_CASE_DATES), ("time", EDGE_CASE_TIMES)):
            endpoint[field] = {
                zone: self.rarely(text, edge_cases)
                for zone, text in endpoint[field].items()
            }
        return endpoint

    def status(self, departure_time, duration_minutes):
        out_gate = departure_time + timedelta(minutes=self.pick([0, 0, 5, 15, 60]))
        off_ground = out_gate + timedelta(seconds=self.pick([0, 300, 301, 600, -60]))
        on_ground = off_ground + timedelta(
            minutes=self.pick([duration_minutes, duration_minutes, 0, 5])
        )
        in_gate = on_ground + timedelta(minutes=self.pick([0, 5, 10]))
        actual_times = {
            "outGate": out_gate,
            "offGround": off_ground,
            "onGround": on_ground,
            "inGate": in_gate,
        }
        return update(
            self.pick(TIMELINESS_FLAGS),
            self.pick(TIMELINESS_FLAGS),
            time=self.rarely(
                departure_time + timedelta(minutes=self.pick([-30, 0, 0, 30, 90])),
                EDGE_CASE_TIMESTAMPS,
                0.1,
            ),
            state=self.pick(STATES),
            tail=self.pick(TAIL_NUMBERS),
            variations=(self.pick(VARIATIONS), self.pick(VARIATIONS)),
            **{
                name: self.rarely(format_timestamp(time), EDGE_CASE_TIMESTAMPS)
                for name, time in actual_times.items()
            },
        )

    def flight(self):
        day_offset = self.rarely(self.pick([-1, 0, 0]), range(-20, 17), 0.4)
        departure_time = at(
            day_offset * 1440
            + self.random.randrange(0, 1440, 5)
            + self.pick([0, 0, 0, 1])
        )
        duration_minutes = self.rarely(self.pick([45, 60, 135]), [0, -60, -400], 0.1)
        flight = {
            "flightNumber": self.rarely(
                self.pick([1, 11, self.random.randrange(60)]), EXTREME_INTS
            ),
            "carrier": {
                "iata": self.pick(CARRIERS),
                "icao": self.pick(["XXX", "XXX", "YYY", "xx", None]),
            },
            "elapsedTime": self.rarely(duration_minutes, EXTREME_INTS),
            "aircraftType": {"iata": self.pick(["320", "320", "737"])},
            "departure": self.end(departure_time),
            "arrival": self.end(departure_time + timedelta(minutes=duration_minutes)),
            "statusDetails": [
                self.status(departure_time, duration_minutes)
                for _ in range(self.pick([0, 1, 2, 3, 3, 6]))
            ],
        }
        return {key: self.with_holes(value) for key, value in flight.items()}

    def burst(self):
        """Yield consecutive reports for one aircraft, starting shortly before a six-hour boundary."""
        aircraft_id = self.pick(
            ["HOT"] * 4 + ["A1", "a-1", "B2", "C3", "D4", "É5", "", " ", "L" * 51]
        )
        time = at(
            self.pick([-1440, 0, 0, 360, 720, 6 * 1440]) - self.pick([1, 4, 10, 70])
        )
        (latitude, longitude), tail_number = self.pick(BASE_COORDINATES), self.pick(
            [*TAIL_NUMBERS, f"T{aircraft_id}"]
        )
        heading = 0
        turn_degrees = self.pick([0, 10, 90, -90, -120, 180])
        on_ground = self.pick([0, 0, 0, 1])
        flight_fields = {
            "Origin": self.pick(AIRPORTS),
            "Destination": self.pick(AIRPORTS),
            "Flight": self.pick(["XX1", "xx 1", "XXX1", "XX11", "X11", "YY1", "1", ""]),
            "Squawk": self.pick([7700, 7700, 7600, 7500, 1200, 7778, 80, -1, 10000]),
        }
        for _ in range(self.random.randrange(1, 40)):
            gap_seconds = self.rarely(
                self.pick([0, 30, 30, 60, 120]), [0.5, 121, 900, 901, 3600, 3601], 0.15
            )
            time += timedelta(seconds=gap_seconds)
            latitude = min(90.0, latitude + self.pick([-0.03, 0.0, 0.03]))
            longitude = (longitude + self.pick([-0.03, 0.0, 0.03]) + 180) % 360 - 180
            heading = (heading + turn_degrees) % 360
            on_ground = self.rarely(on_ground, [0, 0, 1, -2], 0.15)
            coordinates = self.rarely((latitude, longitude), EDGE_CASE_COORDINATES)
            event_time = self.rarely(
                time, [datetime(1969, 12, 31, 23, 59, 59, 500000, timezone.utc)], 0.01
            )
            fields = {
                **flight_fields,
                **dict(zip(("Latitude", "Longitude"), coordinates)),
                "AircraftId": aircraft_id,
                "Registration": tail_number,
                "LastUpdate": event_time,
                "Track": self.rarely(heading, [*EXTREME_INTS, 360]),
                "Altitude": self.rarely(
                    self.pick([3001, 3500, 4000, 4001]), EXTREME_INTS
                ),
                "Speed": self.rarely(self.pick([150, 450]), EXTREME_INTS),
                "Vspeed": self.pick([0, 0, 1000]),
                "Onground": on_ground,
                "ETA": self.rarely(
                    int(time.timestamp()) + self.pick([300, 1800]), [0, *EXTREME_INTS]
                ),
                "SourceType": self.pick(["radio", "satellite", " "]),
                "RadarId": self.pick(["1", "2", "3", ""]),
            }
            lag_seconds = self.rarely(
                self.pick([0, 60]), [-5, 1800, 3600, 3601, 90000], 0.2
            )
            fields_with_nulls = {
                key: self.with_holes(value, 0.02) for key, value in fields.items()
            }
            yield {
                "received_at": time + timedelta(seconds=lag_seconds),
                **fields_with_nulls,
            }

    def numbered(self, rows, id_column):
        """Assign sparse ids in approximate arrival order, duplicate some rows, and shuffle the result."""
        rows = sorted(
            rows,
            key=lambda row: row["received_at"]
            + timedelta(seconds=self.random.randrange(300)),
        )
        rows = [{id_column: index**5 - 1000, **row} for index, row in enumerate(rows)]
        rows += (
            self.random.choices(rows, k=len(rows) // 20)
            + rows[len(rows) // 2 :][:1] * 30
        )
        return self.random.sample(rows, len(rows))

    def as_json(self, row):
        """Convert a row to a feed payload with some wrong types, wrongly cased keys and missing fields."""
        payload = {}
        for key, value in row.items():
            value = int(value.timestamp()) if isinstance(value, datetime) else value
            if key != "received_at" and not (
                isinstance(value, float) and not math.isfinite(value)
            ):
                edge_cases = ["12", 'say "12"', "", 2.5, True, 7, 2**35]
                payload[self.rarely(key, [key.upper()], 0.02)] = self.rarely(
                    value, edge_cases
                )
        return payload

    def bodies(self, rows, wrap):
        file_bodies = [
            json.dumps(
                wrap([self.as_json(row) for row in rows[start : start + 12]]),
                indent=self.pick([None, 1]),
            )
            for start in range(0, 180, 12)
        ]
        truncated = [
            body[: self.random.randrange(1, len(body))] for body in file_bodies[:4]
        ]
        file_bodies += [
            *EDGE_CASE_BODIES,
            *truncated,
            *file_bodies[:3],
            *file_bodies[:2],
            json.dumps(self.as_json(rows[0])),
        ]
        return make_feed_files(*self.random.sample(file_bodies, len(file_bodies)))

    def airports(self):
        codes = ["HUB", "HUB", "AAA", "BBB", "BBB", "CCC", "", "ZZZ", None, None]
        coordinates = [
            *BASE_COORDINATES,
            BASE_COORDINATES[0],
            (10.5, 179.9),
            (None, 1.0),
            (95.0, 0.0),
        ]
        for airport_id, code, (latitude, longitude) in zip(
            self.random.sample(range(1, 99), 10), codes, coordinates
        ):
            yield {
                **{
                    "airport_id": airport_id,
                    "iata_code": code,
                    "icao_code": self.pick(["KREG", None]),
                },
                **{
                    "name": f"Field {airport_id}",
                    "country": self.pick(["North", "South", None]),
                },
                **{"latitude": latitude, "longitude": longitude},
            }

    def airlines(self):
        codes = [
            ("XX", None),
            ("XX", "XXX"),
            ("XX", "XXX"),
            ("XX", "YYY"),
            (None, "XXX"),
            (None, None),
            ("QQ", "QQQ"),
        ]
        for airline_id, (iata, icao) in zip(self.random.sample(range(1, 99), 7), codes):
            name = self.pick([f"Air {airline_id}", None])
            yield {
                "airline_id": airline_id,
                "iata_code": iata,
                "icao_code": icao,
                "name": name,
            }


def write_edge_case_tables(output_dir, seed=1):
    """Write all six tables to ``output_dir`` and return its path."""
    generator = _EdgeCaseGenerator(seed)
    reports = [row for _ in range(150) for row in generator.burst()]
    records = [
        {
            "received_at": at(generator.random.randrange(-1500, 900, 10)),
            **generator.flight(),
        }
        for _ in range(1200)
    ]
    tables = {
        "position_reports": generator.numbered(reports, "report_id"),
        "schedule_flights": generator.numbered(records, "record_id"),
        "position_files": generator.bodies(reports, lambda rows: rows),
        "schedule_files": generator.bodies(
            records, lambda rows: {"data": rows, "paging": {}}
        ),
        "airport_register": generator.airports(),
        "airline_register": generator.airlines(),
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), f"{output_dir}/{name}.parquet")
    return str(output_dir)
