"""Scheduled and missed flight connections per carrier and airport.

Connections at a hub grow quadratically with traffic, so they are counted without materializing the
pairs. Departures are assigned to hierarchical time buckets by scheduled minute. About a dozen
buckets exactly cover each arrival's connection window. Within a bucket, a running count ordered by
actual time gives the number of departures that left too early to connect.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
    unix_seconds,
    zeroifnull,
)

from skyledger.functions.times import MINUTE, time_bucket, utc_date
from skyledger.plans.flights import current_flights
from skyledger.workspace import checkpoint_dataframe

MIN_CONNECTION_MINUTES = 45
MAX_CONNECTION_MINUTES = 180

# Each bucket size must evenly divide the next.
_BUCKET_SIZES_MINUTES = (1, 4, 16, 64)
_HUB_KEY = ["airport_iata", "carrier_iata"]


def count_connections(
    records: DataFrame,
    min_minutes: int = MIN_CONNECTION_MINUTES,
    max_minutes: int = MAX_CONNECTION_MINUTES,
) -> DataFrame:
    """Return ``connections``, ``measured`` and ``missed`` counts per airport, carrier and scheduled UTC arrival date.

    Two flights of the same carrier connect if the second is scheduled to depart ``min_minutes`` to
    ``max_minutes`` after the first arrives. A connection is measured if both actual gate times are
    known, and missed if the actual connection time is less than ``min_minutes``.
    """
    time_columns = ["scheduled_departure", "scheduled_arrival", "out_gate", "in_gate"]
    flights = checkpoint_dataframe(
        current_flights(records, "arrival_airport_iata", *time_columns).select(
            "carrier_iata",
            "departure_airport_iata",
            "arrival_airport_iata",
            time_bucket("scheduled_departure", MINUTE).alias("departure_minute"),
            time_bucket("scheduled_arrival", MINUTE).alias("arrival_minute"),
            utc_date("scheduled_arrival").alias("arrival_date"),
            unix_seconds("out_gate").alias("left_at"),
            (unix_seconds("in_gate") + min_minutes * MINUTE).alias("ready_at"),
        )
    )
    bucketed_movements = _bucket_departures(flights).unionByName(
        _bucket_arrivals(flights, min_minutes, max_minutes), allowMissingColumns=True
    )
    bucket_window = Window.partitionBy(*_HUB_KEY, "block_start", "block_length")
    measured_departures = expr("sum(IF(actual IS NULL, 0, departures))")
    with_departure_counts = bucketed_movements.withColumns(
        {
            "offered": F.sum("departures").over(bucket_window),
            "timed": measured_departures.over(bucket_window),
            "gone": measured_departures.over(
                bucket_window.orderBy("actual").rangeBetween(
                    Window.unboundedPreceding, -1
                )
            ),
        }
    )
    pair_counts = with_departure_counts.filter("arrivals IS NOT NULL").selectExpr(
        *_HUB_KEY,
        "arrival_date",
        "arrivals * offered AS connections",
        "IF(actual IS NULL, 0, arrivals * timed) AS measured",
        "IF(actual IS NULL, 0, arrivals * gone) AS missed",
    )
    # Subtract self-matches: a record that arrives at its own origin before departing can pair with itself above.
    self_match_corrections = (
        flights.filter("departure_airport_iata = arrival_airport_iata")
        .filter(
            expr("departure_minute - arrival_minute").between(min_minutes, max_minutes)
        )
        .selectExpr(
            "arrival_airport_iata",
            "carrier_iata",
            "arrival_date",
            "-1",
            "-int(left_at - ready_at IS NOT NULL)",
            "-int(left_at < ready_at)",
        )
    )
    return (
        pair_counts.union(self_match_corrections)
        .groupBy(*_HUB_KEY, "arrival_date")
        .agg(
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in ("connections", "measured", "missed")
            ]
        )
        .filter("connections > 0")
    )


def _bucket_departures(flights: DataFrame) -> DataFrame:
    return (
        flights.withColumnsRenamed(
            {"departure_airport_iata": "airport_iata", "left_at": "actual"}
        )
        .dropna(subset=["departure_minute"])
        .groupBy(*_HUB_KEY, "departure_minute", "actual")
        .agg(count("*").alias("departures"))
        .withColumn("block_length", explode(lit(list(_BUCKET_SIZES_MINUTES))))
        .withColumn(
            "block_start",
            expr("departure_minute - pmod(departure_minute, block_length)"),
        )
        .drop("departure_minute")
    )


def _bucket_arrivals(
    flights: DataFrame, min_minutes: int, max_minutes: int
) -> DataFrame:
    group_keys = [*_HUB_KEY, "arrival_date", "actual"]
    return (
        flights.withColumnsRenamed(
            {"arrival_airport_iata": "airport_iata", "ready_at": "actual"}
        )
        .dropna(subset=["airport_iata", "arrival_minute"])
        .groupBy(*group_keys, "arrival_minute")
        .agg(count("*").alias("arrivals"))
        .withColumn(
            "block",
            explode(_covering_buckets("arrival_minute", min_minutes, max_minutes)),
        )
        .selectExpr(
            *group_keys,
            "arrivals",
            "arrival_minute + block[0] AS block_start",
            "block[1] AS block_length",
        )
    )


def _covering_buckets(minute_column: str, min_minutes: int, max_minutes: int) -> Column:
    """Return ``[offset, length]`` for the fewest buckets covering ``min_minutes`` to ``max_minutes`` after ``minute_column``.

    The cover is exact and depends only on the minute modulo the largest bucket size, so it is
    precomputed as a lookup table.
    """
    buckets_by_remainder = []
    for remainder in range(_BUCKET_SIZES_MINUTES[-1]):
        offset, buckets = min_minutes, []
        while offset <= max_minutes:
            length = max(
                size
                for size in _BUCKET_SIZES_MINUTES
                if (remainder + offset) % size == 0 and offset + size - 1 <= max_minutes
            )
            buckets.append([offset, length])
            offset += length
        buckets_by_remainder.append(buckets)
    lookup_table = from_json(lit(str(buckets_by_remainder)), "array<array<array<int>>>")
    return get(
        lookup_table, pmod(minute_column, lit(_BUCKET_SIZES_MINUTES[-1])).cast("int")
    )
