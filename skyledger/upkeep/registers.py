"""Update the manually maintained airport and airline registers from the schedule feed.

Entries with the same codes are deduplicated to the one with the lowest id, which is also returned as
``kept_id``. New entries get surrogate ids greater than any id in the register.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    min_by,
    zeroifnull,
)

from skyledger.operators.ids import generate_surrogate_ids
from skyledger.operators.picking import get_first_per_key

_OTHER_CODES = ("icao", "faa")


def merge_airports(records: DataFrame, register: DataFrame) -> DataFrame:
    """Merge the schedule's airports into the register, with one row and a mention count per IATA code.

    A missing ICAO or FAA code is filled with the most frequent value in the records. Entries
    without an IATA code pass through unchanged.
    """
    deduplicated = get_first_per_key(
        register.filter("iata_code IS NOT NULL"), ["iata_code"], "airport_id"
    )
    merged = deduplicated.join(
        _aggregate_schedule_airports(records), "iata_code", "full"
    ).unionByName(register.filter("iata_code IS NULL"), allowMissingColumns=True)
    return merged.select(
        coalesce("airport_id", generate_surrogate_ids(register, "airport_id")).alias(
            "airport_id"
        ),
        "iata_code",
        col("airport_id").alias("kept_id"),
        *[
            coalesce(f"{code_type}_code", f"usual_{code_type}").alias(
                f"{code_type}_code"
            )
            for code_type in _OTHER_CODES
        ],
        "name",
        "city",
        "country",
        "latitude",
        "longitude",
        zeroifnull("mentions").alias("mentions"),
    )


def _aggregate_schedule_airports(records: DataFrame) -> DataFrame:
    endpoints = records.selectExpr(
        "record_id", "departure.airport AS origin", "arrival.airport AS destination"
    ).distinct()
    code_counts = (
        endpoints.select(inline(array("origin", "destination")))
        .filter("iata IS NOT NULL")
        .unpivot("iata", list(_OTHER_CODES), "kind", "code")
        .groupBy(col("iata").alias("iata_code"), "kind", "code")
        .agg(count("*").alias("votes"))
    )

    def most_frequent_code(code_type: str) -> Column:
        return expr(
            f"min_by(code, struct(-votes, code)) FILTER (WHERE kind = '{code_type}' AND code IS NOT NULL)"
        )

    return code_counts.groupBy("iata_code").agg(
        expr("sum(votes) FILTER (WHERE kind = 'icao')").alias("mentions"),
        *[
            most_frequent_code(code_type).alias(f"usual_{code_type}")
            for code_type in _OTHER_CODES
        ],
    )


def merge_airlines(records: DataFrame, register: DataFrame) -> DataFrame:
    """Merge carriers into the register, with one row per IATA/ICAO pair, its source and first/last seen times."""
    carrier_records = records.selectExpr(
        "carrier.iata AS iata_code", "carrier.icao AS icao_code", "received_at"
    )
    schedule_carriers = carrier_records.groupBy("iata_code", "icao_code").agg(
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    # A union followed by groupBy treats null codes as equal, which a plain equi-join would not.
    merged = (
        register.unionByName(schedule_carriers, allowMissingColumns=True)
        .filter("iata_code IS NOT NULL OR icao_code IS NOT NULL")
        .groupBy("iata_code", "icao_code")
        .agg(
            F.min("airline_id").alias("kept_id"),
            min_by("name", "airline_id").alias("name"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    presence_sql = "CASE WHEN kept_id IS NULL THEN 'new' WHEN first_seen IS NULL THEN 'register_only' ELSE 'both' END"
    return merged.select(
        coalesce("kept_id", generate_surrogate_ids(register, "airline_id")).alias(
            "airline_id"
        ),
        "iata_code",
        "icao_code",
        expr(presence_sql).alias("presence"),
        "kept_id",
        "name",
        "first_seen",
        "last_seen",
    )
