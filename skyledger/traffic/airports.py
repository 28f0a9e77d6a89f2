"""Estimate airport locations from take-off and landing positions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from skyledger.functions.codes import is_non_empty
from skyledger.functions.geo import distance_km, is_valid_coordinate, place
from skyledger.operators.joins import skew_safe_join
from skyledger.operators.spatial import find_medoids
from skyledger.plans.registers import join_reference_table
from skyledger.tracks.legs import detect_takeoffs_and_landings

MIN_OBSERVATIONS = 3


def estimate_airport_locations(
    reports: DataFrame, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Return each ``airport_iata`` with its observation count (``sightings``) and the medoid of its observations.

    The ground position of a take-off is an observation of its origin, and that of a landing is an
    observation of its destination. Outliers are included, but the medoid is robust to them.
    """
    observations = detect_takeoffs_and_landings(
        reports, "origin", "destination"
    ).selectExpr("IF(kind = 'takeoff', origin, destination) AS airport_iata", *place())
    medoids = find_medoids(
        observations.filter(is_non_empty("airport_iata")), "airport_iata"
    )
    return medoids.withColumnRenamed("rows", "sightings").filter(
        col("sightings") >= min_observations
    )


def compare_with_reference(estimates: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the matching reference ``airport_id`` and the distance to that airport, ``register_km``.

    Matches on IATA code, taking the lowest ``airport_id`` with valid coordinates.
    """
    valid_airports = airports.filter(is_valid_coordinate(place()))
    lookup_columns = dict(zip(place("listed_"), place()), airport_id="airport_id")
    matched = join_reference_table(
        estimates,
        valid_airports,
        "airport_id",
        {"airport_iata": "iata_code"},
        **lookup_columns,
    )
    return matched.select(
        *estimates.columns,
        "airport_id",
        distance_km(place(), place("listed_")).alias("register_km"),
    )


def fill_missing_coordinates(airports: DataFrame, estimates: DataFrame) -> DataFrame:
    """Use the estimated location for airports missing either coordinate, leaving all other values unchanged."""
    estimated_locations = estimates.select("airport_iata", *place()).toDF(
        "iata_code", *place("estimated_")
    )
    should_fill = expr(
        "(latitude IS NULL OR longitude IS NULL) AND estimated_latitude IS NOT NULL"
    )
    filled_columns = {
        name: when(should_fill, col(f"estimated_{name}")).otherwise(col(name))
        for name in place()
    }
    return (
        skew_safe_join(airports, estimated_locations, ["iata_code"], "left")
        .withColumns(filled_columns)
        .select(airports.columns)
    )
