"""Lookups in the manually maintained airport and airline tables, which may contain duplicate codes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.functions.geo import place
from skyledger.operators.joins import skew_safe_join
from skyledger.operators.picking import get_first_per_key
from skyledger.operators.spatial import with_nearest_site


def join_reference_table(
    df: DataFrame,
    reference_table: DataFrame,
    id_column: str,
    join_keys: Mapping[str, str],
    **output_columns: str
) -> DataFrame:
    """Left join a reference table, deduplicated to the row with the lowest ID per join key.

    ``join_keys`` maps columns of ``df`` to reference columns. ``output_columns`` maps the names of
    the added columns to reference columns; unmatched rows get nulls. The row count is preserved.
    """
    lookup = get_first_per_key(reference_table, list(join_keys.values()), id_column)
    lookup = lookup.select(
        *[
            col(source).alias(name)
            for name, source in {**join_keys, **output_columns}.items()
        ]
    )
    return skew_safe_join(df, lookup, list(join_keys), "left")


def with_nearest_airport(
    df: DataFrame, airports: DataFrame, radius_km: float
) -> DataFrame:
    """Add ``airport_id``, ``airport_iata`` and ``distance_km`` for the nearest airport within ``radius_km``."""
    sites = airports.select(
        "airport_id", col("iata_code").alias("airport_iata"), *place()
    )
    return with_nearest_site(df, sites, "airport_id", radius_km)
