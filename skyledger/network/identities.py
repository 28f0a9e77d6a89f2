"""Entity resolution for aliased or misassigned aircraft ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from skyledger.functions.codes import cleaned_mark
from skyledger.operators.graphs import connected_components
from skyledger.operators.joins import skew_safe_join
from skyledger.workspace import checkpoint_dataframe


def resolve_identity_groups(reports: DataFrame) -> DataFrame:
    """Group normalised aircraft ids into connected components linked by shared registrations.

    The ``group_id`` is the smallest aircraft id in the group.
    """
    id_tail_pairs = checkpoint_dataframe(
        reports.select("AircraftId", "Registration")
        .distinct()
        .select(
            cleaned_mark("AircraftId").alias("aircraft_id"),
            cleaned_mark("Registration").alias("tail"),
        )
        .distinct()
    ).filter("aircraft_id IS NOT NULL")
    # Represent each registration by its smallest aircraft id, so the graph contains only id nodes.
    representative_ids = (
        id_tail_pairs.filter("tail IS NOT NULL")
        .groupBy("tail")
        .agg(F.min("aircraft_id").alias("holder"))
    )
    edges = checkpoint_dataframe(
        skew_safe_join(id_tail_pairs, representative_ids, ["tail"], "left")
    )
    components = connected_components(
        edges.selectExpr("aircraft_id AS source", "holder AS target")
    )

    members = checkpoint_dataframe(
        edges.groupBy("aircraft_id")
        .agg(expr("count_if(holder = aircraft_id) AS registrations"))
        .join(
            components.withColumnRenamed("node", "aircraft_id"), "aircraft_id", "left"
        )
        .withColumn("group_id", coalesce("component", "aircraft_id"))
    )
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("group_ids"),
        F.sum("registrations").alias("group_registrations"),
    )
    return skew_safe_join(members, group_sizes, ["group_id"]).select(
        "aircraft_id", *group_sizes.columns
    )
