"""Graph analysis of the airport network defined by the flight schedule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from skyledger.functions.codes import is_non_empty
from skyledger.functions.times import MINUTE, add_seconds
from skyledger.operations.connections import MIN_CONNECTION_MINUTES
from skyledger.operators.graphs import page_rank, shortest_paths
from skyledger.operators.joins import skew_safe_join
from skyledger.plans.flights import current_flights, flatten_records
from skyledger.workspace import checkpoint_dataframe

_EDGE_COLUMN_MAPPING = {
    "departure_airport_iata": "source",
    "arrival_airport_iata": "target",
}


def compute_airport_importance(records: DataFrame) -> DataFrame:
    """Compute each airport's departures, arrivals and PageRank, weighting edges by flight count."""
    edges = _to_route_edges(current_flights(records, "arrival_airport_iata")).filter(
        "source <> target"
    )
    routes = checkpoint_dataframe(
        edges.groupBy("source", "target").agg(count("*").alias("weight"))
    )
    movements = (
        routes.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, departures, arrivals)"
        )
        .groupBy("node")
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
    )
    return movements.join(page_rank(routes), "node").withColumnRenamed(
        "node", "airport_iata"
    )


def fewest_legs(records: DataFrame) -> DataFrame:
    """Return the shortest path length, in legs, and the first stop for each connected pair of airports."""
    routes = _to_route_edges(flatten_records(records, *_EDGE_COLUMN_MAPPING))
    return shortest_paths(routes).toDF("origin", "destination", "legs", "first_stop")


def earliest_arrivals(
    records: DataFrame,
    start: str,
    origin: str | None = None,
    transfer_minutes: int = MIN_CONNECTION_MINUTES,
) -> DataFrame:
    """Return the earliest scheduled arrival at each reachable airport, leaving ``origin`` at or after ``start``.

    ``start`` is an ISO 8601 timestamp, and ``origin`` defaults to the airport with the most departures.
    Each iteration relaxes the outgoing edges of airports whose arrival time improved in the previous one.
    """
    timetable = checkpoint_dataframe(
        _to_route_edges(
            current_flights(
                records,
                "arrival_airport_iata",
                "scheduled_departure",
                "scheduled_arrival",
            )
        )
        .filter("scheduled_departure < scheduled_arrival")
        .select("source", "target", "scheduled_departure", "scheduled_arrival")
    )
    if origin is None:
        origin = (
            timetable.groupBy("source")
            .count()
            .agg(expr("min_by(source, struct(-count, source))"))
            .first()[0]
        )
    origin_literal = lit(origin).cast("string")
    timetable = timetable.filter(col("target") != origin_literal)

    feasible_flights = timetable.filter(col("source") == origin_literal).filter(
        col("scheduled_departure") >= lit(start)
    )
    arrivals = feasible_flights.selectExpr(
        "target", "scheduled_arrival AS arrival_time", "true AS improved"
    )
    min_arrival_time = F.min("arrival_time").alias("arrival_time")
    is_improved = expr(
        "min(arrival_time) IS DISTINCT FROM min(arrival_time) FILTER (WHERE NOT improved)"
    )
    while True:
        best_arrivals = checkpoint_dataframe(
            arrivals.groupBy("target").agg(
                min_arrival_time, is_improved.alias("improved")
            )
        )
        frontier = best_arrivals.filter("improved").select(
            col("target").alias("source"),
            add_seconds("arrival_time", transfer_minutes * MINUTE).alias("ready"),
        )
        if frontier.isEmpty():
            return best_arrivals.select(
                col("target").alias("destination"),
                origin_literal.alias("origin"),
                "arrival_time",
            )
        feasible_flights = skew_safe_join(timetable, frontier, ["source"]).filter(
            "scheduled_departure >= ready"
        )
        known_arrivals = best_arrivals.withColumn("improved", lit(False))
        arrivals = known_arrivals.union(
            feasible_flights.selectExpr("target", "scheduled_arrival", "true")
        )


def _to_route_edges(flights: DataFrame) -> DataFrame:
    return flights.withColumnsRenamed(_EDGE_COLUMN_MAPPING).filter(
        is_non_empty("source") & is_non_empty("target")
    )
