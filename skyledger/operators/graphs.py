"""Graph algorithms on a DataFrame of edges with the columns ``source`` and ``target``.

Each iteration is a join and an aggregation. Adjacency lists are never collected into one row, so the
cost of a hub is linear in its degree. Checkpoints in the shared directory truncate lineage between passes.
"""

from functools import reduce
from itertools import cycle

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    zeroifnull,
)

from skyledger.operators.joins import (
    broadcast_if_small,
    is_small,
    measure_size_bytes,
    salted_join,
)
from skyledger.session import temporary_settings
from skyledger.workspace import checkpoint_dataframe, stored

_ITERATIONS_PER_PASS = 12


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank ``score`` per ``node`` from edges with a ``weight``, with L1 error at most ``tolerance``.

    Dangling nodes distribute their score uniformly over all nodes. That only rescales the solution
    of ``rank = 1 + damping * inflow``, so this equation is solved and the result normalised at the end.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    normalised_edges = edges.join(out_weights, "source").selectExpr(
        "source AS node", "target", "weight / outflow AS share"
    )
    # A self-loop with a null share carries each node's rank history into the next iteration.
    links = checkpoint_dataframe(
        normalised_edges.union(nodes.selectExpr("node", "node", "NULL"))
    )
    if is_small(links):
        # Disable AQE: re-planning after every tiny stage would take longer than the stages themselves.
        num_partitions = min(
            links.rdd.getNumPartitions() or 1,
            edges.sparkSession.sparkContext.defaultParallelism,
        )
        conf_overrides = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(num_partitions),
        }
        links = broadcast(links)
    else:
        conf_overrides, links = {}, links.hint("merge")

    previous_ranks_sql = "max(IF(share IS NULL, ranks, NULL))"
    updated_ranks = expr(
        f"array_append({previous_ranks_sql}, 1 + {damping}D * zeroifnull(sum(share * element_at(ranks, -1)))) AS ranks"
    )
    rank_history = nodes.selectExpr("node", "array(1D) AS ranks")
    with temporary_settings(edges.sparkSession, conf_overrides):
        while True:
            for _ in range(_ITERATIONS_PER_PASS):
                rank_history = (
                    rank_history.join(links, "node")
                    .groupBy(expr("target AS node"))
                    .agg(updated_ranks)
                )
            rank_history = checkpoint_dataframe(rank_history)
            best_estimate, total, residual = _select_best_estimate(rank_history)
            if 2 * residual * damping / (1 - damping) <= tolerance * total:
                return rank_history.select(
                    "node", (best_estimate / total).alias("score")
                )
            rank_history = rank_history.select(
                "node", array(best_estimate).alias("ranks")
            )


def _select_best_estimate(rank_history: DataFrame) -> tuple[Column, float, float]:
    """Return the better of the latest and the extrapolated ranks, with its sum and L1 residual.

    Reduced-rank extrapolation finds the linear combination of iterates that minimises the residual. On
    hub-and-spoke networks, where ranks oscillate, it needs about a third of the steps of plain iteration.
    """
    steps = range(_ITERATIONS_PER_PASS)
    deltas = [f"(ranks[{step + 1}] - ranks[{step}])" for step in steps]
    inner_products = (
        rank_history.select(
            "ranks", posexplode(array(*map(expr, deltas))).alias("step", "change")
        )
        .groupBy("step")
        .agg(array(*[expr(f"sum(change * {delta})") for delta in deltas]))
    )
    gram = np.zeros((_ITERATIONS_PER_PASS, _ITERATIONS_PER_PASS))
    for step, row in inner_products.collect():
        gram[step] = row

    coefficient_sets = [np.eye(_ITERATIONS_PER_PASS)[-1]]
    if gram.diagonal().all():
        weights = np.linalg.solve(
            gram + 1e-13 * np.diag(gram.diagonal()), np.ones(_ITERATIONS_PER_PASS)
        )
        coefficient_sets.append(weights / weights.sum())

    def weighted_sum(coefficients: np.ndarray, terms: list[str]) -> Column:
        return expr(
            " + ".join(
                f"{weight:.17e}D * {term}" for weight, term in zip(coefficients, terms)
            )
        )

    estimates = [
        weighted_sum(coefficients, [f"ranks[{step + 1}]" for step in steps])
        for coefficients in coefficient_sets
    ]
    totals, residuals = rank_history.select(
        array(*[zeroifnull(F.sum(estimate)) for estimate in estimates]),
        array(
            *[
                zeroifnull(F.sum(F.abs(weighted_sum(coefficients, deltas))))
                for coefficients in coefficient_sets
            ]
        ),
    ).first()
    return min(zip(estimates, totals, residuals), key=lambda candidate: candidate[2])


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``source``, ``target``, ``hops`` and ``first_hop`` for every reachable pair of distinct nodes.

    Runs a breadth-first search from all nodes at once. Ties between shortest paths are broken
    by the lowest first hop.
    """
    edges = checkpoint_dataframe(
        edges.filter("source <> target").select("source", "target").distinct()
    )
    next_hops = broadcast_if_small(edges.toDF("target", "beyond"))
    levels = [edges.selectExpr("source", "target", "1 AS hops", "target AS first_hop")]
    visited_bytes = 0
    while level_bytes := measure_size_bytes(levels[-1].select("source", "target")):
        visited_bytes += level_bytes
        candidate_paths = (
            levels[-1]
            .join(next_hops, "target")
            .filter("source <> beyond")
            .groupBy("source", col("beyond").alias("target"))
            .agg(
                lit(len(levels) + 1).alias("hops"),
                F.min("first_hop").alias("first_hop"),
            )
        )
        visited = broadcast_if_small(
            reduce(DataFrame.union, levels).select("source", "target"), visited_bytes
        )
        levels.append(
            checkpoint_dataframe(
                candidate_paths.join(visited, ["source", "target"], "left_anti")
            )
        )
    return reduce(DataFrame.union, levels)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the lowest node connected to it. These root nodes are omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond", which converge in few iterations even on long chains.
    """
    links = edges.selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    ).filter("high > low")
    for step in cycle((_small_star, _large_star)):
        links = stored(links.distinct(), "components")
        if _is_star_forest(links):
            return links.toDF("node", "component")
        links = step(links)


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = links.selectExpr("stack(2, high, 1, low, 0) AS (node, points_down)")
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.max("points_down").alias("points_down")
    )
    return nodes.filter("points_down = 1 AND links > 1").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node's higher neighbours to its lowest neighbour."""
    min_neighbours = links.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return salted_join(links, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its lower neighbours to the lowest of them."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("lowest"))
    return salted_join(links, min_neighbours, ["high"]).selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    )
