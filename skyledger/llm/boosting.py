"""Gradient-boosted decision trees for binary classification, trained and scored with DataFrame operations only.

Each tree level takes one aggregation to build gradient histograms, from which the best splits are
selected as in Chen and Guestrin's XGBoost. The model is a column expression, so scoring stays in the JVM.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    count,
    exp,
    expr,
    from_json,
    get,
    lit,
    percentile_approx,
    posexplode,
    transform,
    when,
    zip_with,
)

_NUM_BINS = 32
_LEAF_PENALTY = 1.0


class TreeNode(NamedTuple):
    """A split or leaf. Split node i routes rows with ``feature`` above ``cut`` to node 2i + 2, others to 2i + 1."""

    feature: int | None = None
    cut: float | None = None
    value: float = 0.0


class BoostedTrees(NamedTuple):
    """A tree ensemble whose log-odds of class 1 are ``bias`` plus the sum of a row's leaf values across trees."""

    bias: float
    depth: int
    trees: Sequence[Sequence[TreeNode]] = ()

    def probability(self, features: Column) -> Column:
        """Predict the probability of class 1 from an ``array<double>`` feature column."""
        trees_json = json.dumps(
            [[node._asdict() for node in tree] for tree in self.trees]
        )
        trees = from_json(
            lit(trees_json),
            "array<array<struct<feature: int, cut: double, value: double>>>",
        )

        def get_leaf_value(tree: Column, row: Column) -> Column:
            def descend(node_index: Column, _: Column) -> Column:
                exceeds_threshold = (
                    get(row, tree[node_index]["feature"]) > tree[node_index]["cut"]
                )
                return coalesce(
                    2 * node_index + 1 + exceeds_threshold.cast("int"), node_index
                )

            return tree[aggregate(array_repeat(lit(0), self.depth), lit(0), descend)][
                "value"
            ]

        def compute_log_odds(row: Column) -> Column:
            return aggregate(
                trees, lit(self.bias), lambda acc, tree: acc + get_leaf_value(tree, row)
            )

        return 1 / (1 + exp(-transform(array(features), compute_log_odds)[0]))


def fit_trees(
    sample: DataFrame, rounds: int = 10, depth: int = 3, learning_rate: float = 0.5
) -> BoostedTrees:
    """Fit trees with logistic loss on a bounded sample of ``features`` (array of doubles) and ``label`` (0 or 1).

    An empty sample yields a constant probability of 0.5. A single-class sample yields a model with no trees.
    """
    sample = sample.select("features", "label").coalesce(1).persist()
    try:
        n_positive, n_negative = sample.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        model = BoostedTrees(math.log((n_positive + 1) / (n_negative + 1)), depth)
        if n_positive and n_negative:
            binned = _bin_features(sample).persist()
            for _ in range(rounds):
                model = model._replace(
                    trees=[*model.trees, _grow_tree(binned, model, learning_rate)]
                )
            binned.unpersist()
        return model
    finally:
        sample.unpersist()


def _bin_features(sample: DataFrame) -> DataFrame:
    """Round each feature up to its quantile bin edge. The edges are the candidate split thresholds."""
    quantile_levels = [(i + 1) / _NUM_BINS for i in range(_NUM_BINS)]
    quantiles = (
        sample.select(posexplode("features"))
        .groupBy("pos")
        .agg(percentile_approx("col", quantile_levels))
    )
    edges_json = json.dumps(
        [sorted(set(values)) for _, values in sorted(quantiles.collect())]
    )
    binned_features = zip_with(
        "features",
        from_json(lit(edges_json), "array<array<double>>"),
        lambda value, edges: array_min(F.filter(edges, lambda edge: edge >= value)),
    )
    return (
        sample.groupBy(binned_features.alias("features"), "label")
        .agg(count("*").alias("rows"))
        .coalesce(1)
    )


def _grow_tree(
    binned: DataFrame, model: BoostedTrees, learning_rate: float
) -> list[TreeNode]:
    tree = [TreeNode()] * (2 ** (model.depth + 1) - 1)
    rows = binned.withColumns(
        {"probability": model.probability(col("features")), "node": lit(0)}
    )
    for _ in range(model.depth):
        gradient_stats = (
            rows.select("*", posexplode("features").alias("feature", "edge"))
            .groupBy("node", "feature", "edge")
            .agg(
                expr("sum(rows * (label - probability))"),
                expr("sum(rows * probability * (1 - probability))"),
            )
        )
        histograms = defaultdict(lambda: defaultdict(list))
        for node, feature, *bin_stats in sorted(gradient_stats.collect()):
            histograms[node][feature].append(bin_stats)
        next_node = lit(None).cast("int")
        for node, feature_histograms in histograms.items():
            if split := _find_best_split(feature_histograms):
                feature, threshold, left, right = split
                tree[node] = TreeNode(feature, threshold)
                tree[2 * node + 1 : 2 * node + 3] = [
                    TreeNode(value=learning_rate * step) for step in (left, right)
                ]
                child = (
                    2 * node + 1 + (col("features")[feature] > threshold).cast("int")
                )
                next_node = when(col("node") == node, child).otherwise(next_node)
        rows = rows.withColumn("node", next_node).filter("node IS NOT NULL")
    return tree


def _find_best_split(
    feature_histograms: dict[int, list],
) -> tuple[int, float, float, float] | None:
    """Return the highest-gain feature and threshold with each child's Newton step, or None if no split reduces loss."""
    best_split, best_gain = None, 1e-6
    for feature, bins in feature_histograms.items():
        edges, residuals, hessians = zip(*bins)
        residual_sum = sum(residuals)
        hessian_sum = sum(hessians)
        for edge, residual, hessian in zip(
            edges[:-1], accumulate(residuals), accumulate(hessians)
        ):
            left = residual / (hessian + _LEAF_PENALTY)
            right = (residual_sum - residual) / (hessian_sum - hessian + _LEAF_PENALTY)
            gain = (
                left * residual
                + right * (residual_sum - residual)
                - residual_sum**2 / (hessian_sum + _LEAF_PENALTY)
            )
            if gain > best_gain * (1 + 1e-9):
                best_split = (feature, edge, left, right)
                best_gain = gain
    return best_split
