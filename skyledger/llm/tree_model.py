"""A tree-structured conditional random field, with exact inference by sum-product message passing.

A node is boilerplate, a wrapper around the article, or content (the article's root and the nodes that
belong to the article). The log-potential between a node and its parent is linear in the node's features,
with one weight vector per allowed state pair. All trees in a forest are processed level by level.
"""

from collections.abc import Callable
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np

BOILERPLATE, WRAPPER, CONTENT = range(3)
# The allowed (parent, child) state pairs. Each root has a virtual parent in the wrapper state.
PARENT_STATES, CHILD_STATES = np.array(
    [
        (BOILERPLATE, BOILERPLATE),
        (WRAPPER, BOILERPLATE),
        (WRAPPER, WRAPPER),
        (WRAPPER, CONTENT),
        (CONTENT, BOILERPLATE),
        (CONTENT, CONTENT),
    ]
).T


class Forest(NamedTuple):
    """Each node's parent (-1 for a root), depth and features."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray


def group_nodes_by_depth(depths: np.ndarray) -> list[np.ndarray]:
    """Return the node indices at each depth, roots first."""
    return np.split(
        np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
    )


def compute_pair_marginals(
    forest: Forest, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the state pair marginals on each node's parent edge, and the log normaliser."""
    sorted_forest, new_indices = _sort_by_depth(forest)
    pair_marginals, log_normaliser = _sum_product(sorted_forest, weights)
    return pair_marginals.T[new_indices], log_normaliser


def compute_content_marginals(forest: Forest, weights: np.ndarray) -> np.ndarray:
    """Return the marginal probability that each node is content."""
    return compute_pair_marginals(forest, weights)[0][:, CHILD_STATES == CONTENT].sum(
        axis=1
    )


def fit_weights(
    forest: Forest, states: np.ndarray, l2_penalty: float = 0.3, max_iter: int = 120
) -> np.ndarray:
    """Fit the weights to the labelled ``states`` by maximum likelihood with L2 regularisation."""
    parent_labels = np.append(states, WRAPPER)[forest.parents]
    observed = forest.features.T @ (
        (parent_labels[:, None] == PARENT_STATES) & (states[:, None] == CHILD_STATES)
    )
    sorted_forest, _ = _sort_by_depth(forest)

    def loss_and_gradient(flat_weights: np.ndarray) -> tuple[float, np.ndarray]:
        pair_marginals, log_normaliser = _sum_product(
            sorted_forest, flat_weights.reshape(observed.shape)
        )
        loss = (
            log_normaliser
            - flat_weights @ observed.ravel()
            + l2_penalty * flat_weights @ flat_weights / 2
        )
        return (
            loss,
            (
                np.einsum("nf,pn->fp", sorted_forest.features, pair_marginals)
                - observed
            ).ravel()
            + l2_penalty * flat_weights,
        )

    return _minimise_lbfgs(
        loss_and_gradient, np.zeros(observed.size), max_iter
    ).reshape(observed.shape)


def _sort_by_depth(forest: Forest) -> tuple[Forest, np.ndarray]:
    """Sort nodes by depth so that each level is contiguous. Return the sorted forest and each node's new index."""
    order = np.argsort(forest.depths, kind="stable")
    new_indices = np.argsort(order)
    parents = np.append(new_indices, -1)[forest.parents[order]]
    return (
        Forest(
            parents, forest.depths[order], np.asfortranarray(forest.features[order])
        ),
        new_indices,
    )


def _sum_product(forest: Forest, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Like ``compute_pair_marginals``, but for a depth-sorted forest and with one row per state pair."""
    parents = forest.parents
    level_offsets = np.searchsorted(forest.depths, range(forest.depths[-1] + 2))
    levels = [slice(start, end) for start, end in pairwise(level_offsets)]
    # A matrix product this narrow would leave every core busy-waiting; einsum is single-threaded.
    scores = np.einsum("fp,fn->pn", weights, forest.features.T)

    # Upward pass: a node's message is the log-weight of its subtree for each parent state.
    incoming, messages = np.zeros((2, 3, len(parents) + 1))
    for nodes in reversed(levels):
        scores[:, nodes] += incoming[CHILD_STATES, nodes]
        for state in range(3):
            messages[state, nodes] = reduce(
                np.logaddexp, scores[PARENT_STATES == state, nodes]
            )
            np.add.at(incoming[state], parents[nodes], messages[state, nodes])

    # Downward pass: multiply the parent's marginal by the node's distribution conditioned on the parent.
    pair_marginals = np.exp(scores - messages[PARENT_STATES, :-1])
    node_marginals = np.zeros((3, len(parents) + 1))
    node_marginals[WRAPPER, -1] = 1
    for nodes in levels:
        pair_marginals[:, nodes] *= node_marginals.take(parents[nodes], axis=1)[
            PARENT_STATES
        ]
        for pair, state in enumerate(CHILD_STATES):
            node_marginals[state, nodes] += pair_marginals[pair, nodes]
    return pair_marginals, messages[WRAPPER, levels[0]].sum()


def _minimise_lbfgs(objective: Callable, x: np.ndarray, max_iter: int) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search."""
    (loss, gradient), history = objective(x), []
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-3:
            break
        direction, alphas = gradient.copy(), []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction -= alphas[-1] * delta_grad
        delta_x, delta_grad = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            direction += delta_x * (
                alpha - delta_grad @ direction / (delta_x @ delta_grad)
            )
        while (trial := objective(x - direction))[
            0
        ] > loss - 1e-4 * gradient @ direction + 1e-9:
            direction /= 2
        history = [*history[-19:], (-direction, trial[1] - gradient)]
        x, (loss, gradient) = x - direction, trial
    return x
