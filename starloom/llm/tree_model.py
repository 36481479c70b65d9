"""A binary conditional random field (CRF) on a forest, with exact sum-product inference.

A node's unary potential is the sum of its feature weights. The pairwise potential between a parent
and a child is a weight matrix selected by the child's edge type. Messages are passed level by
level, so all trees in a forest are processed together.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Forest:
    """Trees defined by each node's parent and depth. A root has depth 0 and is its own parent."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents = parents
        by_depth = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(
            by_depth, np.cumsum(np.bincount(depths))[:-1]
        )

    def gather_up(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        totals = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(totals, self.parents[level], totals[level])
        return totals

    def hand_down(self, values: np.ndarray) -> np.ndarray:
        """Fill each zero in ``values`` from the node's nearest nonzero ancestor, if any."""
        values = values.copy()
        for level in self.levels:
            unset_nodes = level[values[level] == 0]
            values[unset_nodes] = values[self.parents[unset_nodes]]
        return values


class NodeFeatures(NamedTuple):
    """The feature indices and parent edge type of each node in a forest."""

    forest: Forest
    features: np.ndarray
    edge_kinds: np.ndarray


def sum_product(
    forest: Forest, unary: np.ndarray, pairwise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each node's label marginals and its joint marginals with its parent.

    ``unary[node, label]`` and ``pairwise[node, parent_label, label]`` are log potentials. The joint
    marginals of roots are 0.
    """
    parents = forest.parents
    belief = unary.astype(float)
    upward = np.zeros_like(belief)
    joint = np.zeros(pairwise.shape)
    for level in reversed(forest.levels):
        upward[level] = np.logaddexp.reduce(
            pairwise[level] + belief[level, None, :], axis=2
        )
        np.add.at(belief, parents[level], upward[level])
    belief[forest.roots] -= np.logaddexp.reduce(
        belief[forest.roots], axis=1, keepdims=True
    )
    for level in forest.levels:
        downward = belief[parents[level]] - upward[level]
        log_joint = downward[:, :, None] + pairwise[level] + belief[level, None, :]
        joint[level], belief[level] = np.exp(log_joint), np.logaddexp.reduce(
            log_joint, axis=1
        )
    return np.exp(belief), joint


@dataclass(frozen=True)
class TreeModel:
    """A tree CRF with one weight per feature and a 2x2 weight matrix per edge type."""

    feature_weights: np.ndarray
    edge_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[NodeFeatures, np.ndarray]],
        num_features: int,
        num_edge_kinds: int,
        *,
        epochs: int = 20,
        learning_rate: float = 0.5,
        weight_decay: float = 0.01,
    ) -> "TreeModel":
        """Maximise the likelihood of the labels with Adagrad, using one forest per step."""
        model = cls(np.zeros(num_features), np.zeros((num_edge_kinds, 2, 2)))
        params = [model.feature_weights, model.edge_weights]
        grad_sq_sums = [np.ones_like(param) for param in params]
        for inputs, labels in list(examples) * epochs:
            for param, sq_sum, grad in zip(
                params, grad_sq_sums, model.gradient(inputs, labels)
            ):
                grad += weight_decay * param
                sq_sum += grad**2
                param -= learning_rate * grad / np.sqrt(sq_sum)
        return model

    def marginals(self, inputs: NodeFeatures) -> np.ndarray:
        """Return the probability that each node has label 1."""
        return self._solve(inputs)[0][:, 1]

    def gradient(
        self, inputs: NodeFeatures, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the negative log-likelihood gradient: expected minus observed counts."""
        node_marginals, joint = self._solve(inputs)
        forest, labels = inputs.forest, labels.astype(int)
        joint[np.arange(len(labels)), labels[forest.parents], labels] -= 1
        joint[forest.roots] = 0
        edge_grad = np.zeros_like(self.edge_weights)
        np.add.at(edge_grad, inputs.edge_kinds, joint)
        errors = np.repeat(node_marginals[:, 1] - labels, inputs.features.shape[1])
        return (
            np.bincount(inputs.features.ravel(), errors, len(self.feature_weights)),
            edge_grad,
        )

    def _solve(self, inputs: NodeFeatures) -> tuple[np.ndarray, np.ndarray]:
        scores = self.feature_weights[inputs.features].sum(axis=1)
        unary = np.column_stack([np.zeros_like(scores), scores])
        return sum_product(inputs.forest, unary, self.edge_weights[inputs.edge_kinds])
