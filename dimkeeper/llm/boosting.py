"""Gradient-boosted trees with logistic loss, fitted to a small table of counts and applied as an expression.

A training row is a distinct vector of integer features with how often it was ``positive`` out of ``total``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, exp, lit, when

_L2_PENALTY = 1.0
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Split:
    """A tree is a split or, as a leaf, a number. Rows whose feature is at most the bound go ``low``."""

    feature: int
    bound: int
    low: Split | float
    high: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """The probability is the logistic function of ``slope`` times the sum of the trees, plus ``intercept``."""

    trees: Sequence[Split | float]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        positive: np.ndarray,
        total: np.ndarray,
        *,
        trees: int,
        depth: int,
        rate: float = 0.3,
    ) -> BoostedTrees:
        """Each tree takes a Newton step on the loss that those before it have left."""
        grown, margins = [], np.zeros(len(features))
        for _ in range(trees):
            chance = _logistic(margins)
            grown.append(
                _grow_tree(
                    features,
                    total * chance - positive,
                    total * chance * (1 - chance),
                    depth,
                    rate,
                )
            )
            margins += _predict(grown[-1], features)
        return cls(grown)

    def calibrated(
        self, features: np.ndarray, positive: np.ndarray, total: np.ndarray
    ) -> BoostedTrees:
        """Platt scaling on rows that the trees haven't seen, drawn a little towards no change."""
        inputs = np.column_stack([self._margins(features), np.ones(len(features))])
        unchanged = np.array([1.0, 0.0])

        def loss(scaling: np.ndarray) -> float:
            odds = inputs @ scaling
            return (
                total @ np.logaddexp(0, odds)
                - positive @ odds
                + _L2_PENALTY / 2 * np.sum((scaling - unchanged) ** 2)
            )

        scaling = unchanged
        for _ in range(_NEWTON_STEPS):
            chance = _logistic(inputs @ scaling)
            gradient = inputs.T @ (total * chance - positive) + _L2_PENALTY * (
                scaling - unchanged
            )
            step = np.linalg.solve(
                (inputs.T * total * chance * (1 - chance)) @ inputs
                + _L2_PENALTY * np.eye(2),
                gradient,
            )
            scaling = min(
                (scaling - step / 4**halving for halving in range(5)), key=loss
            )
        return BoostedTrees(self.trees, *scaling.tolist())

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _logistic(self.slope * self._margins(features) + self.intercept)

    def probability(self, features: Column) -> Column:
        """The same for an array column of features, as nested CASE expressions."""
        columns: dict[int, Column] = {}

        def expression(tree: Split | float) -> Column:
            if not isinstance(tree, Split):
                return lit(tree)
            if tree.feature not in columns:
                columns[tree.feature] = features[tree.feature]
            return when(
                columns[tree.feature] <= tree.bound, expression(tree.low)
            ).otherwise(expression(tree.high))

        margin = aggregate(
            array(*map(expression, self.trees)),
            lit(0.0),
            lambda so_far, leaf: so_far + leaf,
        )
        return 1 / (1 + exp(-self.slope * margin - self.intercept))

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict(tree, features) for tree in self.trees), np.zeros(len(features))
        )


def find_best_threshold(
    chances: np.ndarray, positive: np.ndarray, total: np.ndarray, recall_weight: float
) -> float:
    """The probability from which on to accept rows for the best F-score; 0.5 without a positive row."""
    if not positive.sum():
        return 0.5
    levels, level_of = np.unique(-chances, return_inverse=True)
    right, accepted = (
        np.cumsum(np.bincount(level_of, counts)) for counts in (positive, total)
    )
    best = np.argmax(right / (recall_weight**2 * positive.sum() + accepted))
    return float(-np.append(levels, 0)[best : best + 2].mean())


def _grow_tree(
    features: np.ndarray,
    gradient: np.ndarray,
    curvature: np.ndarray,
    depth: int,
    rate: float,
) -> Split | float:
    pull, weight = gradient.sum(), curvature.sum()
    best_gain = pull**2 / (weight + _L2_PENALTY) + 1e-3
    best = None
    for feature in range(features.shape[1] if depth and len(features) else 0):
        values = features[:, feature]
        low_pull, low_weight = (
            np.cumsum(np.bincount(values, each)) for each in (gradient, curvature)
        )
        gains = low_pull**2 / (low_weight + _L2_PENALTY) + (pull - low_pull) ** 2 / (
            weight - low_weight + _L2_PENALTY
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best = (feature, int(gains.argmax()))
    if best is None:
        return float(-rate * pull / (weight + _L2_PENALTY))
    low = features[:, best[0]] <= best[1]
    sides = (
        _grow_tree(features[side], gradient[side], curvature[side], depth - 1, rate)
        for side in (low, ~low)
    )
    return Split(*best, *sides)


def _predict(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    low = features[:, tree.feature] <= tree.bound
    return np.where(low, _predict(tree.low, features), _predict(tree.high, features))


def _logistic(odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(odds / 2)
