"""Gradient-boosted trees represented as a flat list of leaves.

This supports two things that MLlib's model does not: staged predictions from the first N trees,
and per-feature contributions to a prediction.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Row, SparkSession

from regulars.sources.scratch import scratch_path


class Leaf(NamedTuple):
    """A leaf that adds `log_odds` to the rows whose `features` all lie in (`low`, `high`].

    `share` is, per feature, the fraction of training weight that its splits route towards the leaf.
    """

    tree: int
    log_odds: float
    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray

    def passes(self, vectors: np.ndarray) -> np.ndarray:
        """Return a (row, leaf feature) mask of the values that lie within the leaf's bounds."""
        values = vectors[:, self.features]
        return (values > self.low) & (values <= self.high)


def leaves_of(spark: SparkSession, ensemble: GBTClassificationModel) -> list[Leaf]:
    """Return all leaves in tree order, read from the model's saved node table."""
    model_path = scratch_path(spark, "trees")
    ensemble.save(model_path)
    nodes = {
        (tree, node.id): node
        for tree, node in spark.read.parquet(f"{model_path}/data").collect()
    }
    weights = ensemble.treeWeights

    def iter_leaves(tree: int, node: Row, path: dict[int, tuple]) -> Iterator[Leaf]:
        if node.leftChild < 0:
            low, high, share = np.array(list(path.values())).reshape(-1, 3).T
            # MLlib's boosting margin is half the log-odds.
            log_odds = 2 * weights[tree] * node.prediction
            yield Leaf(
                tree, log_odds, np.array(list(path), dtype=int), low, high, share
            )
            return
        feature, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
        child_bounds = {
            node.leftChild: (low, min(high, threshold)),
            node.rightChild: (max(low, threshold), high),
        }
        for child_id, bounds in child_bounds.items():
            child = nodes[tree, child_id]
            child_share = share * child.impurityStats[0] / node.impurityStats[0]
            yield from iter_leaves(
                tree, child, {**path, feature: (*bounds, child_share)}
            )

    return [
        leaf
        for tree in range(len(weights))
        for leaf in iter_leaves(tree, nodes[tree, 0], {})
    ]


def staged_log_odds(
    leaves: list[Leaf], vectors: np.ndarray, stages: Sequence[int]
) -> np.ndarray:
    """Return each row's log-odds from the first N trees, for each N in `stages`."""
    tree_log_odds = np.zeros((leaves[-1].tree + 1, len(vectors)))
    vectors = np.asfortranarray(vectors)
    for leaf in leaves:
        tree_log_odds[leaf.tree] += leaf.log_odds * leaf.passes(vectors).all(axis=1)
    return tree_log_odds.cumsum(axis=0)[np.asarray(stages) - 1].T


def permuted_log_odds(
    leaves: list[Leaf],
    vectors: np.ndarray,
    permuted_vectors: np.ndarray,
    features: Sequence[int],
) -> np.ndarray:
    """Return each row's baseline log-odds, then its log-odds with each feature permuted in turn.

    Replacement values come from `permuted_vectors`. `features` must include every feature that the
    leaves use.
    """
    vectors, permuted_vectors = np.asfortranarray(vectors), np.asfortranarray(
        permuted_vectors
    )
    baseline, deltas = np.zeros(len(vectors)), {
        feature: np.zeros(len(vectors)) for feature in features
    }
    for leaf in leaves:
        out_of_bounds = ~leaf.passes(vectors)
        permuted_in_bounds = leaf.passes(permuted_vectors)
        num_out_of_bounds = out_of_bounds.sum(axis=1)
        in_leaf = (num_out_of_bounds == 0) * 1.0
        baseline += leaf.log_odds * in_leaf
        for i, feature in enumerate(leaf.features):
            permuted_in_leaf = permuted_in_bounds[:, i] & (
                num_out_of_bounds == out_of_bounds[:, i]
            )
            deltas[feature] += leaf.log_odds * (permuted_in_leaf - in_leaf)
    return np.column_stack([baseline, *(baseline + delta for delta in deltas.values())])


def base_log_odds(leaves: list[Leaf]) -> float:
    """Return the expected log-odds with no feature known: the weighted training mean."""
    return float(sum(leaf.log_odds * leaf.share.prod() for leaf in leaves))


def shapley_values(leaves: list[Leaf], vectors: np.ndarray) -> np.ndarray:
    """Compute the exact Shapley value of the log-odds for each row and feature.

    A leaf's expected output is a product with one factor per feature: 0 or 1 if the feature is
    known, its `share` if not. The Shapley value of such a product is an integral of a polynomial
    (Owen, "Multilinear Extensions of Games", 1972), which Gaussian quadrature gives exactly.
    """
    vectors = np.asfortranarray(vectors)
    values = np.zeros_like(vectors)
    max_path_features = max(len(leaf.features) for leaf in leaves)
    points, weights = np.polynomial.legendre.leggauss(max_path_features // 2 + 1)
    for leaf in leaves:
        deltas = leaf.passes(vectors) - leaf.share
        for point, weight in zip((points + 1) / 2, weights / 2):
            factors = leaf.share + point * deltas
            leave_one_out_products = factors.prod(axis=1, keepdims=True) / factors
            values[:, leaf.features] += (
                weight * leaf.log_odds * deltas * leave_one_out_products
            )
    return values
