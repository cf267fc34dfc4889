"""Feature binning for histogram-based gradient boosting."""

from collections.abc import Iterator, Sequence
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import functions as F

from regulars.churn.inputs import NUMERIC_FEATURES, TrainingSide

NUMERIC_BINS = 32
ANCHORS = 16_384
# Maximum bin combinations in a feature group, whose joint histogram takes one update per user.
_MAX_COMBINATIONS = 1024


class Bins(NamedTuple):
    """Bin edges (`cuts`) of numeric features and cardinalities (`values`) of categorical ones."""

    cuts: list[np.ndarray]
    values: list[int]

    @property
    def sizes(self) -> list[int]:
        """The number of bins per feature."""
        return [*(len(edges) + 1 for edges in self.cuts), *self.values]

    @property
    def groups(self) -> list[list[int]]:
        """The `sizes`, grouped by consecutive features that share a joint histogram."""
        groups: list[list[int]] = []
        for size in self.sizes:
            if not groups or np.prod(groups[-1]) * size > _MAX_COMBINATIONS:
                groups.append([])
            groups[-1].append(size)
        return groups

    def of(self, features: np.ndarray) -> np.ndarray:
        """Return bin indices for a matrix with one row per feature and zero-indexed categories."""
        numeric_bins = [
            np.searchsorted(edges, values) for edges, values in zip(self.cuts, features)
        ]
        bins = np.vstack([*numeric_bins, features[len(numeric_bins) :]])
        return bins.astype(np.min_scalar_type(max(self.sizes)), order="C")

    def combined(self, bins: np.ndarray, churn: np.ndarray) -> list[np.ndarray]:
        """Encode each user's label and bin indices as a single integer per feature group."""
        feature_bins, codes = iter(bins), []
        for sizes in self.groups:
            code = churn.astype(np.min_scalar_type(2 * np.prod(sizes)))
            for size in sizes:
                code *= size
                code += next(feature_bins)
            codes.append(code)
        return codes


def fit_bin_edges(
    train_set: TrainingSide, blocks: RDD, holdout_folds: Sequence[int], seed: int
) -> dict[int, list[np.ndarray]]:
    """For each held-out fold, fit equal-weight numeric bin edges on the remaining folds.

    `blocks` holds matrices of fold, label and numeric features. Every user is counted at the nearest
    of a bounded sample of anchor values, so sampling only determines the candidate edges.
    """
    sample = train_set.rows.orderBy(
        F.xxhash64("user_id", F.lit(seed)), "user_id"
    ).limit(ANCHORS)
    anchors = [
        np.unique(values)
        for values in sample.select(*NUMERIC_FEATURES).toArrow().columns
    ]
    folds = np.unique([fold for fold, _ in train_set.counts])

    def count_by_anchor(block: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        groups = 2 * np.searchsorted(folds, block[:, 0]) + block[:, 1].astype(int)
        for i, values in enumerate(anchors):
            cells = groups * len(values) + np.searchsorted(
                _midpoints(values), block[:, 2 + i]
            )
            counts = np.bincount(cells, minlength=len(folds) * 2 * len(values))
            yield i, counts.reshape(len(folds), 2, -1)

    counts = blocks.flatMap(count_by_anchor).reduceByKey(add).collectAsMap()
    return {
        fold: [
            _weighted_quantile_edges(
                values,
                train_set.class_weights(fold) @ counts[i][folds != fold].sum(axis=0),
            )
            for i, values in enumerate(anchors)
        ]
        for fold in holdout_folds
    }


def _midpoints(values: np.ndarray) -> np.ndarray:
    return (values[:-1] + values[1:]) / 2


def _weighted_quantile_edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    candidates = _midpoints(values[weights > 0])
    cum_weights = np.cumsum(weights[weights > 0])
    if len(candidates) < NUMERIC_BINS:
        return candidates
    ranks = np.arange(1, NUMERIC_BINS)
    nearest = np.searchsorted(
        _midpoints(cum_weights), ranks * (cum_weights[-1] / NUMERIC_BINS), "right"
    )
    # Shift edges that collide on a heavily weighted value to the following candidates.
    edge_indices = np.maximum.accumulate(nearest - ranks) + ranks
    return candidates[edge_indices[edge_indices < len(candidates)]]
