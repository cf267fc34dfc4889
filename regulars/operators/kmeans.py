"""k-means for several values of k at once.

On heavy-tailed data a single initialisation often converges to a poor local optimum, and MLlib's
estimator supports neither restarts nor initial centres. Restarts therefore run on the point cloud's
cell summary, and the best result for each k is refined on all points with Lloyd's algorithm. All
values of k share each pass.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from regulars.errors import DataCheckError
from regulars.functions.matrices import (
    find_nearest_centres,
    squared_distances,
    sums_by_label,
)
from regulars.operators.cells import ANCHORS, Cells, PointCloud

RESTARTS = 20
# A fit has converged when every centre is within this distance of the mean of its points.
TOLERANCE = 0.005
MAX_PASSES = 300


class Clustering(NamedTuple):
    """Cluster centres and the sum of squared distances from each point to its nearest centre."""

    centres: np.ndarray
    inertia: float


def fit_kmeans(
    cloud: PointCloud, k_values: Sequence[int], seed: int, max_passes: int = MAX_PASSES
) -> dict[int, Clustering]:
    """Fit a clustering for each k in `k_values` that does not exceed the number of distinct points.

    Raises `DataCheckError` if the centres do not converge within `max_passes`.
    """
    if max(k_values) > ANCHORS:
        raise DataCheckError(f"k-means can start from at most {ANCHORS} centres")
    if not cloud.size:
        return {}
    cells = cloud.summarise(seed)
    active_centres = {
        k: _best_initial_centres(cells, k, seed)
        for k in k_values
        if k <= len(cells.weight)
    }
    fitted, passes = {}, 0
    while active_centres:
        if passes == max_passes:
            raise DataCheckError(
                f"k-means has not settled in {passes} passes for k = {list(active_centres)}"
            )
        passes += 1
        for k, sums in _cluster_sums(cloud, active_centres).items():
            fitted[k] = Clustering(active_centres[k], float(sums[:, -1].sum()))
            active_centres[k] = _update_centres(sums[:, :-1], cells)
            if (
                np.linalg.norm(active_centres[k] - fitted[k].centres, axis=1).max()
                <= TOLERANCE
            ):
                del active_centres[k]
    return fitted


def _cluster_sums(
    cloud: PointCloud, centres_by_k: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Return the point count, coordinate sums and sum of squared distances per k and centre."""
    all_centres = list(centres_by_k.values())

    def compute_partial_sums(points: np.ndarray) -> np.ndarray:
        sums = []
        for centres in all_centres:
            labels = find_nearest_centres(points, centres)
            costs = ((points - centres[labels]) ** 2).sum(axis=1)
            values = np.column_stack([np.ones(len(points)), points, costs])
            sums.append(sums_by_label(labels, values, len(centres)))
        return np.concatenate(sums)

    stacked = cloud.total(compute_partial_sums).reshape(sum(centres_by_k), -1)
    return dict(
        zip(centres_by_k, np.split(stacked, np.cumsum(list(centres_by_k))[:-1]))
    )


def _update_centres(sums: np.ndarray, cells: Cells) -> np.ndarray:
    """Compute means from weights and weighted sums; reseed empty clusters at the costliest cell."""
    non_empty = sums[:, 0] > 0
    centres = sums[:, 1:] / np.where(non_empty, sums[:, 0], 1)[:, None]
    for empty_index in np.flatnonzero(~non_empty):
        centres[empty_index] = cells.mean[_costs(cells, centres[non_empty]).argmax()]
        non_empty[empty_index] = True
    return centres


def _costs(cells: Cells, centres: np.ndarray) -> np.ndarray:
    return cells.weight * squared_distances(centres, cells.mean).min(axis=0)


def _best_initial_centres(cells: Cells, k: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng([seed, k])
    candidates = [
        _run_lloyd(cells, _init_kmeans_plus_plus(cells, k, rng))
        for _ in range(RESTARTS)
    ]
    return min(candidates, key=lambda centres: _costs(cells, centres).sum())


def _init_kmeans_plus_plus(
    cells: Cells, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialise with k-means++, sampling each new centre in proportion to its current cost."""
    centre_indices, weights = [], cells.weight
    for _ in range(k):
        centre_indices.append((weights / rng.exponential(size=len(weights))).argmax())
        weights = _costs(cells, cells.mean[centre_indices])
    return cells.mean[centre_indices]


def _run_lloyd(cells: Cells, centres: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on the weighted cells."""
    weighted = np.column_stack([cells.weight, cells.mean * cells.weight[:, None]])
    for _ in range(MAX_PASSES):
        labels = find_nearest_centres(cells.mean, centres)
        new_centres = _update_centres(
            sums_by_label(labels, weighted, len(centres)), cells
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres
