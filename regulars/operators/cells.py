"""Fixed-size summaries of arbitrarily large point sets.

Each point is assigned to the cell of its nearest anchor, and each cell stores the exact count, mean
and variance of its points. Anchors are sampled from a mixture of a uniform distribution and one
weighted by squared distance from the global mean, as in Bachem, Lucic and Krause, "Scalable k-Means
Clustering via Lightweight Coresets" (2018), so outliers get their own cells.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from regulars.functions.formulas import double, squared_distance, uniform_draw
from regulars.functions.matrices import find_nearest_centres, sums_by_label
from regulars.operators.blocks import Blocks

ANCHORS = 1024


class Cells(NamedTuple):
    """Statistics for each non-empty cell; `variance` is the mean squared distance from `mean`."""

    group: np.ndarray
    weight: np.ndarray
    mean: np.ndarray
    variance: np.ndarray


class PointCloud(Blocks):
    """Matrix blocks in which each row holds the coordinates of a point."""

    def __init__(self, rows: DataFrame, key: str, coordinates: Sequence[str]):
        self._axes = [f"x{i}" for i in range(len(coordinates))]
        self._points = rows.selectExpr(
            *(f"{expr} AS {axis}" for expr, axis in zip(coordinates, self._axes))
        )
        self.size, self._variance, *self._mean = self._points.selectExpr(
            "count(*)",
            " + ".join(f"var_pop({axis})" for axis in self._axes),
            *(f"avg({axis})" for axis in self._axes),
        ).first()
        super().__init__(rows, key, coordinates, self.size)

    def summarise(
        self,
        seed: int,
        num_anchors: int = ANCHORS,
        distance_fraction: float = 0.5,
        centres: np.ndarray | None = None,
    ) -> Cells:
        """Compute cell statistics for a non-empty point cloud.

        `distance_fraction` is the fraction of the anchor sampling weight based on distance. If
        `centres` is given, cells are split by nearest centre, whose index becomes their `group`.
        """
        anchors = self._draw_anchors(seed, num_anchors, distance_fraction)
        num_cells = len(anchors) * (1 if centres is None else len(centres))

        def compute_moments(points: np.ndarray) -> np.ndarray:
            cell_ids = find_nearest_centres(points, anchors)
            offsets = points - anchors[cell_ids]
            if centres is not None:
                cell_ids += find_nearest_centres(points, centres) * len(anchors)
            values = np.column_stack(
                [np.ones(len(points)), (offsets**2).sum(axis=1), offsets]
            )
            return sums_by_label(cell_ids, values, num_cells)

        sums = self.total(compute_moments).reshape(num_cells, -1)
        non_empty = np.flatnonzero(sums[:, 0])
        weight = sums[non_empty, 0]
        means = sums[non_empty] / sums[non_empty, :1]
        variance = np.maximum(means[:, 1] - (means[:, 2:] ** 2).sum(axis=1), 0)
        group_ids, anchor_ids = np.divmod(non_empty, len(anchors))
        return Cells(group_ids, weight, anchors[anchor_ids] + means[:, 2:], variance)

    def _draw_anchors(
        self, seed: int, num_anchors: int, distance_fraction: float
    ) -> np.ndarray:
        """Take a weighted sample of distinct points by keeping the smallest exponential keys."""
        squared_distance_expr = squared_distance(self._axes, map(double, self._mean))
        distance_scale = double(distance_fraction / (self._variance or 1.0))
        weight_expr = f"count * ({double(1 - distance_fraction)} + {distance_scale} * {squared_distance_expr})"
        # Quantise coordinates before hashing to mask rounding errors from floating-point sums.
        uniform_expr = uniform_draw(
            seed, *(f"floor({axis} * 1000003 + 0.37D)" for axis in self._axes)
        )
        point_counts = self._points.groupBy(*self._axes).count()
        keyed_points = point_counts.selectExpr(
            f"-ln({uniform_expr}) / ({weight_expr}) AS wait", *self._axes
        )
        anchors = (
            keyed_points.orderBy(*keyed_points.columns).limit(num_anchors).toArrow()
        )
        return np.column_stack([anchors[axis].to_numpy() for axis in self._axes])
