"""Row-wise NumPy computations as column expressions, for arithmetic that SQL cannot express."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_ROWS = 256


def to_double_array(exprs: Iterable[str]) -> Column:
    """Combine SQL expressions into a single array column of doubles."""
    casts_sql = ", ".join(f"double({expr})" for expr in exprs)
    return F.expr(f"array({casts_sql})")


def map_rows(
    kernel: Callable[[np.ndarray], np.ndarray], vectors: Column | str
) -> Column:
    """Apply a matrix-to-matrix function to equal-length arrays, one Arrow batch at a time.

    The kernel receives nulls as NaN. It must process each row independently of the rest of the batch.
    """

    @F.arrow_udf("array<double>")
    def apply(batch: pa.Array) -> pa.Array:
        matrix = batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
        result = np.asarray(kernel(matrix), dtype=np.float64)
        offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
        return pa.ListArray.from_arrays(offsets, result.ravel())

    return apply(vectors)


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between `points` and `other_points`."""
    distances = points @ (-2 * other_points.T)
    distances += np.einsum("ij,ij->i", other_points, other_points)
    distances += np.einsum("ij,ij->i", points, points)[:, None]
    return np.maximum(distances, 0, out=distances)


def apply_in_chunks(
    kernel: Callable[[np.ndarray], np.ndarray], matrix: np.ndarray
) -> np.ndarray:
    """Apply a row-wise kernel in chunks so that its temporary arrays fit in the CPU cache."""
    offsets = range(0, len(matrix), _CHUNK_ROWS)
    return np.concatenate(
        [kernel(matrix[offset : offset + _CHUNK_ROWS]) for offset in offsets]
    )


def find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centre for each point."""
    half_squared_norms = np.einsum("ij,ij->i", centres, centres) / 2
    return apply_in_chunks(
        lambda chunk: (chunk @ centres.T - half_squared_norms).argmax(axis=1), points
    )


def sums_by_label(
    labels: np.ndarray, values: np.ndarray, num_labels: int
) -> np.ndarray:
    """Sum the rows of `values` by label; row `i` of the result is the sum for label `i`."""
    return np.stack(
        [np.bincount(labels, column, num_labels) for column in values.T], axis=1
    )
