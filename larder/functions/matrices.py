"""Executor-side NumPy helpers. Matrices have one row per point."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Maximum number of distances a task computes at once, sized to fit in the CPU cache.
DISTANCES_PER_BATCH = 1 << 17


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix. Null elements become NaN."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return np.asarray(values, dtype=np.float64).reshape(len(list_array), width)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances of shape (centroids, points), bit-identical to the SQL version."""
    sq_distances = np.zeros((len(centroids), len(points)))
    for point_coords, centroid_coords in zip(points.T, centroids.T):
        deltas = point_coords - centroid_coords[:, None]
        sq_distances += np.square(deltas, out=deltas)
    return sq_distances


def fast_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute ``squared_distances`` with one matrix product, up to floating-point rounding."""
    origin = centroids.mean(axis=0)
    points = points - origin
    centroids = centroids - origin
    sq_distances = (-2 * centroids) @ points.T
    sq_distances += np.square(points).sum(axis=1)
    sq_distances += np.square(centroids).sum(axis=1)[:, None]
    return np.maximum(sq_distances, 0, out=sq_distances)


def mean_distances(
    points: np.ndarray, members: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each point's weighted mean Euclidean distance to ``members``, to about 3 digits."""
    origin = weights @ members
    x, y = points - origin, members - origin
    # Add two coordinates for the squared norms so one matrix product yields squared distances.
    left = np.float32(np.column_stack([x, np.square(x).sum(axis=1), np.ones(len(x))]))
    right = np.float32(np.vstack([-2 * y.T, np.ones(len(y)), np.square(y).sum(axis=1)]))
    weights_f32 = np.float32(weights)
    means = np.empty(len(points))
    batch_size = max(1, DISTANCES_PER_BATCH // len(members))
    for start in range(0, len(points), batch_size):
        squared = left[start : start + batch_size] @ right
        means[start : start + batch_size] = (
            np.sqrt(np.abs(squared, out=squared), out=squared) @ weights_f32
        )
    return means


def sums_by_label(
    labels: np.ndarray, values: np.ndarray, label_count: int
) -> np.ndarray:
    """Sum each column of ``values``, grouped by label."""
    sums = [
        np.bincount(labels, weights=column, minlength=label_count)
        for column in values.T
    ]
    return np.column_stack(sums).astype(np.float64)
