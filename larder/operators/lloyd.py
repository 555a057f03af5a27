"""Lloyd's algorithm with given initial centres, sharing each pass across multiple models.

MLlib's DataFrame k-means can neither start from given centres nor share a pass among models.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from larder.functions.matrices import squared_distances, sums_by_label
from larder.model import ClusterModel
from larder.operators.packed import PackedPoints

MAX_ITERATIONS = 20
TOLERANCE = 1e-4


@dataclass(frozen=True)
class ClusterMoments:
    """Summary statistics of the rows assigned to each cluster of a model, in scaled units."""

    counts: np.ndarray
    costs: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @property
    def cost(self) -> float:
        """The sum of squared distances from all rows to their assigned centres."""
        return float(self.costs.sum())

    @property
    def scatter(self) -> float:
        """The sum of squared distances from all rows to their cluster means."""
        return float(self.counts @ self.variances)


@dataclass(frozen=True)
class Refinement:
    model: ClusterModel
    iterations: int


def nearest_centres(
    values: np.ndarray, model: ClusterModel
) -> tuple[np.ndarray, np.ndarray]:
    """Scale a matrix of raw points and return the scaled points and their cluster ids."""
    points = model.scaling.scale(values)
    return points, squared_distances(points, np.array(model.centres)).argmin(axis=0)


def split_by_model(
    stacked: np.ndarray, models: Sequence[ClusterModel]
) -> list[np.ndarray]:
    """Split an array with one row per centre of every model into one array per model."""
    return np.split(stacked, np.cumsum([model.k for model in models])[:-1])


def cluster_moments(
    points: PackedPoints, models: Sequence[ClusterModel]
) -> list[ClusterMoments]:
    """Compute cluster moments for all models in one pass. An empty cluster's mean is its centre."""

    def sum_moments(values: np.ndarray) -> np.ndarray:
        model_sums = []
        for model in models:
            scaled, labels = nearest_centres(values, model)
            # Offsets from the centre are small, which keeps the variances numerically stable.
            offsets = scaled - np.array(model.centres)[labels]
            terms = np.column_stack(
                [np.ones(len(labels)), np.square(offsets).sum(axis=1), offsets]
            )
            model_sums.append(sums_by_label(labels, terms, model.k))
        return np.vstack(model_sums)

    moments = []
    for model, sums in zip(models, split_by_model(points.total(sum_moments), models)):
        counts, costs = sums[:, 0], sums[:, 1]
        divisors = np.maximum(counts, 1)
        shifts = sums[:, 2:] / divisors[:, None]
        variances = costs / divisors - np.square(shifts).sum(axis=1)
        # For identical points the subtraction leaves only rounding error, so clamp it to zero.
        variances[variances <= 1e-11 * costs / divisors] = 0
        means = np.array(model.centres) + shifts
        moments.append(ClusterMoments(counts.astype(np.int64), costs, means, variances))
    return moments


def refine_centres(
    points: PackedPoints,
    models: Sequence[ClusterModel],
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    min_gain: float = 0.0,
) -> list[Refinement]:
    """Iteratively update each centre to its cluster mean, preserving scalings and ids.

    A model converges after the first iteration that moves none of its centres by more than
    ``tolerance``, or that reduces its cost by less than the fraction ``min_gain``.
    """
    results = [Refinement(model, 0) for model in models]
    active_indices = list(range(len(models)))
    for iteration in range(1, max_iterations + 1):
        if not active_indices:
            break
        active_models = {index: results[index].model for index in active_indices}
        model_moments = cluster_moments(points, list(active_models.values()))
        for (index, model), moments in zip(active_models.items(), model_moments):
            shift_norms = np.linalg.norm(
                moments.means - np.array(model.centres), axis=1
            )
            gain = moments.counts @ np.square(shift_norms)
            results[index] = Refinement(model.with_centres(moments.means), iteration)
            if shift_norms.max() <= tolerance or gain < min_gain * moments.cost:
                active_indices.remove(index)
    return results
