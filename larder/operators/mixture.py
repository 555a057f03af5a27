"""Soft clustering with a Gaussian mixture fitted by expectation-maximization over all rows.

MLlib's ``GaussianMixture`` has no covariance floor, so a component collapses onto any heavily
duplicated product. It also cannot be initialized from k-means centres.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.matrices import to_list_array, to_matrix
from larder.functions.names import columns
from larder.model import Scaling
from larder.operators.cleaning import require_min_rows
from larder.operators.kmeans import DEFAULT_K
from larder.operators.packed import PackedPoints, packed
from larder.operators.sampling import DEFAULT_SEED
from larder.operators.selection import initialize_models
from larder.sources.scratch import cached

# Minimum component variance in any direction: a standard deviation of 0.1 in scaled units.
VARIANCE_FLOOR = 0.01

MAX_ITERATIONS = 50

# Fitting stops once the mean log-likelihood per row improves by less than this.
TOLERANCE = 1e-3


@dataclass(frozen=True)
class Mixture:
    """Weights, means and full covariances of the components, in scaled units."""

    scaling: Scaling
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def posterior(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return responsibilities (one row per component) and log-likelihoods for scaled points."""
        log_probs = []
        for weight, mean, covariance in zip(self.weights, self.means, self.covariances):
            cholesky = np.linalg.cholesky(covariance)
            whitened = np.linalg.inv(cholesky) @ (points - mean).T
            log_normalizer = (
                np.log(np.diag(cholesky)).sum() + len(mean) * np.log(2 * np.pi) / 2
            )
            log_probs.append(
                np.log(weight) - log_normalizer - np.square(whitened).sum(axis=0) / 2
            )
        max_log_prob = np.max(log_probs, axis=0)
        densities = np.exp(log_probs - max_log_prob)
        totals = densities.sum(axis=0)
        return densities / totals, max_log_prob + np.log(totals)


def fit_mixture(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
) -> Mixture:
    """Standardize the rows and fit k components, starting from k-means centres."""
    with cached(df.select(*columns([key, *features]))) as df, packed(
        df, features
    ) as points:
        require_min_rows(df, k)
        [initial_model] = initialize_models(df, features, key, [(k, seed)])
        # With fewer than k distinct points, some components share a centre and its rows.
        centres = np.resize(initial_model.centres, (k, len(features)))
        # Minimal spherical covariances make the first EM step act as a k-means step.
        # Larger ones would merge neighbouring components.
        covariances = np.tile(VARIANCE_FLOOR * np.eye(len(features)), (k, 1, 1))
        mixture = Mixture(
            initial_model.scaling, np.full(k, 1 / k), centres, covariances
        )
        prev_log_likelihood = -np.inf
        for _ in range(MAX_ITERATIONS):
            mixture, log_likelihood = _iterate(points, mixture)
            if log_likelihood - prev_log_likelihood < TOLERANCE:
                break
            prev_log_likelihood = log_likelihood
    return mixture


def _iterate(points: PackedPoints, mixture: Mixture) -> tuple[Mixture, float]:
    """Run one EM step. Return the updated mixture and the input mixture's mean log-likelihood."""
    k, width = mixture.means.shape

    def compute_sufficient_stats(values: np.ndarray) -> np.ndarray:
        scaled = mixture.scaling.scale(values)
        responsibilities, log_likelihoods = mixture.posterior(scaled)
        # With a leading 1, one matrix product gives a component's weight, sums and second moments.
        augmented = np.column_stack([np.ones(len(scaled)), scaled])
        moment_sums = [
            (augmented.T * weights) @ augmented for weights in responsibilities
        ]
        return np.append(moment_sums, log_likelihoods.sum())

    totals = points.total(compute_sufficient_stats)
    moment_sums = totals[:-1].reshape(k, width + 1, width + 1)
    soft_counts = np.maximum(moment_sums[:, 0, 0], np.finfo(float).tiny)
    means = moment_sums[:, 0, 1:] / soft_counts[:, None]
    second_moments = moment_sums[:, 1:, 1:] / soft_counts[:, None, None]
    eigvals, eigvecs = np.linalg.eigh(
        second_moments - means[:, :, None] * means[:, None, :]
    )
    covariances = (
        eigvecs * np.maximum(eigvals, VARIANCE_FLOOR)[:, None, :]
    ) @ eigvecs.transpose(0, 2, 1)
    updated_mixture = Mixture(
        mixture.scaling, soft_counts / soft_counts.sum(), means, covariances
    )
    return updated_mixture, totals[-1] / soft_counts.sum()


def assign_probabilities(df: DataFrame, mixture: Mixture) -> DataFrame:
    """Add component ``probabilities``, the most likely ``cluster_id`` and its ``probability``."""
    features = mixture.scaling.features

    @F.arrow_udf("array<double>")
    def component_probabilities(vectors: pa.Array) -> pa.Array:
        responsibilities, _ = mixture.posterior(
            mixture.scaling.scale(to_matrix(vectors, len(features)))
        )
        return to_list_array(responsibilities.T)

    scored_df = df.withColumn(
        "probabilities", component_probabilities(F.array(*columns(features)))
    )
    max_probability = F.array_max("probabilities")
    cluster_id = (F.array_position("probabilities", max_probability) - 1).cast("int")
    return scored_df.withColumns(
        {"cluster_id": cluster_id, "probability": max_probability}
    )
