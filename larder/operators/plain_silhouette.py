"""The standard silhouette score, using non-squared distances.

Mean non-squared distances cannot be derived from moments. Each row is scored against a weighted
coreset of each cluster instead, so the result is exact for small clusters and approximate for
larger ones. The coresets are bounded by the model size and are shipped in the task closure.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.matrices import mean_distances, squared_distances, to_matrix
from larder.functions.names import columns
from larder.operators.sampling import DEFAULT_SEED, build_coreset
from larder.operators.silhouette import leave_one_out_factor, silhouette_values

# Coreset size per cluster, which gives an estimation error of about 0.005.
SUMMARY_ROWS = 2048


@dataclass(frozen=True)
class _ClusterSummary:
    """Sampled members of a cluster, with weights normalized to sum to 1."""

    members: np.ndarray
    weights: np.ndarray
    cluster_rows: int

    @classmethod
    def of(cls, coreset: pa.Table, coordinate_cols: Sequence[str]) -> _ClusterSummary:
        members = np.column_stack(
            [coreset[name].to_numpy() for name in coordinate_cols]
        )
        weights = coreset["weight"].to_numpy()
        return cls(members, weights / weights.sum(), coreset["group_rows"][0].as_py())

    @property
    def mean(self) -> np.ndarray:
        return self.weights @ self.members

    @property
    def variance(self) -> float:
        return self.weights @ np.square(self.members - self.mean).sum(axis=1)


def estimate_plain_silhouettes(
    assigned_df: DataFrame,
    coordinate_cols: Sequence[str],
    key: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each cluster's exact size and mean silhouette (null if there is only one cluster)."""
    coreset = build_coreset(
        assigned_df, ["cluster_id"], coordinate_cols, key, SUMMARY_ROWS, [seed]
    ).toArrow()
    cluster_ids = np.unique(coreset["cluster_id"].to_numpy())
    summaries = [
        _ClusterSummary.of(
            coreset.filter(pc.field("cluster_id") == int(cluster_id)), coordinate_cols
        )
        for cluster_id in cluster_ids
    ]

    @F.arrow_udf("double")
    def plain_silhouette(labels: pa.Array, vectors: pa.Array) -> pa.Array:
        cluster_indices = np.searchsorted(cluster_ids, labels.to_numpy())
        return pa.array(
            _compute_silhouettes(
                to_matrix(vectors, len(coordinate_cols)), cluster_indices, summaries
            )
        )

    score = F.lit(None).cast("double")
    if len(summaries) > 1:
        score = plain_silhouette("cluster_id", F.array(*columns(coordinate_cols)))
    return assigned_df.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_count"), F.avg(score).alias("silhouette")
    )


def _compute_silhouettes(
    points: np.ndarray, cluster_indices: np.ndarray, summaries: list[_ClusterSummary]
) -> np.ndarray:
    is_own_cluster = np.arange(len(summaries))[:, None] == cluster_indices

    # By Jensen's inequality, the squared mean distance lies between these bounds. This prunes
    # most candidates for the nearest other cluster before computing distances to their members.
    lower_bounds = squared_distances(
        points, np.array([summary.mean for summary in summaries])
    )
    upper_bounds = lower_bounds + np.array(
        [[summary.variance] for summary in summaries]
    )
    needs_distance = is_own_cluster | (
        lower_bounds <= np.where(is_own_cluster, np.inf, upper_bounds).min(axis=0)
    )

    distances = np.full(lower_bounds.shape, np.inf)
    for cluster_distances, mask, summary in zip(distances, needs_distance, summaries):
        cluster_distances[mask] = mean_distances(
            points[mask], summary.members, summary.weights
        )
    correction_factors = leave_one_out_factor(
        np.array([summary.cluster_rows for summary in summaries])
    )
    intra_distances = (
        distances[cluster_indices, np.arange(len(cluster_indices))]
        * correction_factors[cluster_indices]
    )
    return silhouette_values(
        intra_distances, np.where(is_own_cluster, np.inf, distances).min(axis=0)
    )
