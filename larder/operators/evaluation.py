"""Clustering quality metrics and agreement metrics against reference labels."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.matrices import squared_distances, sums_by_label
from larder.functions.names import column
from larder.model import ClusterModel
from larder.operators.lloyd import (
    ClusterMoments,
    cluster_moments,
    nearest_centres,
    split_by_model,
)
from larder.operators.packed import PackedPoints
from larder.operators.silhouette import leave_one_out_factor, silhouette_values


class ModelScore(NamedTuple):
    """Model metrics. An index is None with fewer than two non-empty clusters or a zero divisor."""

    row_count: int
    clusters: int
    cost: float
    silhouette: float | None = None
    calinski_harabasz: float | None = None
    davies_bouldin: float | None = None


def score_models(
    points: PackedPoints, models: Sequence[ClusterModel]
) -> list[ModelScore]:
    """Score all models in two passes: one for cluster moments, one for per-row metrics."""
    if not models:
        return []
    model_moments = cluster_moments(points, models)

    def sum_metrics(values: np.ndarray) -> np.ndarray:
        model_sums = []
        for model, moments in zip(models, model_moments):
            scaled, labels = nearest_centres(values, model)
            assigned = (labels, np.arange(len(labels)))
            sq_dists = squared_distances(scaled, moments.means)
            mean_sq_dists = (
                sq_dists
                + np.where(moments.counts > 0, moments.variances, np.inf)[:, None]
            )
            a = mean_sq_dists[assigned] * leave_one_out_factor(moments.counts)[labels]
            mean_sq_dists[assigned] = np.inf
            b = mean_sq_dists.min(axis=0)
            scores = silhouette_values(a, np.where(np.isfinite(b), b, a))
            terms = np.column_stack([scores, np.sqrt(sq_dists[assigned])])
            model_sums.append(sums_by_label(labels, terms, model.k))
        return np.vstack(model_sums)

    model_sums = split_by_model(points.total(sum_metrics), models)
    return [
        _compute_model_score(moments, *sums.T)
        for moments, sums in zip(model_moments, model_sums)
    ]


def _compute_model_score(
    moments: ClusterMoments, silhouette_sums: np.ndarray, distance_sums: np.ndarray
) -> ModelScore:
    nonempty = moments.counts > 0
    counts = moments.counts[nonempty]
    means = moments.means[nonempty]
    n_rows = int(counts.sum())
    n_clusters = len(counts)
    if n_clusters < 2:
        return ModelScore(n_rows, n_clusters, moments.cost)

    between_scatter = counts @ np.square(means - counts @ means / n_rows).sum(axis=1)
    calinski_harabasz = None
    if moments.scatter > 0 and n_rows > n_clusters:
        calinski_harabasz = float(
            between_scatter
            / (n_clusters - 1)
            / (moments.scatter / (n_rows - n_clusters))
        )

    intra_dists = distance_sums[nonempty] / counts
    centroid_dists = np.sqrt(squared_distances(means, means))
    np.fill_diagonal(centroid_dists, np.inf)
    davies_bouldin = None
    if centroid_dists.all():
        davies_bouldin = float(
            ((intra_dists + intra_dists[:, None]) / centroid_dists).max(axis=1).mean()
        )

    silhouette = float(silhouette_sums.sum() / n_rows)
    return ModelScore(
        n_rows, n_clusters, moments.cost, silhouette, calinski_harabasz, davies_bouldin
    )


def compute_agreement_metrics(labelled_df: DataFrame, reference_col: str) -> DataFrame:
    """Compare each clustering in the ``cluster_ids`` array with the labels in ``reference_col``.

    Returns one row per non-empty ``model_index``, with purity, the adjusted Rand index and mutual
    information normalized by the mean entropy. A metric is null if its divisor is 0. Spark
    aggregates the contingency table, so ``reference_col`` may have any cardinality.
    """
    labels = F.posexplode("cluster_ids").alias("model_index", "cluster")
    keys = ["model_index", "cluster", "category"]
    contingency_df = (
        labelled_df.select(column(reference_col).alias("category"), labels)
        .groupBy(*keys)
        .count()
    )
    grouping_sets = [keys, ["model_index", "cluster"], ["model_index", "category"]]
    marginals_df = contingency_df.groupingSets(grouping_sets, *keys).agg(
        F.grouping_id().alias("level"),
        F.sum("count").alias("size"),
        F.max("count").alias("largest"),
    )
    is_cell, is_cluster, is_category = (F.col("level") == level for level in range(3))
    size = F.col("size").cast("double")
    n_rows = F.sum(F.when(is_cell, F.col("size")))

    def count_pairs(level_filter: Column) -> Column:
        return F.sum(F.when(level_filter, size * (size - 1) / 2))

    def entropy(level_filter: Column) -> Column:
        nats = F.log(n_rows) - F.sum(F.when(level_filter, size * F.log(size))) / n_rows
        return F.when(F.count_if(level_filter) > 1, nats).otherwise(0.0)

    expected_index = count_pairs(is_cluster) * F.try_divide(
        count_pairs(is_category), n_rows.cast("double") * (n_rows - 1) / 2
    )
    max_index = (count_pairs(is_cluster) + count_pairs(is_category)) / 2
    entropy_sum = entropy(is_cluster) + entropy(is_category)
    mutual_info = F.greatest(entropy_sum - entropy(is_cell), F.lit(0.0))
    return marginals_df.groupBy("model_index").agg(
        n_rows.alias("row_count"),
        (F.sum(F.when(is_cluster, F.col("largest"))) / n_rows).alias("purity"),
        F.try_divide(
            count_pairs(is_cell) - expected_index, max_index - expected_index
        ).alias("adjusted_rand"),
        F.try_divide(mutual_info, entropy_sum / 2).alias(
            "normalized_mutual_information"
        ),
    )
