"""Model selection over k and seeds. All candidates share each pass over the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.names import columns
from larder.model import ClusterModel, as_points
from larder.operators.cleaning import require_min_rows
from larder.operators.evaluation import compute_agreement_metrics, score_models
from larder.operators.kmeans import DEFAULT_K, require_valid_k
from larder.operators.lloyd import cluster_moments, refine_centres
from larder.operators.packed import packed
from larder.operators.sampling import DEFAULT_SEED
from larder.operators.scoring import assign_clusters_per_model
from larder.operators.seeding import initialize_centres
from larder.operators.statistics import fit_scaling, scaled_names, standardize
from larder.sources.scratch import cached
from larder.sources.tables import create_small_df

# In choose_k, a fit stops once an iteration reduces its cost by less than this fraction.
MIN_GAIN = 0.001

_FIT_SCHEMA = "centres array<array<double>>, cost double"


@dataclass(frozen=True)
class Selection:
    best: ClusterModel
    candidates: DataFrame


def initialize_models(
    rows: DataFrame,
    features: Sequence[str],
    key: str,
    runs: Sequence[tuple[int, int]],
    **kwargs,
) -> list[ClusterModel]:
    """Fit the scaling on ``rows`` and return an initial model for each (k, seed) in ``runs``."""
    require_valid_k(min(k for k, _ in runs))
    require_min_rows(rows, 1)
    scaling = fit_scaling(rows, features)
    points = standardize(rows, scaling).withColumn("_all", F.lit(0))
    centres_df = initialize_centres(
        points, ["_all"], scaled_names(features), key, runs, **kwargs
    )
    centres_by_run = {(row.k, row.seed): row.centres for row in centres_df.collect()}
    return [ClusterModel(scaling, as_points(centres_by_run[run])) for run in runs]


def choose_k(
    rows: DataFrame,
    features: Sequence[str],
    key: str,
    k_values: Sequence[int] = range(2, 11),
    seed: int = DEFAULT_SEED,
) -> Selection:
    """Fit each k and select the highest silhouette over all rows, breaking ties by smallest k."""
    k_values = sorted(set(k_values))
    with cached(rows.select(*columns([key, *features]))) as rows, packed(
        rows, features
    ) as points:
        initial_models = initialize_models(
            rows, features, key, [(k, seed) for k in k_values]
        )
        models = [
            fit.model
            for fit in refine_centres(points, initial_models, min_gain=MIN_GAIN)
        ]
        scores = score_models(points, models)

    silhouettes = [
        -1.0 if score.silhouette is None else score.silhouette for score in scores
    ]
    best_idx = silhouettes.index(max(silhouettes))
    candidates = [
        (k, model.centres, score.cost, score.silhouette, k == k_values[best_idx])
        for k, model, score in zip(k_values, models, scores)
    ]
    schema = f"k int, {_FIT_SCHEMA}, silhouette double, is_best boolean"
    return Selection(
        models[best_idx], create_small_df(rows.sparkSession, candidates, schema)
    )


def choose_seed(
    rows: DataFrame,
    features: Sequence[str],
    key: str,
    seeds: Sequence[int] = range(DEFAULT_SEED, DEFAULT_SEED + 5),
    k: int = DEFAULT_K,
) -> Selection:
    """Fit once per seed, select the lowest-cost run and measure each run's agreement with it.

    Each run uses a single plain k-means++ initialization. A more robust initialization would
    mask the seed sensitivity being measured.
    """
    seeds = sorted(set(seeds))
    with cached(rows.select(*columns([key, *features]))) as rows, packed(
        rows, features
    ) as points:
        runs = [(k, seed) for seed in seeds]
        initial_models = initialize_models(
            rows, features, key, runs, attempts=1, iterations=0
        )
        models = [fit.model for fit in refine_centres(points, initial_models)]
        costs = [moments.cost for moments in cluster_moments(points, models)]
        best_idx = costs.index(min(costs))
        labelled = assign_clusters_per_model(rows, models).withColumn(
            "best", F.col("cluster_ids")[best_idx]
        )
        # The adjusted Rand index is undefined only if both clusterings are trivial, hence equal.
        ari_df = (
            compute_agreement_metrics(labelled, "best")
            .select("model_index", "adjusted_rand")
            .fillna(1.0)
        )
        ari_by_model = dict(ari_df.collect())

    candidates = [
        (seed, model.centres, cost, idx == best_idx, ari_by_model[idx])
        for idx, (seed, model, cost) in enumerate(zip(seeds, models, costs))
    ]
    schema = f"seed int, {_FIT_SCHEMA}, is_best boolean, adjusted_rand double"
    return Selection(
        models[best_idx], create_small_df(rows.sparkSession, candidates, schema)
    )
