"""Fit a standardization and k-means pipeline with MLlib.

A single k-means run can converge to a poor local optimum, especially with many duplicate rows.
A search on a small sample therefore provides baseline centres, and the fit is restarted with
another seed if the baseline cost is substantially lower. Both costs are summed over all rows,
and the same criterion applies for every k and feature count.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.matrices import fast_squared_distances, to_matrix
from larder.operators.cleaning import require_min_rows
from larder.operators.lloyd import MAX_ITERATIONS, TOLERANCE
from larder.operators.sampling import DEFAULT_SEED, inclusion_probability
from larder.operators.seeding import search_centres

log = logging.getLogger(__name__)

DEFAULT_K = 5

# A fit is poor if its cost exceeds this multiple of the baseline cost.
POOR_COST_RATIO = 1.3
MAX_RESTARTS = 5
COST_EPSILON = 1e-12

# The baseline sample has about SAMPLE_ROWS + k * SAMPLE_ROWS_PER_CENTRE rows.
SAMPLE_ROWS = 2000
SAMPLE_ROWS_PER_CENTRE = 20
SEARCH_ATTEMPTS = 8

RAW_VECTOR = "raw_features"
SCALED_VECTOR = "features"


def build_assembler(features: Sequence[str]) -> VectorAssembler:
    """Build a vector assembler that preserves feature order and fails on null or NaN."""
    return VectorAssembler(
        inputCols=list(features), outputCol=RAW_VECTOR, handleInvalid="error"
    )


def require_valid_k(k: int) -> None:
    if k < 2:
        raise ValueError(f"k must be at least 2, got {k}")


def fit_pipeline(
    training_df: DataFrame,
    features: Sequence[str],
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    max_restarts: int = MAX_RESTARTS,
) -> PipelineModel:
    """Fit a scaling and k-means pipeline whose ``transform`` adds ``cluster_id``.

    ``training_df`` is scanned several times, so cache or materialize it first. If ``max_restarts``
    is 0, the run from ``seed`` is kept regardless of cost. The last stage's ``getSeed`` returns
    the seed of the selected run.
    """
    require_valid_k(k)
    require_min_rows(training_df, k)
    scaler = StandardScaler(
        inputCol=RAW_VECTOR, outputCol=SCALED_VECTOR, withMean=True, withStd=True
    )
    scaling_model = Pipeline(stages=[build_assembler(features), scaler]).fit(
        training_df
    )
    scaled_df = scaling_model.transform(training_df)
    kmeans = KMeans(
        featuresCol=SCALED_VECTOR,
        predictionCol="cluster_id",
        k=k,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )

    def fit(param_overrides: dict) -> PipelineModel:
        return PipelineModel(
            [*scaling_model.stages, kmeans.fit(scaled_df, param_overrides)]
        )

    # The baseline search is independent of the fit and uses the idle time between its iterations.
    with ThreadPoolExecutor(1) as pool:
        compute_baseline = inheritable_thread_target(training_df.sparkSession)(
            _compute_baseline_cost
        )
        width = len(scaling_model.stages[-1].mean)
        baseline_future = (
            pool.submit(compute_baseline, scaled_df, k, width, seed)
            if max_restarts
            else None
        )
        best_model = fit({})
    # With many duplicates, two k-means|| steps may find fewer than k distinct points.
    if count_nonempty_clusters(best_model) < k and _cost(best_model) > COST_EPSILON:
        best_model = fit({kmeans.initSteps: 2 * k})
    if not max_restarts or _cost(best_model) <= COST_EPSILON:
        return best_model

    baseline_cost = baseline_future.result()
    for restart in range(1, max_restarts + 1):
        if _cost(best_model) <= POOR_COST_RATIO * baseline_cost + COST_EPSILON:
            break
        log.info(
            "Restarting: the cost is %g, but %g is within reach",
            _cost(best_model),
            baseline_cost,
        )
        candidate = fit({kmeans.seed: seed + restart})
        best_model = min(
            best_model,
            candidate,
            key=lambda model: (-count_nonempty_clusters(model), _cost(model)),
        )
    if (best_seed := best_model.stages[-1].getSeed()) != seed:
        log.warning(
            "The fit from seed %d was poor; keeping the one from seed %d",
            seed,
            best_seed,
        )
    return best_model


def _cost(model: PipelineModel) -> float:
    return model.stages[-1].summary.trainingCost


def _compute_baseline_cost(scaled: DataFrame, k: int, width: int, seed: int) -> float:
    """Search a weighted sample for the best centres and return their cost over all rows."""
    sample_size = SAMPLE_ROWS + SAMPLE_ROWS_PER_CENTRE * k

    # Standardized rows have zero mean and a mean squared norm equal to the feature count.
    points_df = scaled.select(vector_to_array(F.col(SCALED_VECTOR)).alias("point"))
    relative_sq_norm = (
        F.aggregate("point", F.lit(0.0), lambda acc, x: acc + x * x) / width
    )
    probability = inclusion_probability(
        sample_size, F.lit(scaled.count()), relative_sq_norm
    )
    sample = (
        points_df.withColumn("chance", probability)
        .filter(F.rand(seed) < F.col("chance"))
        .toArrow()
    )
    sample_points = to_matrix(sample["point"], width)
    weights = 1 / sample["chance"].to_numpy()
    centres = search_centres(
        sample_points, weights, k, seed, SEARCH_ATTEMPTS, MAX_ITERATIONS
    )

    def compute_batch_costs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sq_dists = fast_squared_distances(to_matrix(batch["point"], width), centres)
            yield pa.record_batch({"cost": [sq_dists.min(axis=0).sum()]})

    return (
        points_df.mapInArrow(compute_batch_costs, "cost double")
        .agg(F.sum("cost"))
        .first()[0]
    )


def count_nonempty_clusters(model: PipelineModel) -> int:
    """Count the clusters with at least one training row. Requires a freshly fitted model."""
    return sum(size > 0 for size in model.stages[-1].summary.clusterSizes)


def pipeline_silhouette(model: PipelineModel, training_df: DataFrame) -> float | None:
    """Return the training rows' mean squared-Euclidean silhouette, or None for a single cluster."""
    if count_nonempty_clusters(model) < 2:
        return None
    evaluator = ClusteringEvaluator(
        featuresCol=SCALED_VECTOR, predictionCol="cluster_id"
    )
    return evaluator.evaluate(model.transform(training_df))
