"""Training workflows for cleaned data that complement the main clustering job."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.names import column, columns
from larder.functions.randomness import uniform
from larder.model import ClusterModel
from larder.operators import lloyd, reports
from larder.operators.grouped_kmeans import (
    GroupedKMeans,
    fit_group_scalings,
    standardize_in_groups,
)
from larder.operators.joins import join_on
from larder.operators.kmeans import DEFAULT_K, fit_pipeline
from larder.operators.packed import packed
from larder.operators.sampling import DEFAULT_SEED, require_valid_fraction
from larder.operators.scoring import assign_clusters
from larder.operators.statistics import scaled_names
from larder.operators.vectors import filter_valid_vectors
from larder.sources.models import from_pipeline, publish_model
from larder.sources.scratch import cached, materialize
from larder.sources.tables import write_table

log = logging.getLogger(__name__)


def train(
    df: DataFrame, features: Sequence[str], k: int = DEFAULT_K, seed: int = DEFAULT_SEED
) -> PipelineModel:
    """Fit a scaling and k-means pipeline, evaluating ``df`` once and caching only its features."""
    with cached(df.select(*columns(features))) as train_df:
        return fit_pipeline(train_df, features, k, seed)


def fit_centres(
    df: DataFrame, features: Sequence[str], k: int = DEFAULT_K, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Standardize and cluster, then return each scaled centre with its cluster size and cost."""
    with cached(df.select(*columns(features))) as train_df:
        model = from_pipeline(fit_pipeline(train_df, features, k, seed))
        return materialize(
            reports.centre_costs(assign_clusters(train_df, model), model)
        )


def train_on_sample_and_label(
    df: DataFrame,
    features: Sequence[str],
    key_col: str,
    path: str,
    fraction: float = 0.2,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on a random sample, then label every row and write the labels.

    Sampling is deterministic on ``key_col``, so training and labelling agree on ``in_sample``
    without a join.
    """
    require_valid_fraction(fraction)
    in_sample = uniform(column(key_col), seed) < fraction
    model = from_pipeline(train(df.filter(in_sample), features, k, seed))
    labels = assign_clusters(df, model)
    return write_table(
        labels.select(column(key_col), in_sample.alias("in_sample"), "cluster_id"), path
    )


def warm_start(df: DataFrame, model: ClusterModel, registry_path: str) -> DataFrame:
    """Resume training from a model's centres and publish the result under a new run id.

    Scaling and cluster ids are preserved. Returns each centre with its cluster size and cost, and
    the iteration count as ``rounds``.
    """
    spark = df.sparkSession
    with packed(df, model.features) as points:
        [result] = lloyd.refine_centres(points, [model])
        [moments] = lloyd.cluster_moments(points, [result.model])
    publish_model(spark, result.model.as_new_run(), registry_path)
    return reports.centres_table(spark, result.model).withColumns(
        {
            "cluster_count": F.lit(moments.counts)[F.col("cluster_id")],
            "cost": F.lit(moments.costs)[F.col("cluster_id")],
            "rounds": F.lit(result.iterations),
        }
    )


def cluster_each_group(
    df: DataFrame,
    group_col: str,
    features: Sequence[str],
    key_col: str,
    skipped_path: str,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Standardize and cluster each group independently, and return per-cluster statistics.

    Rows with a null group are dropped. Groups with fewer than k rows are skipped and written to
    ``skipped_path`` with their row counts.
    """
    input_df = df.filter(column(group_col).isNotNull()).select(
        *columns([key_col, group_col, *features])
    )
    with cached(input_df):
        scalings = materialize(fit_group_scalings(input_df, [group_col], features))
        group_sizes = scalings.select(
            column(group_col), F.col("group_rows").alias(f"{group_col}_rows")
        )
        skipped_groups = write_table(
            group_sizes.filter(column(f"{group_col}_rows") < k), skipped_path
        )
        if not skipped_groups.isEmpty():
            log.warning(
                "Skipped each %s under %d rows; see %s", group_col, k, skipped_path
            )

        eligible_scalings = scalings.filter(F.col("group_rows") >= k)
        points = standardize_in_groups(
            input_df, eligible_scalings, [group_col], features
        )
        kmeans = GroupedKMeans([group_col], scaled_names(features), k, seed)
        assignments = kmeans.assign(points, kmeans.fit(points, key_col))
        summary = materialize(
            reports.cluster_stats(assignments, features, by=[group_col])
        )
    return join_on(summary, group_sizes, [group_col])


def split_clusters(
    df: DataFrame,
    model: ClusterModel,
    key_col: str,
    k: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each row a ``cluster_id`` from the model and a ``subcluster_id`` within that cluster."""
    scaled_cols = scaled_names(model.features)
    points = assign_clusters(df, model).select(
        *columns([key_col, "cluster_id", *scaled_cols])
    )
    kmeans = GroupedKMeans(["cluster_id"], scaled_cols, k, seed)
    with cached(points):
        centres = kmeans.fit(points, key_col)
    return kmeans.assign(points, centres, "subcluster_id").drop(*scaled_cols)


def cluster_vectors(
    df: DataFrame, vector_col: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Standardize and cluster an array column. Rows with invalid vectors are dropped."""
    valid_df = filter_valid_vectors(df, vector_col).withColumn(
        "_vector", array_to_vector(column(vector_col))
    )
    labelled_df = train(valid_df, ["_vector"], k, seed).transform(valid_df)
    return labelled_df.select(*columns(df.columns), "cluster_id")
