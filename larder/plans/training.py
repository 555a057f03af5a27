"""Queries that fit new models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.features import NUTRIENTS
from larder.jobs import training
from larder.jobs.clustering import ClusteringOptions, cluster_exports, cluster_table
from larder.jobs.registry import publish_best_k, publish_best_seed
from larder.operators import mixture, reports
from larder.operators.scoring import assign_clusters_per_model
from larder.plans.inputs import (
    FEATURES,
    current_model,
    read_deliveries,
    read_clean_products,
    read_raw_products,
)
from larder.sources import filesystem
from larder.sources.models import (
    from_pipeline,
    load_pipeline,
    build_registry_row,
    save_pipeline,
)
from larder.sources.scratch import new_scratch_path
from larder.sources.tables import read_table


def model_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a scaling and k-means (k=5) pipeline and return it in the model registry format."""
    pipeline = training.train(read_clean_products(spark, tables), FEATURES)
    return build_registry_row(spark, from_pipeline(pipeline)).drop("run_id")


def kmeans_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Fit five centroids and return them in original units, interpretable as typical products."""
    model = from_pipeline(training.train(read_clean_products(spark, tables), FEATURES))
    unscaled_centroids = model.scaling.unscale(np.array(model.centres))
    return reports.centres_table(spark, model.with_centres(unscaled_centroids))


def kmeans_centres(spark: SparkSession, tables: str) -> DataFrame:
    """Fit five centroids and return them in scaled units with each cluster's size and cost."""
    return training.fit_centres(read_clean_products(spark, tables), FEATURES)


def model_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a model, save it in MLlib format and return the reloaded model as a registry row."""
    path = new_scratch_path(spark, "model")
    save_pipeline(training.train(read_clean_products(spark, tables), FEATURES), path)
    return build_registry_row(spark, from_pipeline(load_pipeline(spark, path))).drop(
        "run_id"
    )


def model_save_and_reload(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a model and return each clean product's cluster before and after a save and reload."""
    products_df = read_clean_products(spark, tables)
    path = new_scratch_path(spark, "model")
    pipeline = training.train(products_df, FEATURES)
    save_pipeline(pipeline, path)
    models = [from_pipeline(pipeline), from_pipeline(load_pipeline(spark, path))]
    cluster_ids = F.col("cluster_ids")
    return assign_clusters_per_model(products_df, models).select(
        "row_id",
        cluster_ids[0].alias("cluster_id"),
        cluster_ids[1].alias("reloaded_cluster_id"),
    )


def clustering_job_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Run the clustering job with all reports; return examples with cluster size and centroid."""
    run = cluster_table(
        read_raw_products(spark, tables),
        filesystem.join(tables, "food_products.parquet"),
        new_scratch_path(spark, "clustering"),
        ClusteringOptions(extra_reports=True, keys=["row_id"]),
    )
    centroids_df = reports.centres_table(spark, from_pipeline(run.pipeline))
    centroids_df = centroids_df.select(
        "cluster_id", F.array(*centroids_df.columns[1:]).alias("centre")
    )
    enriched_df = run.examples.join(run.summary, "cluster_id").join(
        centroids_df, "cluster_id"
    )
    return enriched_df.select(
        "row_id",
        "cluster_id",
        "position",
        *NUTRIENTS.columns,
        "cluster_count",
        "centre",
    )


def clustering_job_from_exports(spark: SparkSession, tables: str) -> DataFrame:
    """Run the clustering job on all readable export files and return its summary."""
    source_path = filesystem.join(tables, "export_lines.parquet")
    output_path = new_scratch_path(spark, "clustering")
    return cluster_exports(
        *read_deliveries(spark, tables), source_path, output_path
    ).summary


def sample_fit_assign_all(spark: SparkSession, tables: str) -> DataFrame:
    """Train on a 20% random sample, then write and return assignments for all clean products."""
    path = new_scratch_path(spark, "assignments")
    return training.train_on_sample_and_label(
        read_clean_products(spark, tables), FEATURES, "row_id", path
    )


def kmeans_warm_start(spark: SparkSession, tables: str) -> DataFrame:
    """Warm-start training from the latest model's centroids to keep cluster IDs stable."""
    model = current_model(spark, tables)
    return training.warm_start(
        read_clean_products(spark, tables), model, new_scratch_path(spark, "registry")
    )


def choose_k(
    spark: SparkSession, tables: str, registry: str | None = None
) -> DataFrame:
    """Fit each k from 2 to 10 and publish the best model to ``registry`` (scratch by default)."""
    registry = registry or new_scratch_path(spark, "registry")
    return publish_best_k(
        read_clean_products(spark, tables), FEATURES, "row_id", registry
    )


def cluster_stability(
    spark: SparkSession, tables: str, registry: str | None = None
) -> DataFrame:
    """Fit with five seeds and measure each model's agreement with the lowest-cost model,
    which is published to ``registry`` (scratch by default)."""
    registry = registry or new_scratch_path(spark, "registry")
    return publish_best_seed(
        read_clean_products(spark, tables), FEATURES, "row_id", registry
    )


def kmeans_per_country(spark: SparkSession, tables: str) -> DataFrame:
    """Fit k-means per country. Countries with too few products are written to a separate path."""
    products_df = read_clean_products(spark, tables)
    skipped_path = new_scratch_path(spark, "skipped-countries")
    return training.cluster_each_group(
        products_df, "country", FEATURES, "row_id", skipped_path
    )


def subclusters(spark: SparkSession, tables: str) -> DataFrame:
    """Split each cluster of the latest model into three to form a two-level hierarchy."""
    return training.split_clusters(
        read_clean_products(spark, tables), current_model(spark, tables), "row_id"
    )


def soft_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a five-component mixture and return each clean product's membership probabilities."""
    products_df = read_clean_products(spark, tables)
    scored_df = mixture.assign_probabilities(
        products_df, mixture.fit_mixture(products_df, FEATURES, "row_id")
    )
    return scored_df.select("row_id", "cluster_id", "probability", "probabilities")


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Standardize and cluster the high-dimensional vectors in ``embeddings``."""
    labelled_df = training.cluster_vectors(
        read_table(spark, tables, "embeddings"), "embedding"
    )
    return labelled_df.select("vec_id", "cluster_id")
