"""Evaluation metrics for saved models and existing cluster labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import reports
from larder.operators.cleaning import clean
from larder.operators.evaluation import score_models
from larder.operators.packed import packed
from larder.operators.plain_silhouette import estimate_plain_silhouettes
from larder.operators.scoring import assign_clusters
from larder.operators.silhouette import label_silhouettes, row_silhouettes
from larder.operators.statistics import scaled_names
from larder.operators.vectors import filter_valid_vectors
from larder.plans.inputs import (
    FEATURES,
    current_model,
    read_labelled_products,
    read_clean_products,
    read_raw_products,
    read_saved_models,
)
from larder.sources.models import get_all_models, get_latest_models
from larder.sources.tables import read_table, create_small_df

SCORES_SCHEMA = (
    "run_id string, row_count bigint, clusters int, cost double, silhouette double, "
    "calinski_harabasz double, davies_bouldin double"
)

MIGRATION_SCHEMA = (
    "old_cluster_id int, new_cluster_id int, row_count bigint, "
    "share_of_old double, is_successor boolean"
)


def _model_scores(spark: SparkSession, tables: str) -> DataFrame:
    models = get_all_models(read_saved_models(spark, tables))
    with packed(read_clean_products(spark, tables), FEATURES) as points:
        scores = score_models(points, models)
    rows = [(model.run_id, *score) for model, score in zip(models, scores)]
    return create_small_df(spark, rows, SCORES_SCHEMA)


def silhouette(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each saved model's mean squared-Euclidean silhouette on the current products."""
    return _model_scores(spark, tables).select(
        "run_id", "clusters", "row_count", "silhouette"
    )


def model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Score saved models on the current products by cost, Calinski-Harabasz and Davies-Bouldin."""
    scores_df = _model_scores(spark, tables)
    return scores_df.select("run_id", "cost", "calinski_harabasz", "davies_bouldin")


def cluster_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cluster sizes for each saved model, including empty clusters."""
    return reports.cluster_sizes_by_model(
        read_clean_products(spark, tables),
        get_all_models(read_saved_models(spark, tables)),
    )


def cluster_category_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Measure agreement between each saved model's clusters and manually assigned categories."""
    models = get_all_models(read_saved_models(spark, tables))
    return reports.category_agreement(
        read_clean_products(spark, tables), models, "main_category"
    )


def cluster_migration(spark: SparkSession, tables: str) -> DataFrame:
    """Count product transitions between the clusters of the previous and latest models."""
    models = get_latest_models(read_saved_models(spark, tables), 2)
    if len(models) < 2:
        return create_small_df(spark, [], MIGRATION_SCHEMA)
    return reports.cluster_migration(
        read_clean_products(spark, tables), old=models[1], new=models[0]
    )


def product_silhouettes(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each product's silhouette and nearest other cluster to identify borderline cases."""
    points_df = read_labelled_products(spark, tables).withColumn(
        "point", F.array(*scaled_names(FEATURES))
    )
    return row_silhouettes(points_df, "point", "cluster_id").select(
        "row_id",
        "cluster_id",
        F.col("neighbour").alias("neighbour_cluster_id"),
        "silhouette",
    )


def approx_plain_silhouette(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each cluster's standard Euclidean silhouette for comparison with other tools."""
    products_df = clean(read_raw_products(spark, tables))
    labelled_df = assign_clusters(products_df, current_model(spark, tables))
    return estimate_plain_silhouettes(labelled_df, scaled_names(FEATURES), "row_id")


def embedding_silhouette(spark: SparkSession, tables: str) -> DataFrame:
    """Compute per-label and overall silhouette scores for the labels in ``embeddings``."""
    labelled_df = read_table(spark, tables, "embeddings").filter(
        F.col("label").isNotNull()
    )
    return label_silhouettes(
        filter_valid_vectors(labelled_df, "embedding"), "embedding", "label"
    )
