"""Cluster assignments and reports for the clean products, using the latest saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.features import NUTRIENTS
from larder.operators import reports, rules, sampling, scoring, statistics, words
from larder.operators.cleaning import clean
from larder.plans.inputs import (
    FEATURES,
    current_model,
    read_labelled_products,
    read_clean_products,
    read_raw_products,
)
from larder.sources.files import write_report
from larder.sources.scratch import new_scratch_path
from larder.sources.tables import write_table

REVIEW_ROWS = 100


def assign_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return each clean product's cluster assignment and distance to the centroid."""
    model = current_model(spark, tables)
    assignments_df = scoring.assign_clusters(
        read_clean_products(spark, tables), model
    ).select("row_id", F.lit(model.run_id).alias("run_id"), "cluster_id", "distance")
    return write_table(assignments_df, new_scratch_path(spark, "assignments"))


def assign_incomplete_products(spark: SparkSession, tables: str) -> DataFrame:
    """Assign products with three to five valid features and impute the rest from the centroid."""
    imputed_df = scoring.assign_and_impute_incomplete(
        read_raw_products(spark, tables), current_model(spark, tables)
    )
    return imputed_df.select("row_id", "known_features", "cluster_id", *FEATURES)


def sort_by_cluster(spark: SparkSession, tables: str) -> DataFrame:
    """Return each cluster's size and mean nutrient values, sorted by cluster ID."""
    return reports.cluster_stats(
        read_labelled_products(spark, tables), FEATURES
    ).orderBy("cluster_id")


def cluster_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Write cluster sizes and mean nutrient values to a single CSV file and read it back."""
    summary_df = reports.cluster_stats(read_labelled_products(spark, tables), FEATURES)
    return write_report(
        summary_df, new_scratch_path(spark, "cluster-stats"), ["cluster_id"]
    )


def cluster_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first five products in each cluster, ordered by name."""
    products_df = read_labelled_products(spark, tables).select(
        "cluster_id", "row_id", *NUTRIENTS.columns
    )
    examples_df = reports.cluster_examples(products_df, "product_name", ["row_id"])
    return examples_df.select("cluster_id", "position", "row_id", *NUTRIENTS.columns)


def cluster_representatives(spark: SparkSession, tables: str) -> DataFrame:
    """Return each cluster's ten products closest to the centroid, deduplicated by name."""
    output_cols = ["row_id", "product_name", "brands", "distance"]
    labelled_df = read_labelled_products(spark, tables).select(
        "cluster_id", *output_cols
    )
    representatives_df = reports.cluster_representatives(
        labelled_df, "product_name", "row_id"
    )
    return representatives_df.select("cluster_id", "position", *output_cols)


def cluster_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Return centroid-distance outliers (often typos) with the feature that deviates most."""
    model = current_model(spark, tables)
    labelled_df = scoring.assign_clusters(read_clean_products(spark, tables), model)
    outliers_df = reports.cluster_outliers(labelled_df, model)
    return outliers_df.select(
        "row_id", "cluster_id", "distance", "threshold", "feature"
    )


def cluster_feature_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact feature quartiles per cluster. Unlike means, these are robust to outliers."""
    labelled_df = read_labelled_products(spark, tables)
    quartiles_df = statistics.exact_quartiles(labelled_df, FEATURES, ["cluster_id"])
    return quartiles_df.withColumnRenamed("row_count", "cluster_count")


def cluster_review_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Sample 100 products per cluster for manual review, with weights reflecting cluster size."""
    products_df = read_labelled_products(spark, tables).select(
        "row_id", "cluster_id", "product_name"
    )
    return sampling.stratified_sample(
        products_df, ["cluster_id"], "row_id", REVIEW_ROWS
    )


def cluster_name_words(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 20 most frequent words in each cluster's product names."""
    counts_df = words.count_words(
        read_labelled_products(spark, tables), "product_name", ["cluster_id"]
    )
    return words.top_words_per_group(counts_df, ["cluster_id"])


def cluster_ingredient_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 20 most distinctive ingredient words for each cluster."""
    with_ingredients_df = read_raw_products(spark, tables).filter(
        F.col("ingredients_text").isNotNull()
    )
    labelled_df = scoring.assign_clusters(
        clean(with_ingredients_df), current_model(spark, tables)
    )
    return reports.cluster_keywords(labelled_df, "ingredients_text")


def brand_cluster_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the distribution of each brand's products across clusters."""
    return reports.brand_mix(read_labelled_products(spark, tables))


def cluster_threshold_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Fit up to 32 nutrient threshold rules to reproduce the cluster assignments."""
    model = current_model(spark, tables)
    labelled_df = scoring.assign_clusters(read_clean_products(spark, tables), model)
    return rules.fit_threshold_rules(labelled_df, FEATURES, model.k)
