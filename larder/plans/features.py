"""Feature scaling, statistics and nearest-neighbour search for the clean products."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import kmeans, statistics
from larder.operators.neighbours import find_nearest_neighbours
from larder.operators.versions import clean_updates
from larder.plans.inputs import (
    FEATURES,
    current_model,
    read_clean_products,
    read_updates,
)

Z_SCORE_COLUMNS = statistics.scaled_names(FEATURES)


def assemble_features(spark: SparkSession, tables: str) -> DataFrame:
    """Assemble each clean product's features into an MLlib vector and return it as an array."""
    vectors_df = kmeans.build_assembler(FEATURES).transform(
        read_clean_products(spark, tables)
    )
    return vectors_df.select(
        "row_id", vector_to_array(F.col(kmeans.RAW_VECTOR)).alias("features")
    )


def scaler_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each feature's mean, sample standard deviation and range over the clean products."""
    return statistics.feature_statistics(read_clean_products(spark, tables), FEATURES)


def standardize(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the clean products' features to z-scores for distance calculations."""
    products_df = read_clean_products(spark, tables)
    scaled_df = statistics.standardize(
        products_df, statistics.fit_scaling(products_df, FEATURES)
    )
    return scaled_df.select("row_id", *Z_SCORE_COLUMNS)


def feature_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise correlations to identify redundant features that clustering overweights."""
    return statistics.feature_correlations(read_clean_products(spark, tables), FEATURES)


def feature_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure monthly drift of updates from the latest model's scaling to guide retraining."""
    month = F.trunc(F.col("modified_at").cast("date"), "month")
    updates_df = clean_updates(
        read_updates(spark, tables).withColumn("month", month), keep=["month"]
    )
    drift_df = statistics.feature_drift(
        updates_df, current_model(spark, tables).scaling, by=["month"]
    )
    return drift_df.withColumnRenamed("row_count", "updates")


def principal_projection(spark: SparkSession, tables: str) -> DataFrame:
    """Project clean products onto the first two principal components to visualize clusters."""
    projected_df = statistics.principal_projection(
        read_clean_products(spark, tables), FEATURES
    )
    return projected_df.select("row_id", "pc1", "pc2", "explained_share")


def approx_feature_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate feature percentiles per category to help assess validation bounds."""
    return statistics.approximate_percentiles(
        read_clean_products(spark, tables), FEATURES, ["main_category"]
    )


def similar_products(spark: SparkSession, tables: str) -> DataFrame:
    """Find each clean product's five nearest neighbours in the standardized feature space."""
    return find_nearest_neighbours(
        standardize(spark, tables), "row_id", Z_SCORE_COLUMNS
    )
