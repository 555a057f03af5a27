"""Queries over the product export and its update feed, loaded in batches by arrival month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.jobs.catalog import ClusterSummary, ProductCatalog
from larder.jobs.refresh import ModelRefresh
from larder.operators import versions
from larder.operators.cleaning import is_clean, parse_features
from larder.plans.inputs import (
    current_model,
    read_raw_products,
    read_saved_models,
    read_updates,
)
from larder.sources.loads import split_into_monthly_loads
from larder.sources.scratch import new_scratch_path


def latest_product_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest row per barcode, so duplicate products are not overweighted in training."""
    products = parse_features(
        read_raw_products(spark, tables).filter(F.col("code").isNotNull())
    )
    output_cols = ["code", "row_id", "product_name", "brands", "last_modified_at"]
    latest = versions.latest_per_key(
        products.select(*output_cols, is_clean().alias("is_clean")),
        "code",
        ["last_modified_at", "row_id"],
        F.count("*").alias("versions"),
    )
    return latest.select(*output_cols, "versions", "is_clean")


def product_catalog_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Merge all upserts and deletes into the stored product table and return it."""
    catalog = ProductCatalog(spark, new_scratch_path(spark, "catalog"))
    catalog.add_export(read_raw_products(spark, tables))
    for load_id, load_df in split_into_monthly_loads(read_updates(spark, tables)):
        catalog.add_updates(load_id, load_df)
    return catalog.read()


def incremental_cluster_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all updates incrementally to the stored cluster summary and return it."""
    summary = ClusterSummary(
        spark, new_scratch_path(spark, "summary"), current_model(spark, tables)
    )
    summary.add_export(read_raw_products(spark, tables))
    for load_id, load_df in split_into_monthly_loads(read_updates(spark, tables)):
        summary.add_updates(load_id, load_df)
    return summary.read()


def product_cluster_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return each updated product's cluster assignments with their validity periods."""
    return versions.cluster_history(
        read_updates(spark, tables), current_model(spark, tables)
    )


def model_refresh_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run one scheduled refresh over all pending updates and return the relabelled catalogue.

    Each row also includes the measured drift and whether a model was retrained and published.
    """
    refresh = ModelRefresh(
        spark, new_scratch_path(spark, "refresh"), read_saved_models(spark, tables)
    )
    refresh.catalog.add_export(read_raw_products(spark, tables))
    decision = refresh.run(split_into_monthly_loads(read_updates(spark, tables)))
    return refresh.labels().withColumns(
        {
            "drift": F.lit(decision.drift),
            "retrained": F.lit(decision.candidate_cost is not None),
            "published": F.lit(decision.published),
        }
    )
