"""Input readers shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.features import NUTRIENTS
from larder.model import ClusterModel
from larder.operators.cleaning import clean
from larder.operators.scoring import assign_clusters
from larder.sources import filesystem
from larder.sources.models import get_latest_model, read_registry
from larder.sources.tables import read_table

FEATURES = NUTRIENTS.names


def text_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "text_lines")


def read_raw_products(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "food_products")


def read_clean_products(spark: SparkSession, tables: str) -> DataFrame:
    """Read and clean the products, parsing their features as doubles."""
    return clean(read_raw_products(spark, tables))


def read_updates(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "product_updates")


def read_deliveries(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """Read the ``export_files`` and ``export_lines`` tables."""
    return read_table(spark, tables, "export_files"), read_table(
        spark, tables, "export_lines"
    )


def read_saved_models(spark: SparkSession, tables: str) -> DataFrame:
    return read_registry(spark, filesystem.join(tables, "saved_models.parquet"))


def current_model(spark: SparkSession, tables: str) -> ClusterModel:
    return get_latest_model(read_saved_models(spark, tables))


def read_labelled_products(spark: SparkSession, tables: str) -> DataFrame:
    """Read the clean products and assign clusters using the latest saved model."""
    return assign_clusters(
        read_clean_products(spark, tables), current_model(spark, tables)
    )
