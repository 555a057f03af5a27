"""Cleaning steps, pipelines and data quality reports for ``food_products`` and export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.features import NUTRIENTS
from larder.functions import numbers
from larder.jobs.cleaning import (
    validate_numeric_columns,
    quarantine_rejected_rows,
    write_clean_rows,
)
from larder.operators import cleaning, exports, quality, sampling
from larder.operators.kmeans import DEFAULT_K
from larder.plans.inputs import (
    FEATURES,
    read_deliveries,
    read_clean_products,
    read_raw_products,
)
from larder.sources.files import write_record, write_report
from larder.sources.scratch import new_scratch_path

SAMPLE_FRACTION = 0.2


def require_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Validate that all required columns exist and return the raw products unchanged."""
    return cleaning.require_columns(read_raw_products(spark, tables), NUTRIENTS.columns)


def project_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Select the ID, name, brands and feature columns from the raw products."""
    return cleaning.project_columns(read_raw_products(spark, tables), keys=["row_id"])


def normalize_decimal_comma(spark: SparkSession, tables: str) -> DataFrame:
    """Replace every comma in the feature strings with a decimal point."""
    normalized_cols = {
        name: numbers.normalize_decimal_comma(F.col(name)) for name in FEATURES
    }
    return project_columns(spark, tables).withColumns(normalized_cols)


def parse_double(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the features as doubles, returning null for non-numeric strings."""
    return cleaning.parse_features(project_columns(spark, tables))


def drop_incomplete(spark: SparkSession, tables: str) -> DataFrame:
    """Drop products with missing or non-numeric features, without checking ranges."""
    return cleaning.drop_incomplete(parse_double(spark, tables))


def range_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Keep products whose features are all within their valid ranges."""
    return cleaning.drop_out_of_range(parse_double(spark, tables))


def require_min_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Validate that there are enough clean products for five clusters and return them."""
    return cleaning.require_min_rows(range_filter(spark, tables), DEFAULT_K)


def clean_products(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the typed table of products that are valid for clustering."""
    path = new_scratch_path(spark, "clean-products")
    return write_clean_rows(read_raw_products(spark, tables), path, keys=["row_id"])


def rejected_products(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine and return rejected products, each with the value that failed validation."""
    path = new_scratch_path(spark, "quarantine")
    return quarantine_rejected_rows(
        read_raw_products(spark, tables), path, keys=["row_id"]
    )


def row_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Count the total, complete and clean products."""
    return quality.row_funnel(read_raw_products(spark, tables))


def funnel_record(spark: SparkSession, tables: str) -> DataFrame:
    """Write the row funnel as a JSON record for monitoring and read it back."""
    return write_record(row_funnel(spark, tables), new_scratch_path(spark, "funnel"))


def brand_row_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the row funnel per ``brands`` value to show which brands lose rows in cleaning."""
    return quality.row_funnel(read_raw_products(spark, tables), by=["brands"])


def feature_quality_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count missing, malformed, out-of-range and valid values per feature."""
    return quality.profile_features(read_raw_products(spark, tables))


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write the feature profile to a single CSV file for sharing and read it back."""
    profile_df = feature_quality_profile(spark, tables)
    return write_report(profile_df, new_scratch_path(spark, "quality"), ["feature"])


def missing_feature_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows per combination of invalid features, and the rows retained by ignoring it."""
    return quality.count_invalid_patterns(read_raw_products(spark, tables))


def strict_number_check(spark: SparkSession, tables: str) -> DataFrame:
    """Return feature strings that fail strict parsing so they can be fixed upstream."""
    return validate_numeric_columns(
        read_raw_products(spark, tables), "row_id"
    ).malformed


def inconsistent_nutrients(spark: SparkSession, tables: str) -> DataFrame:
    """Return clean products whose nutrient values contradict each other."""
    return quality.find_inconsistent_nutrients(
        read_clean_products(spark, tables), ["row_id"]
    )


def bernoulli_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Return a seeded 20% Bernoulli sample of the clean products."""
    products_df = read_clean_products(spark, tables).select("row_id", *FEATURES)
    return sampling.bernoulli_sample(products_df, SAMPLE_FRACTION)


def keyed_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Sample 20% of the clean products by barcode hash, independent of partitioning."""
    products_df = read_clean_products(spark, tables).select("row_id", "code", *FEATURES)
    return sampling.keyed_sample(products_df, "code", SAMPLE_FRACTION)


def delimited_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Parse all readable export files into the eight required string columns."""
    files_df, lines_df = read_deliveries(spark, tables)
    parsed_df = exports.parse_export_rows(
        exports.parse_file_headers(files_df, lines_df), lines_df
    )
    return parsed_df.select("line_id", "file_id", *NUTRIENTS.columns)


def export_preflight(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each export file can be clustered and report the reason for any failure."""
    return exports.run_preflight_checks(*read_deliveries(spark, tables))
