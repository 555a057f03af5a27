"""Parse delimited export files with varying separators and column orders.

The input is two tables: files (file_id, sep) and lines (file_id, line_no, line). Each line is
joined to its file's layout metadata and parsed independently, so even a single large file is
processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.features import NUTRIENTS, FeatureSpec
from larder.functions.delimited import field_value, is_blank, split_fields
from larder.functions.names import columns
from larder.operators.joins import join_lookup
from larder.operators.kmeans import DEFAULT_K
from larder.operators.quality import row_funnel
from larder.operators.rowwise import with_columns_no_pushdown
from larder.sources.scratch import materialize


def parse_file_headers(
    files_df: DataFrame, lines_df: DataFrame, spec: FeatureSpec = NUTRIENTS
) -> DataFrame:
    """Locate the required columns in each file's header (its first non-blank line).

    ``positions`` holds their 1-based indices. ``missing_columns`` lists the missing ones in
    sorted order, and is null if all are present.
    """
    # Including the line text in the aggregation would make Spark sort all lines.
    nonblank_df = lines_df.filter(~is_blank(F.col("line"))).select(
        "file_id", "line_no", "line"
    )
    first_lines_df = nonblank_df.groupBy("file_id").agg(
        F.min("line_no").alias("line_no")
    )
    headers_df = join_lookup(
        nonblank_df, first_lines_df, ["file_id", "line_no"]
    ).selectExpr("file_id", "line_no AS header_line_no", "line AS header")
    header_names = F.transform(split_fields(F.col("header"), F.col("sep")), field_value)
    parsed_df = files_df.join(headers_df, "file_id", "left").withColumn(
        "names", F.coalesce(header_names, F.array())
    )
    positions = F.array(*(F.array_position("names", header) for header in spec.headers))
    missing_cols = F.array_join(
        F.array_except(F.lit(sorted(spec.headers)), "names"), ", "
    )
    return materialize(
        parsed_df.select(
            *columns(files_df.columns),
            "header_line_no",
            positions.cast("array<int>").alias("positions"),
            F.nullif(missing_cols, F.lit("")).alias("missing_columns"),
        )
    )


def refused_files(layouts_df: DataFrame) -> DataFrame:
    return layouts_df.filter(F.col("missing_columns").isNotNull()).drop(
        "header_line_no", "positions"
    )


def parse_export_rows(
    layouts_df: DataFrame, lines_df: DataFrame, spec: FeatureSpec = NUTRIENTS
) -> DataFrame:
    """Extract the required fields from the non-blank data lines of files with valid headers.

    Fields remain strings. Empty fields and missing trailing fields are null.
    """
    valid_layouts_df = layouts_df.filter(F.col("missing_columns").isNull())
    joined_df = join_lookup(
        lines_df.filter(~is_blank(F.col("line"))),
        valid_layouts_df.select("file_id", "sep", "header_line_no", "positions"),
        ["file_id"],
    )
    split_df = joined_df.filter(F.col("line_no") > F.col("header_line_no")).withColumn(
        "fields", split_fields(F.col("line"), F.col("sep"))
    )
    field_exprs = {
        name: field_value(F.try_element_at("fields", F.col("positions")[index]))
        for index, name in enumerate(spec.columns)
    }
    return with_columns_no_pushdown(split_df, field_exprs).select(
        *columns([*lines_df.columns, *spec.columns])
    )


def run_preflight_checks(
    files_df: DataFrame,
    lines_df: DataFrame,
    k: int = DEFAULT_K,
    spec: FeatureSpec = NUTRIENTS,
) -> DataFrame:
    """Report whether each file has the required columns and enough clean rows for clustering."""
    layouts_df = parse_file_headers(files_df.select("file_id", "sep"), lines_df, spec)
    funnel_df = row_funnel(
        parse_export_rows(layouts_df, lines_df, spec), spec, by=["file_id"]
    )
    has_valid_header = F.col("missing_columns").isNull()
    count_exprs = {
        name: F.when(has_valid_header, F.coalesce(name, F.lit(0)))
        for name in ("rows_before_cleaning", "rows_after_cleaning")
    }
    status = (
        F.when(~has_valid_header, "missing_columns")
        .when(F.col("rows_after_cleaning") < k, "too_few_rows")
        .otherwise("ok")
    )
    counts_df = layouts_df.join(funnel_df, "file_id", "left").withColumns(count_exprs)
    return counts_df.select(
        "file_id", status.alias("status"), "missing_columns", *count_exprs
    )
