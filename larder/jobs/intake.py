"""Product file ingestion: validate headers and read the rows into a single DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.features import NUTRIENTS, FeatureSpec
from larder.functions.delimited import field_value, split_fields
from larder.operators.cleaning import MissingColumnsError, project_columns
from larder.sources.headers import (
    Layout,
    distinct_headers,
    file_headers,
    read_by_header,
)

SEPARATORS = ("\t", ",", ";")


def read_products(
    spark: SparkSession,
    path: str,
    sep: str = "\t",
    multiline: bool | str = False,
    spec: FeatureSpec = NUTRIENTS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Read the ``keys`` and required columns from all files under a path, using each file's header.

    Files may differ in column order and extra columns. Features may use either table or export
    column names; the result uses the first file's names. Empty files are skipped. If any other file
    lacks a column, this fails before reading any data rows and reports the missing columns across
    all files. See ``read_by_header`` for ``multiline``.
    """
    layouts = read_by_header(spark, path, sep, multiline)
    _require_columns(layouts, spec, keys)
    dfs = [layout.rows for layout in layouts]
    return _balanced_union(
        [project_columns(df, spec.spelled_as(df.columns), keys) for df in dfs]
    )


def inspect_headers(
    spark: SparkSession,
    path: str,
    spec: FeatureSpec = NUTRIENTS,
    separators: Sequence[str] = SEPARATORS,
) -> DataFrame:
    """Check each distinct header under a path for the columns required for clustering.

    Returns the columns of ``distinct_headers`` plus ``sep``, the first of ``separators`` that
    minimizes the number of missing columns, and the resulting ``column_count`` and sorted
    ``missing_columns`` (null if none are missing). No data rows are read.
    """

    def evaluate_separator(priority: int, sep: str) -> Column:
        names = F.transform(split_fields(F.col("header"), F.lit(sep)), field_value)
        missing_exprs = (
            F.when(F.size(F.array_intersect(names, F.lit([header, name]))) == 0, header)
            for header, name in sorted(zip(spec.headers, spec.columns))
        )
        missing_cols = F.array_compact(F.array(*missing_exprs))
        return F.struct(
            F.size(missing_cols).alias("missing_count"),
            F.lit(priority).alias("place"),
            F.lit(sep).alias("sep"),
            F.size(names).alias("column_count"),
            F.nullif(F.array_join(missing_cols, ", "), F.lit("")).alias(
                "missing_columns"
            ),
        )

    best_match = F.array_min(
        F.array(
            *(evaluate_separator(*candidate) for candidate in enumerate(separators))
        )
    )
    layouts_df = distinct_headers(file_headers(spark, path))
    return layouts_df.withColumn("best", best_match).select(
        *layouts_df.columns, "best.sep", "best.column_count", "best.missing_columns"
    )


def _require_columns(
    layouts: list[Layout], spec: FeatureSpec, keys: Sequence[str]
) -> None:
    def find_missing(names: Sequence[str]) -> set[str]:
        return {*keys, *spec.spelled_as(names).columns} - {*names}

    if not layouts:
        raise MissingColumnsError(sorted(find_missing([])), "no file has a header")
    if invalid_layouts := [
        layout for layout in layouts if find_missing(layout.rows.columns)
    ]:
        names = sorted(
            {
                name
                for layout in invalid_layouts
                for name in find_missing(layout.rows.columns)
            }
        )
        count, total = (
            sum(layout.file_count for layout in group)
            for group in (invalid_layouts, layouts)
        )
        raise MissingColumnsError(
            names, f"{count} of {total} files, first {invalid_layouts[0].first_file}"
        )


def _balanced_union(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree, since chained unions reanalyze the plan at each step."""
    mid = len(dfs) // 2
    return (
        _balanced_union(dfs[:mid]).union(_balanced_union(dfs[mid:])) if mid else dfs[0]
    )
