"""Read delimited files with differing headers, detected by reading only the start of each file.

Spark's CSV reader applies the first file's header to all files, which silently misaligns files with
a different column order. To avoid this, executors read each file's header, the files are grouped by
header, and each group is scanned separately.
"""

from __future__ import annotations

import fnmatch
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.files import read_delimited, read_text
from larder.sources.scratch import materialize, step
from larder.sources.settings import overridden

# Limit files per task because file handles stay open until the task ends.
FILES_PER_TASK = 8

_FILE_PER_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": (1 << 31) - 1,
}


@dataclass(frozen=True)
class Layout:
    """A group of files that share a ``header``, and their ``rows`` with all columns as strings."""

    header: str
    file_count: int
    first_file: str
    rows: DataFrame


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``header`` and ``size_in_bytes`` of each ``file`` under a path.

    As in the CSV reader, the header is the first line containing anything other than spaces and
    control characters. Files without one are omitted. Reading stops at the header, so only one
    buffer is read per file, regardless of size or compression.
    """
    with overridden(spark, _FILE_PER_PARTITION_CONF):
        lines_df = read_text(spark, path).filter(F.col("value").rlike(r"[^\x00-\x20]"))
        first_lines_df = _first_row_of_each_partition(
            lines_df.select("value", "_metadata.*")
        )
        headers_df = first_lines_df.filter("file_block_start = 0").select(
            F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B"))).alias(
                "file"
            ),
            F.col("file_size").alias("size_in_bytes"),
            F.col("value").alias("header"),
        )
        return materialize(
            headers_df.coalesce(headers_df.rdd.getNumPartitions() // FILES_PER_TASK + 1)
        )


def distinct_headers(headers_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate ``file_count``, ``size_in_bytes`` and ``first_file`` per distinct ``header``."""
    return headers_df.groupBy("header", *group_cols).agg(
        F.count("*").alias("file_count"),
        F.sum("size_in_bytes").alias("size_in_bytes"),
        F.min("file").alias("first_file"),
    )


def read_by_header(
    spark: SparkSession, path: str, sep: str = "\t", multiline: bool | str = False
) -> list[Layout]:
    """Return one layout per distinct header under a path, ordered by first file.

    Together, the layouts scan the input once. Each header is collected to the driver once, and file
    lists are collected only if there are multiple layouts. ``multiline`` may be a glob such as
    ``*/quoted/*``; matching files get separate layouts so that the rest remain splittable.
    """
    with step(spark):
        headers_df = file_headers(spark, path).withColumn(
            "multiline", _matches_glob(multiline)
        )
        headers_df = headers_df.withColumn(
            "layout", F.sha2(F.concat("multiline", "header"), 256)
        )
        groups = distinct_headers(headers_df, "multiline", "layout").collect()
        paths = _files_by_layout(headers_df) if len(groups) > 1 else {}
    return [
        Layout(
            group.header,
            group.file_count,
            group.first_file,
            read_delimited(
                spark, paths.get(group.layout, path), sep, multiline=group.multiline
            ),
        )
        for group in sorted(groups, key=lambda group: group.first_file)
    ]


def _first_row_of_each_partition(df: DataFrame) -> DataFrame:
    """Apply only the LocalLimit of ``limit(1)``, which stops reading each partition after one row.

    The DataFrame API always pairs it with a GlobalLimit, which keeps just one row overall.
    """
    spark = df.sparkSession
    local_limit = df.limit(1)._jdf.logicalPlan().child()
    dataset_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_cls.ofRows(spark._jsparkSession, local_limit), spark)


def _matches_glob(pattern: bool | str) -> Column:
    if isinstance(pattern, bool):
        return F.lit(pattern)
    return F.col("file").rlike(rf"\A{fnmatch.translate(pattern)}")


def _files_by_layout(headers_df: DataFrame) -> dict[str, list[str]]:
    """Map each layout to its file paths, with glob metacharacters escaped."""
    paths: dict[str, list[str]] = {}
    for row in headers_df.select("layout", "file").toArrow().to_pylist():
        paths.setdefault(row["layout"], []).append(
            re.sub(r"([][{}*?\\])", r"\\\1", row["file"])
        )
    return paths
