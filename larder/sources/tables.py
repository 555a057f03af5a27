"""Helpers for Parquet tables and for small DataFrames built from collected statistics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.functions.names import column
from larder.sources import filesystem

# Maximum number of keys to push down to the Parquet reader as a filter.
MAX_PUSHDOWN_KEYS = 1000

# Input sizes that are worth parallelizing but may fit in a single row group.
SPREAD_BYTES = range(1 << 20, 256 << 20)


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<directory>/<name>.parquet``, which may be a single file or a directory of files."""
    return spark.read.parquet(filesystem.join(directory, f"{name}.parquet"))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input so that expensive per-row work uses all cores.

    Parquet splits only at row group boundaries. Large inputs split naturally and are not shuffled.
    """
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * len(files) > parallelism:
        return df
    size_bytes = sum(filesystem.size_in_bytes(spark, unquote(file)) for file in files)
    return df.repartition(parallelism) if size_bytes in SPREAD_BYTES else df


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting any existing table, and read it back."""
    df.write.parquet(str(path), mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key_col`` value appears in ``keys_df``.

    Small key sets are pushed down as a filter to skip row groups. Larger sets use a semi-join.
    """
    lookup_df = keys_df.select(column(key_col))
    key_values = [value for (value,) in lookup_df.take(MAX_PUSHDOWN_KEYS + 1)]
    if len(key_values) <= MAX_PUSHDOWN_KEYS:
        return df.where(column(key_col).isin(key_values))
    return df.join(lookup_df, key_col, "left_semi")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few tuples, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
