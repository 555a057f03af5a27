"""Materialize intermediate tables in the cluster's shared storage so they survive executor loss."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from larder.sources.scratch import new_step_path
from larder.sources.settings import overridden

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write a DataFrame to a new Parquet table and read it back to truncate its lineage.

    Spark then knows the table's size and broadcasts it only if it is small. If it is large, both
    sides of a join with it are plain shuffles, which lets Spark split skewed keys.

    Without a ``path``, the table is deleted when the enclosing ``larder.sources.scratch.step`` ends.
    """
    spark = df.sparkSession
    path = path or new_step_path(spark, label)
    with eager_shuffle_cleanup(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each write in this context as soon as that write completes."""
    return overridden(spark, {SHUFFLE_CLEANUP_CONF: "true"})
