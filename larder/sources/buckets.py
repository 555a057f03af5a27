"""Parquet directories bucketed by a key, so aggregations and joins on that key avoid a shuffle.

Spark only supports bucketed reads and writes through its catalog, so each directory is temporarily
registered as an external table. Dropping an external table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from larder.functions.names import column, quote
from larder.sources import filesystem
from larder.sources.settings import overridden

BUCKET_BYTES = 32 << 20
MAX_BUCKETS = 100_000
MAX_HASHED_KEYS = 2_000_000
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def estimate_bucket_count(rows: DataFrame) -> int:
    """Derive a bucket count from Spark's size estimate, capped at the shuffle partition count.

    The estimate starts at two because Spark would reshuffle the rows to write a single bucket.
    """
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_partitions = int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return min(size_bytes // BUCKET_BYTES + 2, num_partitions, MAX_BUCKETS)


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets, hash-partitioned on the ``key`` column."""

    key: str
    count: int

    def align(self, rows: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. This is a no-op if already aligned."""
        return rows.repartition(self.count, column(self.key))

    def matching(self, rows: DataFrame, keys: DataFrame, num_keys: int) -> DataFrame:
        """Semi-join ``rows`` to ``keys`` with a shuffle hash join, falling back to a sort-merge
        join if a bucket's keys would not fit in memory."""
        join_hint = (
            "shuffle_hash" if num_keys <= MAX_HASHED_KEYS * self.count else "merge"
        )
        return rows.join(self.align(keys).hint(join_hint), self.key, "semi")

    def write(self, rows: DataFrame, path: str, bloom_filter: bool = False) -> None:
        """Write one sorted file per bucket, overwriting any existing output.

        If the rows were grouped by the key, the aggregation's shuffle is reused for bucketing.
        """
        spark = rows.sparkSession
        writer = self.align(rows).write.bucketBy(self.count, self.key).sortBy(self.key)
        writer = writer.option(f"parquet.bloom.filter.enabled#{self.key}", bloom_filter)
        writer = writer.option("parquet.bloom.filter.adaptive.enabled", True)
        with _temp_table_name(spark) as name, overridden(
            spark, {SHUFFLE_PARTITIONS: self.count}
        ):
            writer.saveAsTable(
                name, "parquet", "overwrite", path=filesystem.qualify_path(spark, path)
            )

    def read(self, spark: SparkSession, pattern: str, schema: str) -> DataFrame:
        """Read all directories matching a glob in a single scan, with one task per bucket."""
        location = (
            filesystem.qualify_path(spark, pattern)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temp_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema}) USING parquet LOCATION '{location}' "
                f"CLUSTERED BY ({quote(self.key)}) INTO {self.count} BUCKETS"
            )
            return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"larder_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
