"""Streaming jobs over product updates, which may be late, duplicated or out of order.

An update can be redelivered at any time, so jobs that count updates deduplicate by id without a
watermark. Rows are cleaned and scored first so that only narrow rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from larder.features import NUTRIENTS
from larder.functions.names import prefix_names
from larder.model import ClusterModel
from larder.operators import versions
from larder.operators.rowwise import deduplicate_by_key
from larder.operators.scoring import assign_clusters
from larder.operators.statistics import feature_statistics
from larder.sources import filesystem, schemas
from larder.sources.loads import LoadedTable
from larder.sources.models import pin_model
from larder.sources.tables import create_small_df
from larder.streaming.base import StreamJob, foreach_batch_idempotent


class ModelStreamJob(StreamJob):
    """Base class for product update jobs. Pins one model so stored cluster ids stay consistent."""

    input_schema = schemas.PRODUCT_UPDATES_SCHEMA

    def __init__(self, spark: SparkSession, job_dir: str, model: ClusterModel):
        super().__init__(spark, job_dir)
        pin_model(spark, model, job_dir)
        self.model = model


class ScoredUpdates(ModelStreamJob):
    """Write each update exactly once, with its status and, if it is valid, its cluster."""

    SCHEMA = (
        "update_id bigint, code string, status string, cluster_id int, distance double"
    )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        scored_df = versions.score_versions(stream_df, self.model)
        output_df = scored_df.select(
            "update_id", "code", "status", "cluster_id", "distance"
        )
        writer = deduplicate_by_key(output_df, "update_id").writeStream
        return writer.format("parquet").option("path", self.path("scores"))

    def result(self) -> DataFrame:
        if not filesystem.exists(self.spark, self.path("scores")):
            return create_small_df(self.spark, [], self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).parquet(self.path("scores"))


class CurrentClusters(ModelStreamJob):
    """Maintain a lookup table from each barcode to the cluster of its latest update.

    The upsert is idempotent and order-independent, so it needs no deduplication state. Deletes
    are retained as hidden tombstones so that an older update cannot restore a deleted product.
    """

    SCHEMA = "code string, update_id bigint, modified_at timestamp_ntz, cluster_id int, deleted boolean"

    def __init__(self, spark: SparkSession, job_dir: str, model: ClusterModel):
        super().__init__(spark, job_dir, model)
        self._table = LoadedTable(
            spark, self.path("clusters"), self.SCHEMA, self._latest, "code"
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return foreach_batch_idempotent(
            versions.score_versions(stream_df, self.model), self._table.apply
        )

    def result(self) -> DataFrame:
        return self._table.read().filter(~F.col("deleted")).drop("deleted")

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        return versions.latest_per_key(df, "code", ["modified_at", "update_id"])


class DailyClusterStats(ModelStreamJob):
    """Aggregate each cluster's size, feature means and mean squared distance by modification date.

    The state holds only a few values per day and cluster. There is no watermark, so an update is
    counted towards its own day no matter how late it arrives.
    """

    SCHEMA = (
        "day date, cluster_id int, cluster_count bigint, "
        f"{schemas.build_feature_fields_ddl('double', 'avg_')}, mean_squared_distance double"
    )

    def __init__(self, spark: SparkSession, job_dir: str, model: ClusterModel):
        super().__init__(spark, job_dir, model)
        self._table = LoadedTable(spark, self.path("daily_stats"), self.SCHEMA)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        updates = versions.clean_updates(stream_df, keep=["modified_at"])
        avg_aliases = zip(NUTRIENTS.names, prefix_names("avg", NUTRIENTS.names))
        daily_stats = (
            assign_clusters(updates, self.model)
            .groupBy(F.col("modified_at").cast("date").alias("day"), "cluster_id")
            .agg(
                F.count("*").alias("cluster_count"),
                *(F.avg(name).alias(alias) for name, alias in avg_aliases),
                F.avg("squared_distance").alias("mean_squared_distance"),
            )
        )
        return foreach_batch_idempotent(daily_stats, self._table.replace).outputMode(
            "complete"
        )

    def result(self) -> DataFrame:
        return self._table.read()


class RunningScaling(StreamJob):
    """Track each feature's running mean and standard deviation over all valid updates."""

    input_schema = schemas.PRODUCT_UPDATES_SCHEMA
    SCHEMA = "feature string, row_count bigint, mean double, std double"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._table = LoadedTable(spark, self.path("statistics"), self.SCHEMA)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        statistics = feature_statistics(
            versions.clean_updates(stream_df), NUTRIENTS.names
        )
        return foreach_batch_idempotent(statistics, self._table.replace).outputMode(
            "complete"
        )

    def result(self) -> DataFrame:
        if self._table.load_count():
            return self._table.read()
        return create_small_df(
            self.spark, [(n, 0, None, None) for n in NUTRIENTS.names], self.SCHEMA
        )
