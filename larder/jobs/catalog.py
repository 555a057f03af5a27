"""Tables maintained incrementally from the product change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.features import NUTRIENTS
from larder.functions.names import prefix_names
from larder.model import ClusterModel
from larder.operators import versions
from larder.operators.cleaning import parse_features
from larder.sources.loads import LoadedTable
from larder.sources.models import pin_model
from larder.sources.schemas import build_feature_fields_ddl

EXPORT_LOAD_ID = "export"

_VERSION_FIELDS = "modified_at timestamp_ntz, update_id bigint, row_id bigint"


class ProductCatalog:
    """The current version of every product.

    Loads may be late, duplicated or out of order: each version's timestamp determines precedence.
    """

    SCHEMA = (
        f"code string, product_name string, brands string, {build_feature_fields_ddl('string')}, "
        f"{_VERSION_FIELDS}, deleted boolean"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = LoadedTable(
            spark, path, self.SCHEMA, versions.latest_versions, "code"
        )

    def add_export(self, products_df: DataFrame, load_id: str = EXPORT_LOAD_ID) -> bool:
        return self._table.apply(load_id, versions.export_to_versions(products_df))

    def add_updates(self, load_id: str, updates_df: DataFrame) -> bool:
        """Upsert a load of updates. If it was already applied, do nothing and return False."""
        return self._table.apply(load_id, versions.updates_to_versions(updates_df))

    def read(self) -> DataFrame:
        """Return one row per non-deleted product, with features as unparsed strings."""
        return self._table.read().filter(~F.col("deleted")).drop("deleted", "row_id")


class ClusterSummary:
    """Per-cluster size and feature means over the current products, for a pinned model.

    Each load adds its newer versions to the sums and retracts the ones they supersede. Only the
    incoming load is scored and shuffled, to match the table's bucketing by code. Versions and sums
    are committed atomically, and the sums are decimals so that retractions leave no rounding error.
    """

    VERSIONS = f"code string, {_VERSION_FIELDS}, cluster_id int, {build_feature_fields_ddl('double')}"
    EXACT = "decimal(38, 18)"
    SUMS = f"cluster_id int, cluster_count bigint, {build_feature_fields_ddl(EXACT)}"

    def __init__(self, spark: SparkSession, path: str, model: ClusterModel):
        pin_model(spark, model, path)
        self._model = model
        self._table = LoadedTable(
            spark, path, self.VERSIONS, versions.latest_versions, "code"
        )

    def add_export(self, products_df: DataFrame, load_id: str = EXPORT_LOAD_ID) -> bool:
        return self._add(load_id, versions.export_to_versions(products_df))

    def add_updates(self, load_id: str, updates_df: DataFrame) -> bool:
        """Apply a load of updates. If it was already applied, do nothing and return False."""
        return self._add(load_id, versions.updates_to_versions(updates_df))

    def read(self) -> DataFrame:
        mean_cols = [
            (F.col(name).cast("double") / F.col("cluster_count")).alias(mean_name)
            for name, mean_name in zip(
                NUTRIENTS.names, prefix_names("avg", NUTRIENTS.names)
            )
        ]
        return (
            self._sums()
            .select("cluster_id", "cluster_count", *mean_cols)
            .orderBy("cluster_id")
        )

    def _sums(self) -> DataFrame:
        return self._table.read_companion("sums", self.SUMS)

    def _add(self, load_id: str, load_df: DataFrame) -> bool:
        if self._table.has(load_id):
            return False
        scored_df = versions.score_versions(parse_features(load_df), self._model)
        # Out-of-bounds values are never aggregated and could overflow the decimal type.
        feature_cols = (
            F.when(F.col("cluster_id").isNotNull(), F.col(n)).alias(n)
            for n in NUTRIENTS.names
        )
        incoming_df = scored_df.select(
            "code", *versions.VERSION_ORDER, "cluster_id", *feature_cols
        )
        return self._table.apply(load_id, incoming_df, sums=self._next_sums)

    def _next_sums(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        if not self._table.load_count():
            return self._total(
                incoming_df.select(self._term(1).alias("term")).select("term.*")
            )
        return self._total(self._sums().union(self._changes(existing_df, incoming_df)))

    def _changes(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Return deltas that add each newer version to the sums and retract the superseded one."""
        version_key = F.struct(*versions.VERSION_ORDER)
        previous_df = existing_df.select(
            "code", version_key.alias("replaced"), self._term(-1).alias("withdrawn")
        )
        is_newer = F.col("replaced").isNull() | (version_key > F.col("replaced"))
        newer_df = incoming_df.join(previous_df.hint("merge"), "code", "left").filter(
            is_newer
        )
        return newer_df.select(F.inline(F.array(self._term(1), "withdrawn")))

    def _term(self, sign: int) -> Column:
        exprs = (
            f"cast({sign} * {name} AS {self.EXACT}) AS {name}"
            for name in NUTRIENTS.names
        )
        return F.expr(
            f"struct(cluster_id, {sign} AS cluster_count, {', '.join(exprs)})"
        )

    @staticmethod
    def _total(terms_df: DataFrame) -> DataFrame:
        sum_cols = (F.sum(name).alias(name) for name in terms_df.columns[1:])
        clustered_df = terms_df.filter("cluster_id IS NOT NULL")
        return (
            clustered_df.groupBy("cluster_id")
            .agg(*sum_cols)
            .filter("cluster_count > 0")
        )
