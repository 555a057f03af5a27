"""Model persistence: a registry table for multiple runs and MLlib's format for single models."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from larder.model import ClusterModel, Scaling, as_points
from larder.sources import filesystem
from larder.sources.tables import create_small_df

REGISTRY_SCHEMA = (
    "run_id string, features array<string>, feature_means array<double>, "
    "feature_stds array<double>, centres array<array<double>>"
)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the model registry, which has one row per published model."""
    return spark.read.schema(REGISTRY_SCHEMA).parquet(str(path))


def get_latest_models(registry_df: DataFrame, limit: int) -> list[ClusterModel]:
    """Return up to ``limit`` models in descending order of run ID."""
    return [_from_row(row) for row in registry_df.orderBy(F.desc("run_id")).take(limit)]


def get_latest_model(registry_df: DataFrame) -> ClusterModel:
    models = get_latest_models(registry_df, 1)
    if not models:
        raise ValueError("The model registry is empty")
    return models[0]


def find_model(spark: SparkSession, path: str, run_id: str) -> ClusterModel | None:
    """Return the model for a run, or None if the run or the registry does not exist."""
    if not filesystem.exists(spark, path):
        return None
    row = read_registry(spark, path).filter(F.col("run_id") == run_id).first()
    return _from_row(row) if row else None


def get_all_models(registry_df: DataFrame) -> list[ClusterModel]:
    """Return all models, oldest first. Collecting is safe, as each run adds just one small row."""
    return sorted(map(_from_row, registry_df.collect()), key=lambda model: model.run_id)


def build_registry_row(spark: SparkSession, model: ClusterModel) -> DataFrame:
    scaling = model.scaling
    row = (model.run_id, scaling.features, scaling.means, scaling.stds, model.centres)
    return create_small_df(spark, [row], REGISTRY_SCHEMA)


def publish_model(spark: SparkSession, model: ClusterModel, path: str) -> None:
    """Append a model to the registry, preserving existing entries."""
    build_registry_row(spark, model).coalesce(1).write.parquet(str(path), mode="append")


def pin_model(spark: SparkSession, model: ClusterModel, state_dir: str) -> None:
    """Pin a state directory to one model so that cluster IDs from different models never mix."""
    pin_dir = filesystem.join(state_dir, "pinned_model")
    marker = f"run-{quote(model.run_id, safe='')}"
    existing_markers = filesystem.list_names(spark, pin_dir)
    if not existing_markers:
        filesystem.create_marker(spark, filesystem.join(pin_dir, marker))
    elif existing_markers != [marker]:
        raise ValueError(
            f"{state_dir} holds the state of {existing_markers[0]}; use a new folder for {marker}"
        )


def save_pipeline(pipeline: PipelineModel, path: str) -> None:
    """Save feature order, scaling and centroids together, overwriting any existing model."""
    pipeline.write().overwrite().save(str(path))


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    return PipelineModel.read().session(spark).load(str(path))


def from_pipeline(pipeline: PipelineModel, run_id: str = "") -> ClusterModel:
    """Build a ``ClusterModel`` from fitted assembler, scaler and k-means stages."""
    assembler, scaler, kmeans = pipeline.stages
    means, stds = as_points([scaler.mean.toArray(), scaler.std.toArray()])
    scaling = Scaling(tuple(assembler.getInputCols()), means, stds)
    return ClusterModel(scaling, as_points(kmeans.clusterCenters()), run_id)


def _from_row(row: Row) -> ClusterModel:
    scaling = Scaling(
        tuple(row.features), tuple(row.feature_means), tuple(row.feature_stds)
    )
    return ClusterModel(scaling, as_points(row.centres), row.run_id)
