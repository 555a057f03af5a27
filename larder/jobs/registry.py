"""Model registry jobs: register models and use them to batch-score export files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.features import NUTRIENTS, FeatureSpec
from larder.jobs.clustering import REJECTED_FILES_DIR, read_run
from larder.model import ClusterModel
from larder.operators import exports, selection
from larder.operators.cleaning import clean
from larder.operators.scoring import assign_clusters
from larder.sources import filesystem
from larder.sources.files import write_delimited
from larder.sources.models import find_model, from_pipeline, publish_model
from larder.sources.tables import write_table

log = logging.getLogger(__name__)


def register_run(
    spark: SparkSession, run_dir: str, registry_path: str, spec: FeatureSpec = NUTRIENTS
) -> ClusterModel:
    """Register the model from a completed clustering run under its run id.

    Existing models are preserved. Registration is idempotent, but raises ValueError if the id belongs
    to a different model. Feature names are normalized from file headers to table column names.
    """
    run = read_run(spark, run_dir)
    model = from_pipeline(run.pipeline, run.record.first().run_id)
    header_to_column = {feature.header: feature.name for feature in spec.features}
    features = tuple(header_to_column.get(name, name) for name in model.features)
    model = replace(model, scaling=replace(model.scaling, features=features))
    existing_model = find_model(spark, registry_path, model.run_id)
    if existing_model is None:
        publish_model(spark, model, registry_path)
    elif existing_model != model:
        raise ValueError(
            f"{registry_path} already holds another model as {model.run_id}"
        )
    return model


def score_exports(
    registry_path: str,
    run_id: str,
    files: DataFrame,
    lines: DataFrame,
    output_dir: str,
    spec: FeatureSpec = NUTRIENTS,
) -> DataFrame:
    """Score the cleaned rows of export files with a registered model, without refitting it.

    Writes one row per valid line to ``labels/`` and lists files missing required columns in
    ``refused_files/``, overwriting both. Returns the written labels.
    """
    model = find_model(files.sparkSession, registry_path, run_id)
    if model is None:
        raise ValueError(f"{registry_path} holds no model {run_id}")
    layouts = exports.parse_file_headers(files, lines, spec)
    rejected_df = exports.refused_files(layouts)
    rejected_path = filesystem.join(output_dir, REJECTED_FILES_DIR)
    write_delimited(rejected_df, rejected_path)
    if not rejected_df.isEmpty():
        log.warning("Refused files that lack required columns; see %s", rejected_path)
    labels = assign_clusters(
        clean(exports.parse_export_rows(layouts, lines, spec), spec), model
    ).select(
        "line_id", "file_id", F.lit(run_id).alias("run_id"), "cluster_id", "distance"
    )
    return write_table(labels, filesystem.join(output_dir, "labels"))


def publish_best_k(
    df: DataFrame, features: Sequence[str], key_col: str, registry_path: str, **options
) -> DataFrame:
    """Run ``selection.choose_k``, publish the best model and return all candidates."""
    return _publish_best_model(
        selection.choose_k(df, features, key_col, **options), registry_path
    )


def publish_best_seed(
    df: DataFrame, features: Sequence[str], key_col: str, registry_path: str, **options
) -> DataFrame:
    """Run ``selection.choose_seed``, publish the best model and return all candidates."""
    return _publish_best_model(
        selection.choose_seed(df, features, key_col, **options), registry_path
    )


def _publish_best_model(result: selection.Selection, registry_path: str) -> DataFrame:
    model = result.best.as_new_run()
    publish_model(result.candidates.sparkSession, model, registry_path)
    log.info("Saved the best model as %s in %s", model.run_id, registry_path)
    return result.candidates
