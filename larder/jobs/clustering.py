"""Cluster raw products and write the model, reports and run record.

Output directory layout:

    model/              feature order, scaling and centroids, as an MLlib ``PipelineModel``
    cluster_stats/      per-cluster size and feature means, as one CSV file
    metrics/            the run record, as one JSON file
    cluster_sizes/, cluster_means/, cluster_examples/      optional extra CSV reports
    refused_files/      delivered files rejected for missing required columns

The run record acts as a commit marker: it is truncated before any other output is overwritten and
is written last. If a record is present, all outputs belong to the same run. To recover from an
interrupted run, rerun the job.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.features import NUTRIENTS, FeatureSpec
from larder.functions.names import columns
from larder.jobs.intake import read_products
from larder.model import new_run_id
from larder.operators import cleaning, exports, kmeans, reports, sampling
from larder.sources import filesystem
from larder.sources.files import write_delimited, write_record, write_report
from larder.sources.models import load_pipeline, save_pipeline
from larder.sources.scratch import stashed
from larder.sources.tables import create_small_df

log = logging.getLogger(__name__)

RUN_RECORD_SCHEMA = (
    "run_id string, created_at_utc string, input string, k int, seed bigint, "
    "sample_fraction double, features array<string>, rows_before_cleaning bigint, "
    "rows_after_cleaning bigint, rows_for_training bigint, silhouette double, model_path string"
)

ROW_COUNT_METRICS = ("rows_before_cleaning", "rows_after_cleaning", "rows_for_training")
EXTRA_REPORTS = ("cluster_sizes", "cluster_means", "cluster_examples")
REJECTED_FILES_DIR = "refused_files"
MAX_LOGGED_REJECTIONS = 10


@dataclass(frozen=True)
class ClusteringOptions:
    """Configuration for a clustering run.

    ``max_restarts`` caps how many times a clearly poor fit is retried with the next seed.
    ``strict`` fails on a malformed number instead of dropping its row. ``extra_reports`` also
    writes sizes, means and examples. ``keys`` are the columns that identify example rows.
    ``on_written`` is called with the name of each output as soon as it has been written.
    """

    k: int = kmeans.DEFAULT_K
    sample_fraction: float = 1.0
    seed: int = sampling.DEFAULT_SEED
    max_restarts: int = kmeans.MAX_RESTARTS
    run_id: str | None = None
    strict: bool = False
    extra_reports: bool = False
    keys: Sequence[str] = ()
    on_written: Callable[[str], None] = lambda output_name: log.info(
        "Wrote %s", output_name
    )

    def __post_init__(self):
        kmeans.require_valid_k(self.k)
        sampling.require_valid_fraction(self.sample_fraction)


@dataclass(frozen=True)
class ClusteringRun:
    """Outputs of a clustering run. The summary and record are read back from the output files."""

    pipeline: PipelineModel
    summary: DataFrame
    record: DataFrame
    examples: DataFrame | None = None


def run_clustering(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    sep: str = "\t",
    multiline: bool | str = False,
    spec: FeatureSpec = NUTRIENTS,
    **kwargs,
) -> ClusteringRun:
    """Cluster the products in delimited files. ``kwargs`` are passed to ``ClusteringOptions``.

    Each file is scanned once and parsed using its own header; see ``read_products``.
    """
    options = ClusteringOptions(**kwargs)
    raw_df = read_products(spark, input_path, sep, multiline, spec, options.keys)
    return cluster_table(
        raw_df, str(input_path), output_dir, options, spec.spelled_as(raw_df.columns)
    )


def cluster_exports(
    files_df: DataFrame,
    lines_df: DataFrame,
    source: str,
    output_dir: str,
    options: ClusteringOptions = ClusteringOptions(),
) -> ClusteringRun:
    """Cluster the combined rows of delivered files and report any rejected files."""
    layouts_df = exports.parse_file_headers(files_df, lines_df)
    rejected_df = exports.refused_files(layouts_df)
    for file in rejected_df.take(MAX_LOGGED_REJECTIONS):
        log.warning(
            "Refusing file %s, which lacks %s", file.file_id, file.missing_columns
        )
    raw_df = exports.parse_export_rows(layouts_df, lines_df)
    return cluster_table(raw_df, source, output_dir, options, refused=rejected_df)


def cluster_table(
    raw_df: DataFrame,
    source: str,
    output_dir: str,
    options: ClusteringOptions = ClusteringOptions(),
    spec: FeatureSpec = NUTRIENTS,
    refused: DataFrame | None = None,
) -> ClusteringRun:
    """Clean, sample and cluster a table. ``source`` identifies the input in the run record.

    ``refused`` lists rejected files. If omitted, any list from a previous run is truncated.

    The input is scanned once. That pass collects row counts at each step and materializes the
    training rows, so the fit, silhouette score and reports all use the same sample, even after
    executor loss.
    """
    spark = raw_df.sparkSession
    run_id = options.run_id or new_run_id()
    # Also regenerate extra reports left by a previous run, or they would describe the old model.
    write_extras = options.extra_reports or any(
        filesystem.exists(spark, filesystem.join(output_dir, name))
        for name in EXTRA_REPORTS
    )

    projected_df = cleaning.project_columns(raw_df, spec, options.keys)
    training_df, observations = _prepare_training_rows(
        projected_df if write_extras else projected_df.select(*columns(spec.names)),
        spec,
        options,
    )
    with stashed(training_df) as training_df:
        row_counts = [observation.get.get("rows", 0) for observation in observations]
        if row_counts[-1] < options.k:
            raise cleaning.TooFewRowsError(options.k, row_counts[-1])
        pipeline = kmeans.fit_pipeline(
            training_df, spec.names, options.k, options.seed, options.max_restarts
        )
        silhouette = kmeans.pipeline_silhouette(pipeline, training_df)
        clustered_df = pipeline.transform(training_df)
        summary_df = _materialize_report(
            reports.cluster_stats(clustered_df, spec.names)
        )
        examples_df = (
            _materialize_report(
                _select_cluster_examples(clustered_df, spec, options.keys)
            )
            if write_extras
            else None
        )

    model_path = filesystem.join(output_dir, "model")
    record_path = filesystem.join(output_dir, "metrics")
    if filesystem.exists(spark, record_path):
        write_record(create_small_df(spark, [], RUN_RECORD_SCHEMA), record_path)

    save_pipeline(pipeline, model_path)
    options.on_written("model")

    rejected_path = filesystem.join(output_dir, REJECTED_FILES_DIR)
    if refused is None and filesystem.exists(spark, rejected_path):
        refused = create_small_df(spark, [], "file_id bigint, missing_columns string")
    if refused is not None:
        write_delimited(refused, rejected_path)
        options.on_written(REJECTED_FILES_DIR)

    report_dfs = {"cluster_stats": summary_df}
    if write_extras:
        sizes_df = summary_df.select("cluster_id", "cluster_count")
        report_dfs.update(zip(EXTRA_REPORTS, (sizes_df, summary_df, examples_df)))
    written_dfs = {}
    for name, report_df in report_dfs.items():
        sort_cols = [
            column
            for column in ("cluster_id", "position")
            if column in report_df.columns
        ]
        written_dfs[name] = write_report(
            report_df, filesystem.join(output_dir, name), sort_cols
        )
        options.on_written(name)

    created_at = datetime.now(timezone.utc).isoformat()
    params = (options.k, options.seed, float(options.sample_fraction), spec.names)
    record = (run_id, created_at, source, *params, *row_counts, silhouette, model_path)
    record_df = write_record(
        create_small_df(spark, [record], RUN_RECORD_SCHEMA), record_path
    )
    options.on_written("metrics")
    return ClusteringRun(pipeline, written_dfs["cluster_stats"], record_df, examples_df)


def read_run(spark: SparkSession, output_dir: str) -> ClusteringRun:
    """Load the last run's model, summary and record. Raise ValueError if it did not finish."""
    record_path = filesystem.join(output_dir, "metrics")
    records = []
    if filesystem.exists(spark, record_path):
        records = spark.read.schema(RUN_RECORD_SCHEMA).json(record_path).take(1)
    if not records:
        raise ValueError(f"{output_dir} holds no finished run")
    means_ddl = ", ".join(f"`avg_{name}` double" for name in records[0].features)
    summary_df = spark.read.schema(
        f"cluster_id int, cluster_count bigint, {means_ddl}"
    ).csv(filesystem.join(output_dir, "cluster_stats"), header=True)
    pipeline = load_pipeline(spark, filesystem.join(output_dir, "model"))
    record_df = create_small_df(spark, records, RUN_RECORD_SCHEMA)
    return ClusteringRun(pipeline, summary_df.orderBy("cluster_id"), record_df)


def _prepare_training_rows(
    df: DataFrame, spec: FeatureSpec, options: ClusteringOptions
) -> tuple[DataFrame, list[Observation]]:
    """Return the cleaned sample and ``ROW_COUNT_METRICS`` observations, populated on write."""
    observations = [Observation() for _ in ROW_COUNT_METRICS]
    raw_obs, clean_obs, sample_obs = observations
    row_count = F.count("*").alias("rows")
    clean_df = cleaning.clean(
        df.observe(raw_obs, row_count), spec, strict=options.strict
    )
    sample_df = sampling.bernoulli_sample(
        clean_df.observe(clean_obs, row_count), options.sample_fraction, options.seed
    )
    return sample_df.observe(sample_obs, row_count), observations


def _select_cluster_examples(
    clustered_df: DataFrame, spec: FeatureSpec, keys: Sequence[str]
) -> DataFrame:
    name_col, *other_cols = spec.columns
    projected_df = clustered_df.select("cluster_id", *columns([*keys, *spec.columns]))
    examples_df = reports.cluster_examples(projected_df, name_col, [*keys, *other_cols])
    return examples_df.select(
        "cluster_id", "position", *columns([*keys, *spec.columns])
    )


def _materialize_report(report_df: DataFrame) -> DataFrame:
    """Collect a small per-cluster report so it remains usable after training data cleanup."""
    return create_small_df(
        report_df.sparkSession, report_df.collect(), report_df.schema
    )
