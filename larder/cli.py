"""CLI for ``larder word-count``, ``inspect``, ``cluster``, ``register`` and ``score``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from larder.jobs.clustering import run_clustering
from larder.jobs.intake import inspect_headers
from larder.jobs.registry import register_run, score_exports
from larder.jobs.word_count import run_word_count
from larder.operators.kmeans import DEFAULT_K, MAX_RESTARTS
from larder.operators.sampling import DEFAULT_SEED
from larder.operators.words import TOP_WORDS
from larder.plans.inputs import read_deliveries


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. If a SparkSession is already active, reuse it and leave it running."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    master = options.pop("spark_master")
    if active_session := SparkSession.getActiveSession():
        job(active_session, **options)
        return
    builder = SparkSession.builder.appName("larder")
    with (builder.master(master) if master else builder).getOrCreate() as spark:
        spark.sparkContext.setLogLevel("ERROR")
        job(spark, **options)


def _run_inspect(spark: SparkSession, input_path: str, top: int) -> None:
    layouts_df = inspect_headers(spark, input_path)
    sort_cols = [
        layouts_df.missing_columns.isNull(),
        layouts_df.file_count.desc(),
        "first_file",
    ]
    layouts_df.orderBy(sort_cols).show(top, truncate=False, vertical=True)


def _run_cluster(spark: SparkSession, **options) -> None:
    run = run_clustering(spark, **options)
    run.record.show(truncate=False, vertical=True)
    run.summary.show(options["k"], truncate=False)


def _run_register(spark: SparkSession, input_path: str, registry: str) -> None:
    print(register_run(spark, input_path, registry).run_id)


def _run_score(
    spark: SparkSession, input_path: str, registry: str, run_id: str, output_dir: str
) -> None:
    labels_df = score_exports(
        registry, run_id, *read_deliveries(spark, input_path), output_dir
    )
    labels_df.groupBy("cluster_id").count().orderBy("cluster_id").show()


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--input", dest="input_path", required=True, help="a file, folder or glob"
    )
    common.add_argument(
        "--spark-master", help="by default, Spark's own configuration decides"
    )

    parser = argparse.ArgumentParser(prog="larder")
    subparsers = parser.add_subparsers(required=True)

    count = subparsers.add_parser(
        "word-count", parents=[common], help="rank the words of text files"
    )
    count.set_defaults(job=run_word_count)
    count.add_argument(
        "--top", type=int, default=TOP_WORDS, help="how many words to show"
    )

    inspect = subparsers.add_parser(
        "inspect", parents=[common], help="check product files' headers"
    )
    inspect.set_defaults(job=_run_inspect)
    inspect.add_argument(
        "--top", type=int, default=20, help="how many to show, faulty ones first"
    )

    cluster = subparsers.add_parser(
        "cluster", parents=[common], help="group products by their nutrients"
    )
    cluster.set_defaults(job=_run_cluster)
    add_option = cluster.add_argument
    add_option(
        "--output-dir",
        required=True,
        help="takes the model, the reports and the run record",
    )
    add_option(
        "--sep", default="\t", help="what stands between fields; a tab unless given"
    )
    add_option("--k", type=int, default=DEFAULT_K, help="how many groups to look for")
    add_option(
        "--sample-fraction",
        type=float,
        default=1.0,
        help="train on this share of clean rows",
    )
    add_option(
        "--seed",
        type=int,
        default=DEFAULT_SEED,
        help="fixes the sample and the first centres",
    )
    add_option(
        "--max-restarts",
        type=int,
        default=MAX_RESTARTS,
        help="how often to redo a poor fit",
    )
    add_option(
        "--run-id", help="names the run in its record; made from the time unless given"
    )
    add_option(
        "--multiline",
        action="store_true",
        help="allow line breaks inside quoted fields",
    )
    add_option(
        "--strict",
        action="store_true",
        help="fail on a malformed number, not drop its row",
    )
    add_option(
        "--extra-reports",
        action="store_true",
        help="also write sizes, means and examples",
    )

    register = subparsers.add_parser(
        "register", parents=[common], help="add a finished run to a registry"
    )
    register.set_defaults(job=_run_register)
    register.add_argument(
        "--registry", required=True, help="the Parquet table of models"
    )

    score = subparsers.add_parser(
        "score", parents=[common], help="label the tables of delivered files"
    )
    score.set_defaults(job=_run_score)
    score.add_argument("--registry", required=True, help="the Parquet table of models")
    score.add_argument("--run-id", required=True, help="which of its models to use")
    score.add_argument(
        "--output-dir", required=True, help="takes the labels and refused files"
    )
    return parser
