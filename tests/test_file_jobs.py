"""End-to-end tests for the file-based word count and clustering jobs."""

import csv
import json
import re

import numpy as np
import pytest
from pyspark.errors import PySparkException

from larder import NUTRIENTS
from larder.cli import main
from larder.jobs.clustering import (
    ClusteringOptions,
    cluster_exports,
    read_run,
    run_clustering,
)
from larder.jobs.word_count import run_word_count
from larder.operators.cleaning import MissingColumnsError, TooFewRowsError
from larder.plans import cleaning_sql, inputs, inputs_sql, training
from larder.sources import files
from larder.sources.models import get_all_models, from_pipeline, read_registry
from larder.sources.tables import create_small_df
from tests import support
from tests.made_up import NUTRIENT_PROFILES


def write_products(path, points, sep="\t", headers=NUTRIENTS.headers):
    lines = [headers, *([f"food {n}", "", *point] for n, point in enumerate(points))]
    path.write_text("".join(sep.join(map(str, line)) + "\n" for line in lines))
    return str(path)


def read_single_file(directory, suffix):
    [path] = directory.glob(f"*.{suffix}")
    return path.read_text()


def read_csv_report(directory):
    return list(csv.DictReader(read_single_file(directory, "csv").splitlines()))


def test_word_count_ranks_by_count_then_code_point(spark, tmp_path, capsys):
    (tmp_path / "a.txt").write_text(" Tea  tea. TEA \n\n🍵 ｚ\r\n", encoding="utf-8")
    (tmp_path / "b.txt").write_text(
        "an-uncommonly-long-hyphenated-word\ttea", encoding="utf-8"
    )
    main(["word-count", "--input", str(tmp_path)])
    printed_counts = re.findall(r"\|(\S+) *\|(\d+) *\|", capsys.readouterr().out)
    singleton_words = ["an-uncommonly-long-hyphenated-word", "tea.", "ｚ", "🍵"]
    assert printed_counts == [("tea", "3"), *((word, "1") for word in singleton_words)]


def test_word_count_returns_top_twenty_words(spark, tmp_path):
    words = [f"w{n:02d}" for n in range(25)]
    (tmp_path / "a.txt").write_text(" ".join(reversed(words)))
    assert run_word_count(spark, tmp_path).collect() == [
        (word, 1) for word in words[:20]
    ]


def test_delimited_rows_are_padded_or_truncated_to_header_length(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a\tb\n1\n1\t2\t3\n\t x \n")
    rows = files.read_delimited(spark, tmp_path).collect()
    assert rows == [("1", None), ("1", "2"), (None, " x ")]


@pytest.mark.parametrize("multiline", [False, True, "*/b*"])
def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, multiline):
    write_products(tmp_path / "a 100%.csv", NUTRIENT_PROFILES)
    reordered_headers = ["product_name", "brands", *reversed(NUTRIENTS.names)]
    # Spark's multiline reader cannot open a file whose name looks like a glob pattern.
    filename = "b.csv" if multiline else "b[1].csv"
    write_products(
        tmp_path / filename,
        [profile[::-1] for profile in NUTRIENT_PROFILES],
        headers=reordered_headers,
    )
    (tmp_path / "c.csv").touch()
    run = run_clustering(
        spark, tmp_path / "*.csv", tmp_path / "out", multiline=multiline
    )
    assert np.allclose(
        sorted(row[1:] for row in run.summary.collect()),
        sorted((2, *profile) for profile in NUTRIENT_PROFILES),
    )

    write_products(
        tmp_path / "d.csv", NUTRIENT_PROFILES, headers=NUTRIENTS.headers[1:-1]
    )
    with pytest.raises(MissingColumnsError, match="product_name, salt_100g"):
        run_clustering(spark, tmp_path / "*.csv", tmp_path / "out", multiline=multiline)


@pytest.mark.parametrize("multiline", [False, True])
def test_tolerates_unnamed_and_duplicate_extra_columns(spark, tmp_path, multiline):
    headers = [*NUTRIENTS.headers, "", "note", "note"]
    input_path = write_products(tmp_path / "in.csv", NUTRIENT_PROFILES, headers=headers)
    assert (
        len(files.read_delimited(spark, input_path, multiline=multiline).collect()) == 5
    )
    assert (
        run_clustering(
            spark, input_path, tmp_path / "out", multiline=multiline
        ).summary.count()
        == 5
    )


def test_report_round_trips_as_single_sorted_file(spark, tmp_path):
    rows = list(
        enumerate([" p ", None, "", "x,y", 'say "hi"', "two\nlines", "back\\slash"])
    )
    files.write_report(spark.range(99), tmp_path, ["id"])
    unsorted_df = create_small_df(spark, rows[::-1], "n int, text string")
    report_df = files.write_report(unsorted_df, tmp_path, ["n"])
    assert read_single_file(tmp_path, "csv").startswith(
        'n,text\n0, p \n1,\n2,""\n3,"x,y"\n'
    )
    assert report_df.collect() == rows


def test_clustering_cli_writes_metrics_and_summary(spark, tmp_path, capsys):
    points = [
        *NUTRIENT_PROFILES,
        *((profile[0] + 2, *profile[1:]) for profile in NUTRIENT_PROFILES),
    ]
    invalid_points = [("n/a", 1, 1, 1, 1, 1), (1001, 1, 1, 1, 1, 1), (1, 1)]
    input_path = write_products(tmp_path / "in.csv", [*points, *invalid_points])
    output_dir = tmp_path / "new" / "out"
    main(["cluster", "--input", input_path, "--output-dir", str(output_dir)])

    metrics = json.loads(read_single_file(output_dir / "metrics", "json"))
    assert re.fullmatch(r"\d{8}T\d{6}Z-[0-9a-f]{8}", metrics["run_id"])
    assert metrics.pop("run_id") in capsys.readouterr().out
    assert metrics.pop("created_at_utc").endswith("+00:00")
    scaled = support.standardize(np.array(points))
    assert metrics == {
        "input": input_path,
        "k": 5,
        "seed": 42,
        "sample_fraction": 1.0,
        "features": NUTRIENTS.headers[2:],
        "rows_before_cleaning": 13,
        "rows_after_cleaning": 10,
        "rows_for_training": 10,
        "silhouette": pytest.approx(
            support.pairwise_silhouettes(scaled, np.arange(10) % 5).mean()
        ),
        "model_path": str(output_dir / "model"),
    }
    summary = read_csv_report(output_dir / "cluster_stats")
    sizes = [(row["cluster_id"], row["cluster_count"]) for row in summary]
    assert sizes == [(str(n), "2") for n in range(5)]
    mean_energies = sorted(float(row["avg_energy-kcal_100g"]) for row in summary)
    assert mean_energies == sorted(profile[0] + 1 for profile in NUTRIENT_PROFILES)


def test_clustering_rejects_invalid_input_before_writing_output(spark, tmp_path):
    output_dir = tmp_path / "out"
    with pytest.raises(MissingColumnsError, match="brands, salt_100g"):
        headers = ["product_name", "Brands", *NUTRIENTS.headers[2:-1]]
        run_clustering(
            spark,
            write_products(tmp_path / "a", NUTRIENT_PROFILES, headers=headers),
            output_dir,
        )
    with pytest.raises(TooFewRowsError, match="only 0"):
        run_clustering(
            spark,
            write_products(tmp_path / "b", NUTRIENT_PROFILES),
            output_dir,
            sample_fraction=0,
        )
    with pytest.raises(TooFewRowsError, match="only 0"):
        run_clustering(spark, write_products(tmp_path / "c", []), output_dir)
    with pytest.raises(PySparkException, match="12 g"):
        malformed_path = write_products(tmp_path / "d", [*NUTRIENT_PROFILES, ["12 g"]])
        run_clustering(spark, malformed_path, output_dir, strict=True)
    assert not output_dir.exists()


def test_interrupted_rerun_is_not_treated_as_complete(spark, tmp_path):
    def interrupt(output_name):
        raise InterruptedError(output_name)

    input_path = write_products(tmp_path / "in.csv", NUTRIENT_PROFILES * 2, sep=",")
    output_dir = tmp_path / "out"
    run_clustering(
        spark, input_path, output_dir, sep=",", run_id="first", extra_reports=True
    )
    with pytest.raises(InterruptedError, match="model"):
        run_clustering(
            spark,
            input_path,
            output_dir,
            sep=",",
            k=3,
            run_id="second",
            on_written=interrupt,
        )
    with pytest.raises(ValueError, match="no finished run"):
        read_run(spark, output_dir)

    run_clustering(spark, input_path, output_dir, sep=",", k=3, run_id="second")
    saved_run = read_run(spark, output_dir)
    assert saved_run.record.select("run_id", "k").collect() == [("second", 3)]
    assert from_pipeline(saved_run.pipeline).k == saved_run.summary.count() == 3
    assert (
        len(read_csv_report(output_dir / "cluster_sizes"))
        == len(read_csv_report(output_dir / "cluster_means"))
        == 3
    )


def test_row_counts_model_and_summary_use_same_sample(spark, tmp_path):
    points = np.random.default_rng(0).uniform(0, 20, (400, 6))
    input_path = write_products(tmp_path / "in", points)
    run = run_clustering(spark, input_path, tmp_path / "out", sample_fraction=0.2)
    metrics = run.record.first()
    summary = np.array(run.summary.collect())
    assert metrics.rows_after_cleaning == 400 and 40 <= metrics.rows_for_training <= 120
    assert summary[:, 1].sum() == metrics.rows_for_training
    means = summary[:, 1] @ summary[:, 2:] / metrics.rows_for_training
    assert np.allclose(means, from_pipeline(run.pipeline).scaling.means)


def test_identical_products_form_one_cluster_with_null_silhouette(spark, tmp_path):
    run = run_clustering(
        spark,
        write_products(tmp_path / "in", NUTRIENT_PROFILES[:1] * 7),
        tmp_path / "out",
    )
    assert run.record.first().silhouette is None
    assert [row[:2] for row in run.summary.collect()] == [(0, 7)]


def test_cluster_examples_sizes_and_centroids_use_same_model(spark, awkward):
    products = support.get_clean_products(awkward)
    examples_df = training.clustering_job_reports(spark, awkward)
    rows = examples_df.orderBy("cluster_id", "position").collect()
    centroids = list({row.cluster_id: row.centre for row in rows}.values())
    labels = support.nearest(
        support.standardize(support.to_matrix(products)), centroids
    )
    for cluster_id in range(5):
        names = products.select(["product_name", "row_id"])
        members = support.to_tuples(names.filter(labels == cluster_id))
        expected = sorted(member for member in members if member[0] is not None)[:5]
        example_rows = [row for row in rows if row.cluster_id == cluster_id]
        assert [(row.product_name, row.row_id) for row in example_rows] == expected
        assert {row.cluster_count for row in example_rows} == {len(members)}


@pytest.mark.parametrize("tables", ["sample", "awkward"], indirect=True)
def test_clusters_rows_from_all_valid_files_together(spark, tables):
    cleaned_sql = inputs_sql.clean(f"({cleaning_sql.EXPORT_ROWS})")
    values = support.to_matrix(support.run_sql(tables, f"FROM {cleaned_sql}"))
    summary = np.array(training.clustering_job_from_exports(spark, tables).collect())
    cost = support.cost_of_summary(values, summary[:, 1], summary[:, 2:])
    assert cost <= 1.5 * support.compute_best_cost(support.standardize(values), 5)


def test_rejected_files_are_reported_with_missing_columns(spark, awkward, tmp_path):
    cluster_exports(
        *inputs.read_deliveries(spark, awkward),
        "inbox",
        tmp_path,
        ClusteringOptions(k=3),
    )
    rejected_files = files.read_delimited(
        spark, tmp_path / "refused_files", ","
    ).collect()
    missing_by_file = {int(row.file_id): row.missing_columns for row in rejected_files}
    assert sorted(missing_by_file) == [5, 6, 7, 8, 9]
    assert (missing_by_file[6], missing_by_file[7]) == (
        "energy-kcal_100g",
        "brands, product_name",
    )

    with pytest.raises(TooFewRowsError):
        files_df, lines_df = inputs.read_deliveries(spark, awkward)
        cluster_exports(files_df.filter("file_id = 5"), lines_df, "inbox", tmp_path)
    assert files.read_delimited(spark, tmp_path / "refused_files", ",").count() == 5
    run_clustering(
        spark, write_products(tmp_path / "in.csv", NUTRIENT_PROFILES), tmp_path
    )
    assert files.read_delimited(spark, tmp_path / "refused_files", ",").isEmpty()


def test_model_registers_idempotently_and_scores_exports(spark, awkward, tmp_path):
    registry_dir, run_dir, scores_dir = (
        str(tmp_path / name) for name in ("registry", "run", "scores")
    )
    inputs.read_saved_models(spark, awkward).write.parquet(registry_dir)
    input_path = write_products(tmp_path / "in.csv", NUTRIENT_PROFILES)
    run_clustering(spark, input_path, run_dir, run_id="new")
    for _ in range(2):
        main(["register", "--input", run_dir, "--registry", registry_dir])
    models = get_all_models(read_registry(spark, registry_dir))
    assert len(models) == 4 and models[-1].features == tuple(NUTRIENTS.names)

    main(
        [
            "score",
            "--input",
            awkward,
            "--registry",
            registry_dir,
            "--run-id",
            "new",
            "--output-dir",
            scores_dir,
        ]
    )
    labels = spark.read.parquet(f"{scores_dir}/labels").orderBy("line_id").toArrow()
    cleaned_sql = inputs_sql.clean(f"({cleaning_sql.EXPORT_ROWS})")
    expected = support.run_sql(awkward, f"FROM {cleaned_sql} ORDER BY line_id")
    points = models[-1].scaling.scale(support.to_matrix(expected))
    assert (
        labels["cluster_id"].to_pylist()
        == support.nearest(points, models[-1].centres).tolist()
    )
    assert files.read_delimited(spark, f"{scores_dir}/refused_files", ",").count() == 5

    run_clustering(spark, input_path, run_dir, k=2, run_id="new")
    with pytest.raises(ValueError, match="another model"):
        main(["register", "--input", run_dir, "--registry", registry_dir])


def test_clustering_empty_exports_raises_too_few_rows(spark, empty):
    with pytest.raises(TooFewRowsError, match="only 0"):
        training.clustering_job_from_exports(spark, empty)
