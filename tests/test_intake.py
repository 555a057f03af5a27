"""Tests for grouping product files by header, reading only one buffer per file."""

import gzip

import numpy as np
import pytest

from larder import NUTRIENTS
from larder.cli import main
from larder.jobs.clustering import run_clustering
from larder.jobs.intake import inspect_headers, read_products
from larder.operators.cleaning import MissingColumnsError
from larder.sources.headers import file_headers, read_by_header
from tests import support
from tests.made_up import NUTRIENT_PROFILES

HEADERS = [*NUTRIENTS.headers, "note"]
REVERSED_COLUMNS = [*NUTRIENTS.columns, "note"][::-1]


def make_product_csv(backward=False, copies=1, note="", sep="\t"):
    step = -1 if backward else 1
    rows = [
        [f"food {n}", "", *profile, note][::step]
        for n, profile in enumerate(NUTRIENT_PROFILES)
    ]
    lines = [REVERSED_COLUMNS if backward else HEADERS, *rows * copies]
    return "".join(sep.join(map(str, line)) + "\n" for line in lines)


def test_clustering_scans_input_files_once(spark, tmp_path):
    for i in range(4):
        text = make_product_csv(backward=i % 2, copies=40, note="x" * 40_000)
        (tmp_path / f"{i}.csv").write_text(text)
    total_bytes = sum(file.stat().st_size for file in tmp_path.iterdir())
    with support.measured(spark) as header_metrics:
        file_headers(spark, tmp_path)
    assert (
        header_metrics["inputRecords"] == 4
        and header_metrics["inputBytes"] < 0.02 * total_bytes
    )

    with support.measured(spark) as job_metrics:
        run = run_clustering(spark, tmp_path / "*.csv", tmp_path / "out")
    assert total_bytes <= job_metrics["inputBytes"] < 1.1 * total_bytes
    assert run.record.first().rows_before_cleaning == 4 * 40 * len(NUTRIENT_PROFILES)
    summary = sorted(row[1:] for row in run.summary.collect())
    assert np.allclose(
        summary, sorted((160, *profile) for profile in NUTRIENT_PROFILES)
    )


def test_driver_collects_each_distinct_header_once(spark, tmp_path, monkeypatch):
    for i in range(30):
        (tmp_path / f"{i:02d}.csv").write_text(make_product_csv(backward=i % 3 == 0))
    df_class, results = type(spark.range(0)), []

    def spy_on(action):
        return lambda df: results.append(action(df)) or results[-1]

    for name in ("collect", "toArrow"):
        monkeypatch.setattr(df_class, name, spy_on(getattr(df_class, name)))
    layouts = read_by_header(spark, tmp_path)
    assert [(layout.rows.columns, layout.file_count) for layout in layouts] == [
        (REVERSED_COLUMNS, 10),
        (HEADERS, 20),
    ]
    collected_rows = [
        rows if isinstance(rows, list) else rows.to_pylist() for rows in results
    ]
    assert repr(collected_rows).count("product_name") == 2


def test_read_products_handles_edge_case_files_and_preserves_config(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "100")
    standard_csv = make_product_csv()
    reversed_csv = make_product_csv(backward=True)
    (tmp_path / "a+b 100%.csv").write_text(f"\n  \n{standard_csv}")
    (tmp_path / "marked.csv").write_text(
        reversed_csv, encoding="utf-8-sig", newline="\r\n"
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(reversed_csv.encode()))
    (tmp_path / "only header.csv").write_text("\t".join(HEADERS))
    (tmp_path / "blank.csv").write_text(" \n" * 500)
    (tmp_path / "empty.csv").touch()
    products_df = read_products(spark, tmp_path)
    assert products_df.columns == NUTRIENTS.headers
    expected = [
        (f"food {n}", None, *map(str, profile))
        for n, profile in enumerate(NUTRIENT_PROFILES)
    ]
    assert sorted(products_df.collect()) == sorted(expected * 3)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "100"
    assert spark.conf.get("spark.sql.files.maxPartitionNum", None) is None


def test_error_reports_all_missing_columns_and_first_invalid_file(spark, tmp_path):
    (tmp_path / "0.csv").touch()
    with pytest.raises(
        MissingColumnsError, match="brands, .* sugars_100g .no file has a header"
    ):
        read_products(spark, tmp_path)
    (tmp_path / "a.csv").write_text(make_product_csv())
    (tmp_path / "b.csv").write_text(make_product_csv().replace("salt", "Salt"))
    (tmp_path / "c.csv").write_text(make_product_csv().replace("product_name", "name"))
    with pytest.raises(
        MissingColumnsError, match=r"2 of 3 files, first .*/b\.csv"
    ) as exc_info:
        read_products(spark, tmp_path)
    assert exc_info.value.missing == ["product_name", "salt_100g"]


def test_inspect_headers_detects_separators_and_missing_columns(
    spark, tmp_path, capsys
):
    quoted_csv = make_product_csv(backward=True, sep=";").replace("note", '"a;b,c"')
    invalid_csv = make_product_csv(sep=",").replace("fat_100g", "fat")
    for name, text in zip(
        "abcd", [make_product_csv(), make_product_csv(), quoted_csv, invalid_csv]
    ):
        (tmp_path / name).write_text(text)
    report = inspect_headers(spark, tmp_path).orderBy("first_file").collect()
    assert [
        (row.file_count, row.sep, row.column_count, row.missing_columns)
        for row in report
    ] == [
        (2, "\t", 9, None),
        (1, ";", 9, None),
        (1, ",", 9, "fat_100g"),
    ]
    assert report[0].size_in_bytes == 2 * len(make_product_csv())
    main(["inspect", "--input", str(tmp_path), "--top", "1"])
    assert "missing_columns | fat_100g" in capsys.readouterr().out
