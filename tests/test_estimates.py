"""Test estimates against their error bounds and numeric results against brute-force references."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.operators import word_sketches
from larder.plans import clusters, evaluation, features, words, words_sql
from tests import support
from tests.made_up import FEATURES

DATASET_KINDS = ["sample", "awkward", "copies", "empty"]
parametrize_all_datasets = pytest.mark.parametrize(
    "tables", DATASET_KINDS, indirect=True
)
parametrize_varied_datasets = pytest.mark.parametrize(
    "tables", ["sample", "awkward"], indirect=True
)


@parametrize_all_datasets
def test_approx_vocabulary_size_is_within_error_bounds(spark, tables):
    sql = f"""
        SELECT grouping(source) = 1, source,
            count(DISTINCT line_id), count(word), count(DISTINCT word)
        FROM text_lines LEFT JOIN ({words_sql.LINE_WORDS}) USING (line_id) GROUP BY ROLLUP (source)
    """
    exact = {row[:4]: row[4] for row in support.to_tuples(support.run_sql(tables, sql))}
    estimated = {
        row[:4]: row[4] for row in words.approx_vocabulary_size(spark, tables).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def assert_frequency_estimates(rows, counts: Counter):
    total = counts.total()
    estimates = {row.word: row.estimated_count for row in rows}
    assert {row.total_words for row in rows} <= {total}
    assert {word for word, count in counts.items() if count >= 0.001 * total} <= set(
        estimates
    )
    for word, estimate in estimates.items():
        assert counts[word] >= 0.0005 * total >= abs(estimate - counts[word])


@parametrize_all_datasets
def test_approx_frequent_words_are_within_error_bounds(spark, tables):
    counts = Counter(
        dict(support.to_tuples(support.run_sql(tables, words_sql.WORD_COUNTS)))
    )
    assert_frequency_estimates(
        words.approx_frequent_words(spark, tables).collect(), counts
    )


def test_finds_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    word = F.expr("if(id % 10 = 0, concat('common', id % 900), concat('rare', id))")
    df = spark.range(0, 450_000, numPartitions=3).select(word.alias("value"))
    counts = Counter(df.toArrow()["value"].to_pylist())
    assert_frequency_estimates(word_sketches.find_frequent_words(df).collect(), counts)


@parametrize_varied_datasets
def test_approx_quantile_rank_error_is_within_half_a_percent(spark, tables):
    products = (
        support.get_clean_products(tables).to_pandas().fillna({"main_category": "none"})
    )
    rows = features.approx_feature_quantiles(spark, tables).fillna("none").collect()
    assert len(rows) == 6 * products.main_category.nunique()
    for category, feature, count, *estimates in rows:
        values = np.sort(products[products.main_category == category][feature])
        assert count == len(values) and estimates == sorted(estimates)
        for q, estimate in zip([0.01, 0.25, 0.5, 0.75, 0.99], estimates):
            ranks = [
                math.floor((q - 0.005) * count),
                math.ceil((q + 0.005) * count) + 1,
            ]
            low, high = values[np.clip(ranks, 1, count) - 1]
            assert low <= estimate <= high


@parametrize_varied_datasets
def test_principal_components_match_numpy_svd(spark, tables):
    points = support.standardize(support.to_matrix(support.get_clean_products(tables)))
    _, s, vt = np.linalg.svd(points, full_matrices=False)
    components = [v * np.sign(v[np.abs(v).argmax()]) for v in vt[:2]]
    result = features.principal_projection(spark, tables).toArrow().sort_by("row_id")
    assert np.allclose(
        support.to_matrix(result, ["pc1", "pc2"]), points @ np.transpose(components)
    )
    assert np.allclose(result["explained_share"], (s[:2] ** 2).sum() / (s**2).sum())


def test_identical_rows_project_to_origin(spark, copies):
    rows = features.principal_projection(spark, copies).collect()
    assert {row[1:] for row in rows} == {(0, 0, None)}


@parametrize_varied_datasets
def test_approx_euclidean_silhouette_is_close_to_brute_force(spark, tables):
    products = support.get_clean_products(tables)
    labels = products["cluster_id"].to_numpy()
    points = np.array(products["point"].to_pylist())
    exact = support.pairwise_silhouettes(points, labels, squared=False)
    rows = sorted(evaluation.approx_plain_silhouette(spark, tables).collect())
    assert [row[:2] for row in rows] == sorted(Counter(labels).items())
    for cluster_id, _, silhouette in rows:
        assert silhouette == pytest.approx(
            exact[labels == cluster_id].mean(), abs=0.015
        )


def test_euclidean_silhouette_is_null_for_single_cluster(spark, copies):
    assert evaluation.approx_plain_silhouette(spark, copies).collect() == [
        (0, 12, None)
    ]


@pytest.mark.parametrize("tables", ["sample", "awkward", "copies"], indirect=True)
def test_threshold_rules_partition_products_and_approximate_cluster_assignments(
    spark, tables
):
    products = support.get_clean_products(tables)
    values = support.to_matrix(products, FEATURES)
    labels = products["cluster_id"].to_numpy()
    rules = clusters.cluster_threshold_rules(spark, tables).collect()
    match_counts = np.zeros(len(values))
    for rule in rules:
        lower, upper = np.array([rule.lower_bounds, rule.upper_bounds], dtype=float)
        matches = ~((values <= lower) | (values > upper)).any(axis=1)
        label_counts = np.bincount(labels[matches])
        assert rule[3:] == (
            label_counts.argmax(),
            label_counts.sum(),
            label_counts.max(),
        )
        match_counts += matches
    assert len(rules) <= 32 and (match_counts == 1).all()
    assert sum(rule.agreeing_rows for rule in rules) >= 0.9 * len(values)
