"""Fitted models match a multi-start NumPy k-means baseline and report accurate metrics."""

from collections import Counter

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.functions import array_to_vector

from larder.jobs import training as jobs
from larder.operators import kmeans, seeding, selection
from larder.operators.cleaning import TooFewRowsError, clean
from larder.operators.grouped_kmeans import GroupedKMeans
from larder.plans import cleaning_sql, evaluation_sql, inputs, inputs_sql, training
from larder.sources.models import get_all_models, from_pipeline, read_registry
from larder.sources.tables import create_small_df
from tests import made_up, support
from tests.made_up import FEATURES, NUTRIENT_PROFILES
from tests.support import compute_best_cost, cost_of_centres, cost_of_labels, nearest

parametrize_varied_datasets = pytest.mark.parametrize(
    "tables", ["sample", "awkward"], indirect=True
)


def get_scaled_features(tables):
    return support.standardize(support.to_matrix(support.get_clean_products(tables)))


def create_clean_df(spark, points):
    return clean(made_up.frame(spark, "food_products", made_up.make_products(points)))


def assert_good_labels(points, labels, k, slack=1.5):
    assert len(set(labels)) == min(k, len(np.unique(points, axis=0)))
    labelled = np.column_stack([points, labels])
    assert len(np.unique(labelled, axis=0)) == len(np.unique(points, axis=0))
    assert cost_of_labels(points, labels) <= slack * compute_best_cost(points, k) + 1e-9


def assert_converged(points, labels):
    """Assert that at least 95% of the points are nearest to the mean of their assigned cluster."""
    cluster_ids = np.unique(labels)
    means = [points[labels == label].mean(axis=0) for label in cluster_ids]
    assert (cluster_ids[nearest(points, means)] == labels).mean() >= 0.95


@parametrize_varied_datasets
def test_centres_converge_and_report_cluster_sizes_and_cost(spark, tables):
    points = get_scaled_features(tables)
    rows = np.array(sorted(training.kmeans_centres(spark, tables).collect()))
    centres, cost = rows[:, 1:7], rows[:, 8].sum()
    assert (
        rows[:, 7].tolist()
        == np.bincount(nearest(points, centres), minlength=5).tolist()
    )
    assert cost == pytest.approx(cost_of_centres(points, centres))
    assert cost <= 1.5 * compute_best_cost(points, 5)
    assert cost_of_labels(points, nearest(points, centres)) > 0.95 * cost


def test_unscaled_centres_recover_nutrient_profiles(spark, tmp_path):
    dirty = [(value, 1, 1, 1, 1, 1) for value in ("n/a", "NaN", -1, "1000,5")]
    tables = made_up.write(
        tmp_path,
        {"food_products": made_up.make_products(NUTRIENT_PROFILES * 3 + dirty)},
    )
    centres = sorted(row[1:] for row in training.kmeans_fit(spark, tables).collect())
    assert np.allclose(centres, sorted(NUTRIENT_PROFILES))


def test_saved_model_matches_fitted_model(spark, awkward):
    [fitted] = training.model_fit(spark, awkward).collect()
    values = support.to_matrix(support.get_clean_products(awkward))
    scaled = (values - fitted.feature_means) / fitted.feature_stds
    assert np.allclose(scaled, support.standardize(values))
    assert training.model_sink(spark, awkward).collect() == [fitted]


def test_reloaded_model_predicts_same_labels(spark, awkward):
    labels = training.model_save_and_reload(spark, awkward).toArrow().sort_by("row_id")
    assert labels["cluster_id"] == labels["reloaded_cluster_id"]
    assert_good_labels(get_scaled_features(awkward), labels["cluster_id"].to_numpy(), 5)
    assert_converged(get_scaled_features(awkward), labels["cluster_id"].to_numpy())


def test_five_distinct_points_give_five_clusters_despite_many_duplicates(spark):
    df = create_clean_df(
        spark,
        [NUTRIENT_PROFILES[0]] * 3000 + [(x, 1, 1, 1, 1, 1) for x in (50, 51, 52, 900)],
    )
    assert kmeans.count_nonempty_clusters(jobs.train(df, FEATURES)) == 5


def test_poor_initialization_is_retried_unless_restarts_are_disabled(
    spark, awkward, caplog
):
    clean_exports_sql = inputs_sql.clean(f"({cleaning_sql.EXPORT_ROWS})")
    table = support.run_sql(
        awkward, f"SELECT {inputs_sql.FEATURES} FROM {clean_exports_sql}"
    )
    df = spark.createDataFrame(table)
    points = support.standardize(support.to_matrix(table))

    def compute_cost(seed, **options):
        fitted = kmeans.fit_pipeline(df, FEATURES, seed=seed, **options)
        return cost_of_centres(points, from_pipeline(fitted).centres)

    baseline = compute_best_cost(points, 5)
    bad_seed = next(
        seed for seed in range(60) if compute_cost(seed, max_restarts=0) > 2 * baseline
    )
    assert compute_cost(bad_seed) <= 1.3 * baseline
    assert (
        f"The fit from seed {bad_seed} was poor; keeping the one from seed"
        in caplog.text
    )


@pytest.mark.parametrize("k, width", [(50, 6), (5, 768)])
def test_restart_threshold_applies_to_large_k_and_high_dimensional_vectors(
    spark, monkeypatch, caplog, k, width
):
    monkeypatch.setattr(kmeans, "POOR_COST_RATIO", 0.5)
    monkeypatch.setattr(kmeans, "SEARCH_ATTEMPTS", 1)
    vectors = np.random.default_rng(1).normal(size=(200, width)).tolist()
    df = create_small_df(
        spark, [(vector,) for vector in vectors], "vector array<double>"
    ).coalesce(1)
    with caplog.at_level("INFO", logger=kmeans.log.name):
        kmeans.fit_pipeline(
            df.select(array_to_vector("vector").alias("v")), ["v"], k, max_restarts=1
        )
    assert "Restarting" in caplog.text


def test_initialization_is_independent_of_other_seeds(spark, awkward, monkeypatch):
    monkeypatch.setattr(seeding, "CORESET_ROWS", 50)
    df = inputs.read_clean_products(spark, awkward)
    models = selection.initialize_models(df, FEATURES, "row_id", [(3, 42), (3, 43)])
    assert models[1:] == selection.initialize_models(df, FEATURES, "row_id", [(3, 43)])


@pytest.mark.parametrize("query", [training.choose_k, training.cluster_stability])
def test_best_candidate_is_saved_to_given_registry(spark, awkward, tmp_path, query):
    best = query(spark, awkward, str(tmp_path)).where("is_best").first()
    [saved] = get_all_models(read_registry(spark, tmp_path))
    assert np.array_equal(saved.centres, best.centres)


@pytest.mark.parametrize("summary_rows", [50, 5000])
def test_grouped_kmeans_always_runs_full_data_pass(
    spark, awkward, monkeypatch, summary_rows
):
    monkeypatch.setattr(seeding, "CORESET_ROWS", summary_rows)
    calls = []
    original_iterate = GroupedKMeans._iterate
    monkeypatch.setattr(
        GroupedKMeans,
        "_iterate",
        lambda *args: calls.append(1) or original_iterate(*args),
    )
    GroupedKMeans(["country"], FEATURES, 2).fit(
        inputs.read_clean_products(spark, awkward), "row_id"
    )
    assert calls


def test_fewer_distinct_points_than_k_give_fewer_centres(spark):
    assert (
        from_pipeline(
            jobs.train(create_clean_df(spark, NUTRIENT_PROFILES[:3] * 2), FEATURES)
        ).k
        == 3
    )


def test_train_rejects_too_few_rows_single_cluster_and_nulls(spark):
    with pytest.raises(TooFewRowsError):
        jobs.train(create_clean_df(spark, NUTRIENT_PROFILES[:4]), FEATURES)
    with pytest.raises(ValueError, match="at least 2"):
        jobs.train(create_clean_df(spark, NUTRIENT_PROFILES), FEATURES, k=1)
    with pytest.raises((PySparkException, Py4JJavaError), match="null"):
        jobs.train(
            create_clean_df(spark, NUTRIENT_PROFILES).replace(45.0, None), FEATURES
        )


@parametrize_varied_datasets
def test_model_fitted_on_sample_generalizes_to_all_rows(spark, tables):
    points = get_scaled_features(tables)
    labels = training.sample_fit_assign_all(spark, tables).toArrow().sort_by("row_id")
    assert (
        abs(labels["in_sample"].to_numpy().sum() - 0.2 * len(points))
        <= 2 * len(points) ** 0.5
    )
    assert_good_labels(points, labels["cluster_id"].to_numpy(), 5, slack=1.6)


@pytest.mark.parametrize("tables", ["sample", "awkward", "copies"], indirect=True)
def test_warm_start_matches_lloyds_algorithm(spark, tables):
    points = np.array(support.get_clean_products(tables)["point"].to_pylist())
    centres, steps, shift = (
        np.array(inputs.current_model(spark, tables).centres),
        0,
        np.inf,
    )
    while steps < 20 and shift > 1e-4:
        updated = support.run_lloyd_step(points, centres)
        centres, steps, shift = (
            updated,
            steps + 1,
            np.linalg.norm(updated - centres, axis=1).max(),
        )
    rows = np.array(sorted(training.kmeans_warm_start(spark, tables).collect()))
    labels = nearest(points, centres)
    sq_dists = support.pairwise_squared_distances(points, centres).min(axis=1)
    sizes, costs = (
        np.bincount(labels, weights, len(centres)) for weights in (None, sq_dists)
    )
    expected = np.column_stack([centres, sizes, costs, [steps] * len(centres)])
    assert np.allclose(rows[:, 1:], expected)


def test_warm_start_appends_new_model_to_registry(spark, awkward, tmp_path):
    path = str(tmp_path / "registry")
    inputs.read_saved_models(spark, awkward).write.parquet(path)
    old = inputs.current_model(spark, awkward)
    jobs.warm_start(inputs.read_clean_products(spark, awkward), old, path)
    *_, previous, new = get_all_models(read_registry(spark, path))
    assert previous == old and new.scaling == old.scaling and new.centres != old.centres


@parametrize_varied_datasets
def test_choose_k_fits_every_k_well_and_selects_highest_silhouette(spark, tables):
    points = get_scaled_features(tables)
    rows = sorted(training.choose_k(spark, tables).collect())
    assert (
        [len(row.centres) for row in rows]
        == [row.k for row in rows]
        == list(range(2, 11))
    )
    for row in rows:
        assert row.cost == pytest.approx(cost_of_centres(points, row.centres))
        assert row.cost <= 1.25 * compute_best_cost(points, row.k, runs=3)
        assert cost_of_labels(points, nearest(points, row.centres)) > 0.9 * row.cost
    [best] = [row for row in rows if row.is_best]
    assert best == max(rows, key=lambda row: row.silhouette)
    exact_silhouettes = support.pairwise_silhouettes(
        points, nearest(points, best.centres)
    )
    assert best.silhouette == pytest.approx(exact_silhouettes.mean())


def adjusted_rand(a, b):
    def count_pairs(*labelings):
        return sum(n * (n - 1) / 2 for n in Counter(zip(*labelings)).values())

    expected = count_pairs(a) * count_pairs(b) / count_pairs([0] * len(a))
    return (count_pairs(a, b) - expected) / (
        (count_pairs(a) + count_pairs(b)) / 2 - expected
    )


@parametrize_varied_datasets
def test_cluster_stability_compares_seeds_with_lowest_cost_run(spark, tables):
    points = get_scaled_features(tables)
    rows = sorted(training.cluster_stability(spark, tables).collect())
    [best] = [row for row in rows if row.is_best]
    assert [row.seed for row in rows] == [42, 43, 44, 45, 46]
    assert best == min(
        rows, key=lambda row: row.cost
    ) and best.cost <= 1.25 * compute_best_cost(points, 5)
    for row in rows:
        expected_ari = adjusted_rand(
            nearest(points, row.centres), nearest(points, best.centres)
        )
        assert row.cost == pytest.approx(cost_of_centres(points, row.centres))
        assert row.adjusted_rand == pytest.approx(expected_ari)


def test_model_selection_on_identical_rows_finds_one_centre(spark, copies):
    runs = training.cluster_stability(spark, copies).collect()
    assert {row[2:] for row in runs} == {(0, True, 1), (0, False, 1)}
    assert [
        row.k for row in training.choose_k(spark, copies).collect() if row.is_best
    ] == [2]


@pytest.mark.parametrize("tables", ["sample", "awkward", "copies"], indirect=True)
def test_kmeans_per_country_cost_is_close_to_baseline(spark, monkeypatch, tables):
    monkeypatch.setattr(seeding, "CORESET_ROWS", 100)
    summary = training.kmeans_per_country(spark, tables).toPandas()
    features_by_country = {
        country: rows[FEATURES].to_numpy()
        for country, rows in support.get_clean_products(tables)
        .to_pandas()
        .groupby("country")
        if len(rows) >= 5
    }
    assert set(summary.country) == set(features_by_country)
    cost = baseline = 0
    for country, clusters in summary.groupby("country"):
        values = features_by_country[country]
        sizes = clusters.cluster_count.to_numpy()
        assert set(clusters.country_rows) == {len(values)}
        assert len(clusters) == min(5, len(np.unique(values, axis=0)))
        cost += support.cost_of_summary(
            values, sizes, clusters.filter(like="avg_").to_numpy()
        )
        baseline += compute_best_cost(support.standardize(values), 5)
    assert cost <= 1.25 * baseline + 1e-9


def test_groups_too_small_to_cluster_are_reported(spark, tmp_path):
    market_expr = "if(row_id < 3, 'small', 'large') AS market"
    df = create_clean_df(spark, NUTRIENT_PROFILES * 2).selectExpr("*", market_expr)
    summary = jobs.cluster_each_group(
        df, "market", FEATURES, "row_id", tmp_path / "skipped"
    )
    assert {row.market for row in summary.collect()} == {"large"}
    assert spark.read.parquet(str(tmp_path / "skipped")).collect() == [("small", 3)]


@pytest.mark.parametrize("tables", ["sample", "awkward", "copies"], indirect=True)
def test_subclusters_split_each_cluster_well(spark, monkeypatch, tables):
    monkeypatch.setattr(seeding, "CORESET_ROWS", 500)
    products = support.get_clean_products(tables)
    result = training.subclusters(spark, tables).toArrow().sort_by("row_id")
    assert result["cluster_id"].to_pylist() == products["cluster_id"].to_pylist()
    points = np.array(products["point"].to_pylist())
    clusters = result["cluster_id"].to_numpy()
    for cluster_id in set(clusters):
        members = points[clusters == cluster_id]
        labels = result["subcluster_id"].to_numpy()[clusters == cluster_id]
        assert_good_labels(members, labels, 3)
        assert_converged(members, labels)


def test_rare_points_are_found_when_duplicates_exceed_coreset_size(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(seeding, "CORESET_ROWS", 20)
    rare = [(x, 1, 10, 9, 1, 0.1) for x in (45.001, 45.002, 45.003, 999)]
    df = create_clean_df(spark, [NUTRIENT_PROFILES[0]] * 2000 + rare).fillna(
        "all", ["country"]
    )
    summary = jobs.cluster_each_group(
        df, "country", FEATURES, "row_id", tmp_path / "skipped"
    )
    assert sorted(row.cluster_count for row in summary.collect()) == [1, 1, 1, 1, 2000]


@parametrize_varied_datasets
def test_embedding_clusters_exclude_invalid_vectors(spark, tables):
    embeddings_sql = evaluation_sql.valid_embeddings("true")
    valid_vectors = support.run_sql(tables, f"FROM {embeddings_sql} ORDER BY row_id")
    result = training.embedding_clusters(spark, tables).toArrow().sort_by("vec_id")
    assert result["vec_id"].to_pylist() == valid_vectors["row_id"].to_pylist()
    points = support.standardize(np.array(valid_vectors["point"].to_pylist()))
    assert_good_labels(points, result["cluster_id"].to_numpy(), 5)
    assert_converged(points, result["cluster_id"].to_numpy())


def test_soft_clusters_recover_true_labels_with_low_confidence_in_overlap(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    true_centres = np.array(
        [(x, x / 20, 40, 20, 10, 1) for x in (100, 160, 450, 700, 900)]
    )
    true_labels = np.repeat(range(5), 300)
    points = true_centres[true_labels] + rng.normal(size=(1500, 6)) * [
        18,
        1,
        0,
        0,
        0,
        0,
    ]
    tables = made_up.write(
        tmp_path, {"food_products": made_up.make_products(points.clip(0))}
    )
    result = training.soft_clusters(spark, tables).toArrow().sort_by("row_id")
    probabilities = np.array(result["probabilities"].to_pylist())
    assert np.allclose(probabilities.sum(axis=1), 1)
    assert result["cluster_id"].to_pylist() == probabilities.argmax(axis=1).tolist()
    assert adjusted_rand(true_labels, probabilities.argmax(axis=1)) > 0.95
    low_confidence = result["probability"].to_numpy() < 0.9
    assert low_confidence.any() and set(true_labels[low_confidence]) <= {0, 1}


@pytest.mark.parametrize("tables", ["awkward", "copies"], indirect=True)
def test_duplicates_do_not_collapse_soft_clusters(spark, tables):
    result = training.soft_clusters(spark, tables).toArrow()
    probabilities = np.array(result["probabilities"].to_pylist())
    assert probabilities.shape == (len(support.get_clean_products(tables)), 5)
    assert np.allclose(probabilities.sum(axis=1), 1)
