"""Check labels, silhouettes and nearest neighbours against brute force on every code path."""

import numpy as np
import pytest

from larder import ClusterModel, Scaling
from larder.model import as_points
from larder.operators import joins, neighbours, packed
from larder.operators.evaluation import score_models
from larder.operators.scoring import assign_clusters, assign_clusters_per_model
from larder.operators.silhouette import label_silhouettes, row_silhouettes
from larder.plans import features
from larder.sources.tables import create_small_df
from tests import support


def names(num_features):
    return [f"x{axis}" for axis in range(num_features)]


def frame(spark, points):
    schema = ", ".join(
        ["id long", *(f"{name} double" for name in names(points.shape[1]))]
    )
    return create_small_df(
        spark, [(n, *point) for n, point in enumerate(points.tolist())], schema
    )


def make_unscaled_model(centroids):
    num_features = len(centroids[0])
    identity = Scaling(
        tuple(names(num_features)), (0.0,) * num_features, (1.0,) * num_features
    )
    return ClusterModel(identity, as_points(centroids))


def create_vectors_df(spark, points, labels):
    rows = zip(
        range(len(labels)), np.asarray(points, dtype=float).tolist(), map(int, labels)
    )
    return create_small_df(spark, rows, "id long, vector array<double>, label int")


@pytest.mark.parametrize("k, width", [(2, 1), (10, 6), (200, 3), (4, 50)])
def test_assigns_nearest_centroid_and_breaks_ties_by_lowest_id(spark, k, width):
    points = np.random.default_rng(0).integers(-3, 4, (300, width)).astype(float)
    model = make_unscaled_model(points[:k] + 1)
    squared_distances = support.pairwise_squared_distances(points, model.centres)
    assigned_df = assign_clusters(frame(spark, points), model)
    result = assign_clusters_per_model(assigned_df, [model, model]).toArrow()
    assert result["cluster_id"].to_pylist() == squared_distances.argmin(axis=1).tolist()
    assert result["cluster_ids"].to_pylist() == [
        [label, label] for label in squared_distances.argmin(axis=1)
    ]
    assert np.allclose(result["distance"], np.sqrt(squared_distances.min(axis=1)))


@pytest.mark.parametrize(
    "label_count, width, limit", [(4, 3, None), (70, 40, None), (70, 3, 1500)]
)
def test_moment_based_silhouettes_match_brute_force(
    spark, monkeypatch, label_count, width, limit
):
    if limit:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    rng = np.random.default_rng(1)
    labels = np.append(rng.integers(-2, label_count - 2, 300), 1000)
    points = rng.normal(size=(len(labels), width)) + labels[:, None] % 5
    scored_df = row_silhouettes(
        create_vectors_df(spark, points, labels), "vector", "label"
    )
    result = scored_df.toArrow().sort_by("id")
    assert np.allclose(
        result["silhouette"], support.pairwise_silhouettes(points, labels)
    )


@pytest.mark.parametrize(
    "points, labels, expected",
    [
        ([0, 1, 4, 6, 20], [0, 0, 1, 1, 2], 0.690313478228618),
        ([7, 7, 7, 7], [0, 0, 1, 1], 0.0),
        ([1, 2, 3], [5, 5, 5], None),
    ],
)
def test_silhouette_handles_singletons_identical_points_and_one_cluster(
    spark, points, labels, expected
):
    scores_df = label_silhouettes(
        create_vectors_df(spark, np.array(points)[:, None], labels), "vector", "label"
    )
    assert scores_df.first().overall_silhouette == pytest.approx(expected)


@pytest.mark.parametrize("collected", [256, 1])
def test_model_scores_match_for_driver_and_executor_aggregation(
    spark, monkeypatch, collected
):
    monkeypatch.setattr(packed, "MAX_COLLECTED_PARTIALS", collected)
    points = np.random.default_rng(2).normal(size=(500, 2))
    model = make_unscaled_model([[0, 0], [1, 1], [99, 99], [-1, 1]])
    with packed.packed(frame(spark, points).repartition(5), model.features) as blocks:
        [score] = score_models(blocks, [model])
    labels = support.nearest(points, model.centres)
    silhouette = support.pairwise_silhouettes(points, labels).mean()
    cost = support.cost_of_centres(points, model.centres)
    assert score[:4] == pytest.approx((500, 3, cost, silhouette))


def assert_exact_neighbours(neighbours_df, ids, points):
    distance_matrix = np.sqrt(support.pairwise_squared_distances(points, points))
    np.fill_diagonal(distance_matrix, np.inf)
    k = min(5, len(ids) - 1)
    key, position, neighbour, distance = (
        neighbours_df.orderBy(*neighbours_df.columns[:2]).toArrow().columns
    )
    query_idx = np.searchsorted(ids, key)
    neighbour_idx = np.searchsorted(ids, neighbour)
    assert query_idx.tolist() == np.repeat(range(len(ids)), k).tolist()
    assert position.to_pylist() == list(range(1, k + 1)) * len(ids)
    assert len(set(zip(query_idx, neighbour_idx))) == len(query_idx)
    assert np.allclose(distance, distance_matrix[query_idx, neighbour_idx])
    assert np.allclose(distance, np.sort(distance_matrix, axis=1)[:, :k].ravel())


def test_similar_products_is_empty_for_empty_input(spark, empty):
    assert features.similar_products(spark, empty).count() == 0


@pytest.mark.parametrize("tables", ["sample", "awkward", "copies"], indirect=True)
def test_similar_products_returns_exact_nearest_neighbours(spark, tables):
    products = support.get_clean_products(tables)
    points = support.standardize(support.to_matrix(products))
    neighbours_df = features.similar_products(spark, tables)
    assert_exact_neighbours(neighbours_df, products["row_id"].to_numpy(), points)


@pytest.mark.parametrize("rows", [1, 4, 1500])
def test_neighbours_across_many_cells_with_duplicates_ties_and_outliers(
    spark, monkeypatch, rows
):
    monkeypatch.setattr(neighbours, "MIN_CELL_ROWS", 40)
    monkeypatch.setattr(neighbours, "MAX_CELL_ROWS", 40)
    rng = np.random.default_rng(3)
    points = rng.standard_cauchy((rows, 3)).round()
    points[rng.random(rows) < 1 / 3] = 1
    neighbours_df = neighbours.find_nearest_neighbours(
        frame(spark, points), "id", names(3)
    )
    assert_exact_neighbours(neighbours_df, np.arange(rows), points)


def test_task_size_is_bounded_with_skewed_data_and_too_few_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MIN_CELL_ROWS", 40)
    monkeypatch.setattr(neighbours, "MAX_SAMPLE_ROWS", 80)
    monkeypatch.setattr(neighbours, "MAX_TASK_ROWS", 100)
    original_search = neighbours._nearest

    def search_with_size_check(queries, candidates, *args):
        assert max(len(queries), len(candidates)) <= 150
        return original_search(queries, candidates, *args)

    monkeypatch.setattr(neighbours, "_nearest", search_with_size_check)
    rng = np.random.default_rng(5)
    points = np.vstack([rng.normal(size=(900, 3)), 1000 * rng.normal(size=(12, 3))])
    neighbours_df = neighbours.find_nearest_neighbours(
        frame(spark, points), "id", names(3)
    )
    assert_exact_neighbours(neighbours_df, np.arange(len(points)), points)


def test_finds_neighbours_for_single_row_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SAMPLE_ROWS_PER_CELL", 2)
    monkeypatch.setattr(neighbours, "MIN_CELL_ROWS", 3)
    monkeypatch.setattr(neighbours, "MAX_CELL_ROWS", 3)
    points = np.random.default_rng(6).normal(size=(40, 2))
    neighbours_df = neighbours.find_nearest_neighbours(
        frame(spark, points), "id", names(2)
    )
    assert_exact_neighbours(neighbours_df, np.arange(40), points)


def test_cell_assignment_runs_once_even_when_cell_counts_are_needed(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MIN_CELL_ROWS", 40)
    monkeypatch.setattr(neighbours, "MAX_TASK_ROWS", 100)
    points = np.random.default_rng(7).normal(size=(600, 2))
    points[::3] = 0.0
    points[::6] = -0.0
    with support.final_plans(spark) as plans:
        neighbours_df = neighbours.find_nearest_neighbours(
            frame(spark, points), "id", names(2)
        )
        assert_exact_neighbours(neighbours_df, np.arange(600), points)
    assert sum("home_cell" in plan for plan in plans) == 1
