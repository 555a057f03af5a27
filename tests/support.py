"""DuckDB comparison helpers and brute-force references for logic that SQL cannot express."""

from __future__ import annotations

import math
import time
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from larder import ClusterModel
from larder.plans import inputs_sql
from tests.made_up import FEATURES, SCHEMAS


@cache
def _connect_duckdb(tables: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{tables}/{name}.parquet'")
    return connection


def run_sql(tables: str, sql: str) -> pa.Table:
    return _connect_duckdb(tables).sql(sql).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(
    df: DataFrame, tables: str, sql: str, ordered: bool = False
) -> None:
    """Assert that the schema and rows match the DuckDB result, within floating-point tolerance."""
    actual = df.toArrow()
    expected = run_sql(tables, sql)
    assert _get_field_types(actual) == _get_field_types(expected)
    assert_same_rows(to_tuples(actual), to_tuples(expected), ordered)


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    if not ordered:
        actual = sorted(actual, key=_row_sort_key)
        expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def _get_field_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return (
            f"array<{format_type(dtype.value_type)}>"
            if pa.types.is_list(dtype)
            else str(dtype)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _row_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, (float, list))])


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return a == b


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter populated on exit with the block's total input and shuffle write metrics."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = Counter()
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        metrics = context._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for name in (
            "inputBytes",
            "inputRecords",
            "shuffleWriteBytes",
            "shuffleWriteRecords",
        ):
            totals[name] += getattr(metrics, name)()


@contextmanager
def final_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with the final physical plans of the block's queries."""
    start, plans = time.time(), []
    yield plans
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    queries = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .reverseIterator()
    )
    while queries.hasNext() and (query := queries.next()).submissionTime() >= int(
        1000 * start
    ):
        plans.append(query.physicalPlanDescription())


def to_matrix(table: pa.Table, columns=FEATURES) -> np.ndarray:
    return np.column_stack([table[column].to_numpy() for column in columns])


def get_clean_products(tables: str) -> pa.Table:
    """Return clean products sorted by ``row_id``, with ``cluster_id`` from the latest model."""
    return run_sql(tables, f"FROM {inputs_sql.LABELLED_PRODUCTS} ORDER BY row_id")


def standardize(values: np.ndarray) -> np.ndarray:
    has_variance = np.ptp(values, axis=0) > 0
    return (values - values.mean(axis=0)) / np.where(
        has_variance, values.std(axis=0, ddof=1), np.inf
    )


def pairwise_squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances with shape ``(len(points), len(others))``."""
    return sum(
        np.square(x[:, None] - y) for x, y in zip(points.T, np.asarray(others).T)
    )


def nearest(points: np.ndarray, centres) -> np.ndarray:
    return pairwise_squared_distances(points, centres).argmin(axis=1)


def cost_of_centres(points: np.ndarray, centres) -> float:
    return float(pairwise_squared_distances(points, centres).min(axis=1).sum())


def cost_of_labels(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = [points[labels == label] for label in np.unique(labels)]
    return float(
        sum(np.square(cluster - cluster.mean(axis=0)).sum() for cluster in clusters)
    )


def run_lloyd_step(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    labels = nearest(points, centres)
    members = [points[labels == label] for label in range(len(centres))]
    return np.array(
        [m.mean(axis=0) if len(m) else centre for m, centre in zip(members, centres)]
    )


def compute_best_cost(points: np.ndarray, k: int, runs: int = 10) -> float:
    """Run k-means++ to convergence ``runs`` times and return the lowest cost."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(runs):
        centres = points[[rng.integers(len(points))]]
        while (
            len(centres) < k
            and (
                weights := pairwise_squared_distances(points, centres).min(axis=1)
            ).any()
        ):
            centres = np.vstack(
                [centres, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        while not np.allclose(
            new_centres := run_lloyd_step(points, centres), centres, rtol=0, atol=1e-9
        ):
            centres = new_centres
        costs.append(cost_of_centres(points, centres))
    return min(costs)


def cost_of_summary(values: np.ndarray, sizes: np.ndarray, means: np.ndarray) -> float:
    """Compute the cost in standardized space from unscaled values, cluster sizes and means."""
    assert sizes.sum() == len(values) and np.allclose(sizes @ means, values.sum(axis=0))
    points = standardize(values)
    stds = np.where(points.any(axis=0), values.std(axis=0, ddof=1), np.inf)
    between_cluster_ss = sizes @ np.square((means - values.mean(axis=0)) / stds).sum(
        axis=1
    )
    return float(np.square(points).sum() - between_cluster_ss)


def pairwise_silhouettes(
    points: np.ndarray, labels: np.ndarray, squared=True
) -> np.ndarray:
    """Compute each row's silhouette coefficient from the full pairwise distance matrix."""
    distances = (
        pairwise_squared_distances(points, points)
        if squared
        else np.sqrt(pairwise_squared_distances(points, points))
    )
    is_member = labels[:, None] == np.unique(labels)
    n_other_members = is_member.sum(axis=0) - is_member
    mean_distances = (distances @ is_member) / np.where(
        n_other_members > 0, n_other_members, np.nan
    )
    a = mean_distances[is_member]
    b = np.where(is_member, np.inf, mean_distances).min(axis=1)
    return np.divide(
        b - a, np.maximum(a, b), out=np.zeros(len(a)), where=np.abs(b - a) > 0
    )


def compute_weekly_centres(tables: str, model: ClusterModel) -> np.ndarray:
    """Apply updates in weekly batches and return each centre's id, weight and coordinates."""
    weekly_batches_sql = f"""
        SELECT list(point) FROM {inputs_sql.assign_clusters(inputs_sql.CLEAN_UPDATES)}
        GROUP BY date_trunc('week', received_at) ORDER BY min(received_at)
    """
    centres = np.array(model.centres)
    weights = np.ones(model.k)
    for (points,) in to_tuples(run_sql(tables, weekly_batches_sql)):
        labels = nearest(np.array(points), centres)
        weights = weights / 2
        for label in set(labels):
            members = np.array(points)[labels == label]
            weighted_sum = weights[label] * centres[label] + members.sum(axis=0)
            weights[label] += len(members)
            centres[label] = weighted_sum / weights[label]
    return np.column_stack([range(model.k), weights, centres])
