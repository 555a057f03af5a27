"""Centre initialization for many k-means fits at once.

Each fit is initialized from a weighted coreset of its group, bounded in size so that it fits in
a single task. This is only the initialization: convergence is determined on the full data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.functions.matrices import (
    fast_squared_distances,
    squared_distances,
    sums_by_label,
)
from larder.functions.names import columns
from larder.operators.joins import join_lookup, join_on
from larder.operators.ranking import top_per_group
from larder.operators.sampling import build_coreset
from larder.sources.scratch import materialize

CORESET_ROWS = 4096


def initialize_centres(
    points_df: DataFrame,
    by: Sequence[str],
    coordinate_cols: Sequence[str],
    key: str,
    runs: Sequence[tuple[int, int]],
    attempts: int = 4,
    iterations: int = 50,
) -> DataFrame:
    """Return one row of initial ``centres`` per group and (k, seed) in ``runs``.

    Selects the lowest-cost of ``attempts`` k-means++ initializations, each refined on the coreset
    for up to ``iterations`` steps. There are fewer than k centres only if the group has fewer than
    k distinct points. A seed's centres do not depend on the other seeds. ``is_summarized`` is
    false when the coreset is the entire group.
    """
    seeds = sorted({seed for _, seed in runs})
    coreset_df = build_coreset(points_df, by, coordinate_cols, key, CORESET_ROWS, seeds)
    centres_df = _search_centres_per_group(
        coreset_df, by, coordinate_cols, runs, attempts, iterations
    )

    incomplete_runs_df = centres_df.filter(
        F.col("is_summarized") & (F.size("centres") < F.col("k"))
    )
    if incomplete_runs_df.isEmpty():
        return centres_df

    # If a group is almost all duplicates, its coreset can miss the few other distinct points.
    retry_groups_df = incomplete_runs_df.select(
        *columns(by), F.lit(CORESET_ROWS + 1).alias("group_rows")
    ).distinct()
    distinct_points_df = join_lookup(
        points_df.select(*columns([*by, *coordinate_cols])), retry_groups_df, by
    ).distinct()
    extra_points_df = top_per_group(
        distinct_points_df, by, columns(coordinate_cols), max(k for k, _ in runs)
    )
    extra_points_df = extra_points_df.drop("position").withColumn("weight", F.lit(1.0))
    retry_seeds_df = incomplete_runs_df.select(*columns(by), "seed").distinct()
    coreset_df = coreset_df.unionByName(join_on(extra_points_df, retry_seeds_df, by))
    return _search_centres_per_group(
        coreset_df, by, coordinate_cols, runs, attempts, iterations
    )


def _search_centres_per_group(
    coreset_df: DataFrame,
    by: Sequence[str],
    coordinate_cols: Sequence[str],
    runs: Sequence[tuple[int, int]],
    attempts: int,
    iterations: int,
) -> DataFrame:
    group_keys = [*by, "k", "seed"]
    coreset_rows = CORESET_ROWS

    def fit_group(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in [*coordinate_cols, "weight"]]
        )
        points = np.array([table[name].to_numpy() for name in coordinate_cols]).T
        weights = table["weight"].to_numpy()
        k = table["k"][0].as_py()
        seed = table["seed"][0].as_py()
        best_centres = search_centres(points, weights, k, seed, attempts, iterations)
        return (
            table.select(group_keys)
            .slice(0, 1)
            .append_column("centres", pa.array([best_centres.tolist()]))
            .append_column(
                "is_summarized", [[table["group_rows"][0].as_py() > coreset_rows]]
            )
        )

    runs_sql = ", ".join(f"struct({k} AS k, {seed}L AS run_seed)" for k, seed in runs)
    run_points_df = coreset_df.selectExpr("*", f"inline(array({runs_sql}))").filter(
        "seed = run_seed"
    )
    result_fields = StructType.fromDDL(
        "centres array<array<double>>, is_summarized boolean"
    )
    schema = StructType(
        [*(run_points_df.schema[name] for name in group_keys), *result_fields]
    )
    return materialize(
        run_points_df.groupBy(*columns(group_keys)).applyInArrow(fit_group, schema)
    )


def search_centres(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    seed: int,
    attempts: int,
    iterations: int,
) -> np.ndarray:
    """Return the lowest-cost centres from several k-means runs on a bounded set of weighted points."""
    rng = np.random.default_rng(seed % 2**64)
    candidates = [
        _run_weighted_lloyd(
            points, weights, _init_kmeans_plus_plus(points, weights, k, rng), iterations
        )
        for _ in range(attempts)
    ]
    return min(candidates, key=lambda centres: weighted_cost(points, weights, centres))


def weighted_cost(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> float:
    return float(weights @ fast_squared_distances(points, centres).min(axis=0))


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: sample candidates by squared distance and keep the lowest-cost one."""
    centre_indices = [rng.choice(len(points), p=weights / weights.sum())]
    min_sq_distances = squared_distances(points, points[centre_indices])[0]
    while len(centre_indices) < k and min_sq_distances.any():
        sampling_weights = weights * min_sq_distances
        candidate_indices = rng.choice(
            len(points),
            size=2 + int(np.log(k)),
            p=sampling_weights / sampling_weights.sum(),
        )
        candidate_sq_distances = np.minimum(
            min_sq_distances, squared_distances(points, points[candidate_indices])
        )
        best_candidate = (candidate_sq_distances @ weights).argmin()
        centre_indices.append(candidate_indices[best_candidate])
        min_sq_distances = candidate_sq_distances[best_candidate]
    return points[centre_indices]


def _run_weighted_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray, iterations: int
) -> np.ndarray:
    """Run weighted Lloyd's iterations, stopping before any step that would leave a cluster empty."""
    weighted_points = np.column_stack([weights, points * weights[:, None]])
    labels = squared_distances(points, centres).argmin(axis=0)
    for _ in range(iterations):
        cluster_sums = sums_by_label(labels, weighted_points, len(centres))
        new_centres = cluster_sums[:, 1:] / cluster_sums[:, :1]
        new_labels = fast_squared_distances(points, new_centres).argmin(axis=0)
        if not np.bincount(new_labels, minlength=len(centres)).all():
            break
        centres = new_centres
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels
    return centres
