"""Exact nearest-neighbour search for every row, using spatial partitioning.

1. Keep at most ``count + 1`` rows per distinct point. Any further duplicate has all its
   neighbours at that point, and is never needed as another row's neighbour.
2. Build a k-d tree on a bounded sample to partition space into cells with similar row counts.
3. Search within each cell, which gives an upper bound on each row's search radius.
4. Search every other cell within that radius and keep the nearest candidates overall.

The sample affects only the partitioning, not the resulting distances. Spark counts each cell's
candidate and query rows and splits oversized cells, so the number of rows per task is bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Observation
from pyspark.sql import functions as F

from larder.functions.kdtree import KDTree
from larder.functions.matrices import squared_distances, to_list_array, to_matrix
from larder.functions.names import column, columns
from larder.operators.joins import join_lookup
from larder.operators.ranking import top_per_group
from larder.sources.scratch import materialize

MIN_CELL_ROWS = 4_000
MAX_CELL_ROWS = 250_000
SAMPLE_ROWS_PER_CELL = 32

# Limits the size of the sample and therefore of the tree, which is sent to every task.
MAX_SAMPLE_ROWS = 1 << 21

# Approximate per-task row limit, applied separately to candidates and queries.
MAX_TASK_ROWS = 500_000

# Number of sampled rows used to bound the search radius when a row's cell has too few neighbours.
TREE_SAMPLE_ROWS = 2048

_LEAF_ROWS = 128
_SAMPLE_HASH_BUCKETS = 1 << 40
_INDEXED_POINTS_SCHEMA = "id long, point array<double>, cell int, room int"
_NEIGHBOURS_SCHEMA = "neighbours array<long>, squared array<double>"


def find_nearest_neighbours(
    rows: DataFrame, key: str, coordinates: Sequence[str], count: int = 5
) -> DataFrame:
    """Return up to ``count`` neighbours per row: ``position``, ``neighbour_<key>``, ``distance``.

    ``key`` must be a unique integer column. Rows with equal coordinates are neighbours at
    distance 0.
    """
    points_df = rows.select(column(key).cast("long").alias("id"), *columns(coordinates))
    observation = Observation()
    points_df = materialize(points_df.observe(observation, F.count("*").alias("rows")))
    n_rows = observation.get.get("rows", 0)
    point = F.array(*columns(coordinates)).alias("point")
    search_points_df = top_per_group(points_df, coordinates, ["id"], count + 1).select(
        "id", point
    )
    sample = _draw_sample(points_df, coordinates, n_rows)
    search_points_df, neighbours_df = _search_cells(
        search_points_df, sample, n_rows, len(coordinates), count
    )

    duplicate_groups_df = (
        search_points_df.groupBy(
            *(F.col("point")[axis].alias(name) for axis, name in enumerate(coordinates))
        )
        .agg(F.sort_array(F.collect_list("id")).alias("first_ids"))
        .filter(F.size("first_ids") > count)
    )
    duplicate_neighbours_df = (
        join_lookup(points_df, duplicate_groups_df, coordinates)
        .filter(F.col("id") > F.col("first_ids")[count])
        .select(
            "id",
            F.posexplode(F.slice("first_ids", 1, count)).alias("index", "neighbour"),
        )
        .selectExpr("id", "index + 1 AS position", "neighbour", "0D AS squared")
    )
    return neighbours_df.unionByName(duplicate_neighbours_df).select(
        F.col("id").alias(key),
        "position",
        F.col("neighbour").alias(f"neighbour_{key}"),
        F.sqrt("squared").alias("distance"),
    )


def _search_cells(
    points_df: DataFrame, sample: pa.Table, max_rows: int, width: int, count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized points and their nearest neighbours.

    ``max_rows`` is an upper bound on the row count of ``points_df``.
    """
    tree = KDTree(to_matrix(sample["point"], width), SAMPLE_ROWS_PER_CELL)
    fallback_sample = sample.take(
        np.arange(0, len(sample), len(sample) // TREE_SAMPLE_ROWS + 1)
    )

    @F.arrow_udf("int")
    def assign_cell(points: pa.Array) -> pa.Array:
        return pa.array(tree.locate(to_matrix(points, width)))

    def search_local(table: pa.Table) -> pa.Table:
        neighbours, sq_dists = _nearest(table, table, np.inf, width, count)
        sq_radius = sq_dists.max(axis=1)
        if np.isinf(sq_radius).any():
            _, sample_sq_dists = _nearest(table, fallback_sample, np.inf, width, count)
            sq_radius = np.minimum(
                sq_radius, np.nextafter(sample_sq_dists.max(axis=1), np.inf)
            )
        return pa.table(
            {
                **{name: table[name] for name in ("id", "point", "cell", "room")},
                "neighbours": to_list_array(neighbours),
                "squared": to_list_array(sq_dists),
                "reach": sq_radius,
                "visits": _find_candidate_cells(table, tree, sq_radius, width),
            }
        )

    def search_remote(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        sq_radius = queries["reach"].to_numpy()
        neighbours, sq_dists = _nearest(
            queries, candidates, sq_radius[:, None], width, count
        )
        results = pa.table(
            {
                "id": queries["id"],
                "neighbours": to_list_array(neighbours),
                "squared": to_list_array(sq_dists),
            }
        )
        return results.filter(np.isfinite(sq_dists).any(axis=1))

    # Split oversized cells into hash buckets (``room``), each searched like a separate cell.
    indexed_df = points_df.withColumn("cell", assign_cell("point"))
    indexed_df = materialize(indexed_df) if max_rows > MAX_TASK_ROWS else indexed_df
    n_cell_buckets = _cell_split_count(indexed_df, max_rows)
    bucketed_df = indexed_df.withColumn(
        "room", F.pmod(F.xxhash64("id"), n_cell_buckets).cast("int")
    )
    schema = f"{_INDEXED_POINTS_SCHEMA}, {_NEIGHBOURS_SCHEMA}, reach double, visits array<int>"
    local_df = materialize(
        _group_by_cell_and_part(bucketed_df, tree, "room").applyInArrow(
            search_local, schema
        )
    )

    probes_df = local_df.select(
        "id",
        "point",
        "reach",
        F.struct("cell", "room").alias("home"),
        F.explode("visits").alias("cell"),
    )
    queries_df = probes_df.withColumn(
        "room", F.explode(F.sequence(F.lit(0), n_cell_buckets - 1))
    ).filter(F.struct("cell", "room") != F.col("home"))
    remote_probes_df = probes_df.filter(
        F.expr("cell != home.cell") | (n_cell_buckets > 1)
    )
    n_query_buckets = _cell_split_count(remote_probes_df, max_rows)
    queries_df = queries_df.withColumn(
        "shift", F.pmod(F.xxhash64("id", F.lit(1)), n_query_buckets).cast("int")
    )
    candidates_df = local_df.select(
        *(F.col(name).alias(name) for name in ("id", "point", "cell", "room"))
    )
    candidates_df = candidates_df.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), n_query_buckets - 1))
    )
    remote_df = (
        _group_by_cell_and_part(queries_df.drop("home"), tree, "room", "shift")
        .cogroup(_group_by_cell_and_part(candidates_df, tree, "room", "shift"))
        .applyInArrow(search_remote, f"id long, {_NEIGHBOURS_SCHEMA}")
    )

    results_df = local_df.select(*remote_df.columns).union(remote_df)
    pairs_df = results_df.select(
        "id", F.inline(F.arrays_zip(F.col("neighbours").alias("neighbour"), "squared"))
    ).filter(F.col("squared") < float("inf"))
    return local_df, top_per_group(pairs_df, ["id"], ["squared", "neighbour"], count)


def _draw_sample(
    points_df: DataFrame, coordinates: Sequence[str], n_rows: int
) -> pa.Table:
    """Sample distinct points, each with its lowest id.

    Sampling hashes the coordinates, so duplicates count once and do not skew the cells.
    """
    rows_per_core = n_rows / points_df.sparkSession.sparkContext.defaultParallelism
    rows_per_cell = min(max(rows_per_core, MIN_CELL_ROWS), MAX_CELL_ROWS)
    fraction = min(
        SAMPLE_ROWS_PER_CELL / rows_per_cell, MAX_SAMPLE_ROWS / max(n_rows, 1), 1.0
    )
    coord_cols = columns(coordinates)
    sampled_df = points_df.filter(
        F.pmod(F.xxhash64(*coord_cols), F.lit(_SAMPLE_HASH_BUCKETS))
        < fraction * _SAMPLE_HASH_BUCKETS
    )
    distinct_df = sampled_df.groupBy(*coord_cols).agg(F.min("id").alias("id"))
    return (
        distinct_df.select("id", F.array(*coord_cols).alias("point"))
        .toArrow()
        .sort_by("id")
    )


def _cell_split_count(rows: DataFrame, max_rows: int) -> Column:
    """Return the bucket count for each row's ``cell``, given at most ``max_rows`` rows per cell.

    Collecting the cell counts is safe because the tree bounds the number of cells.
    """
    oversized_df = rows.groupBy("cell").count().filter(F.col("count") > MAX_TASK_ROWS)
    cell_counts = oversized_df.collect() if max_rows > MAX_TASK_ROWS else []
    if not cell_counts:
        return F.lit(1)
    n_buckets = np.ones(max(cell for cell, _ in cell_counts) + 1, np.int32)
    for cell, n_rows in cell_counts:
        n_buckets[cell] = -(-n_rows // MAX_TASK_ROWS)
    return F.coalesce(F.get(F.lit(n_buckets), F.col("cell")), F.lit(1))


def _group_by_cell_and_part(
    rows: DataFrame, tree: KDTree, *bucket_cols: str
) -> GroupedData:
    """Group by cell and bucket. Unsplit cells get one partition each; extra buckets share them."""
    task_id = F.col("cell") + F.pmod(F.hash(*bucket_cols), F.lit(tree.leaf_count))
    partitioned_df = rows.withColumn("task", task_id).repartitionById(
        tree.leaf_count, "task"
    )
    return partitioned_df.groupBy("task", "cell", *bucket_cols)


def _find_candidate_cells(
    rows: pa.Table, tree: KDTree, reach: np.ndarray, width: int
) -> pa.ListArray:
    """Return the cells within each row's squared search radius ``reach``, including its own."""
    row_indices = [np.empty(0, np.int64)]
    cell_ids = [np.empty(0, np.int32)]
    for cell, nearby_indices in tree.within(to_matrix(rows["point"], width), reach):
        row_indices.append(nearby_indices)
        cell_ids.append(np.full(len(nearby_indices), cell, np.int32))
    row_indices = np.concatenate(row_indices)
    cell_ids = np.concatenate(cell_ids)
    offsets = np.append(0, np.bincount(row_indices, minlength=len(rows)).cumsum())
    return pa.ListArray.from_arrays(np.int32(offsets), cell_ids[row_indices.argsort()])


def _nearest(
    queries: pa.Table,
    candidates: pa.Table,
    reach: np.ndarray | float,
    width: int,
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and squared distances of each query's nearest candidates, excluding itself.

    ``reach`` is the squared search radius. Unfilled result slots have an infinite distance.
    """
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    query_points = to_matrix(queries["point"], width)
    candidate_points = to_matrix(candidates["point"], width)
    best_ids = np.repeat(query_ids[:, None], count, axis=1)
    best_sq_dists = np.broadcast_to(reach, best_ids.shape).copy()
    sq_radius = best_sq_dists.max(axis=1)

    def update_nearest(query_idx: np.ndarray, candidate_idx: np.ndarray) -> None:
        sq_dists = squared_distances(
            candidate_points[candidate_idx], query_points[query_idx]
        )
        sq_dists[query_ids[query_idx, None] == candidate_ids[candidate_idx]] = np.inf
        has_closer = sq_dists.min(axis=1) < sq_radius[query_idx]
        query_idx = query_idx[has_closer]
        sq_dists = sq_dists[has_closer]
        merged_sq_dists = np.hstack([best_sq_dists[query_idx], sq_dists])
        merged_ids = np.hstack(
            [
                best_ids[query_idx],
                np.broadcast_to(candidate_ids[candidate_idx], sq_dists.shape),
            ]
        )
        nearest_idx = merged_sq_dists.argpartition(count - 1, axis=1)[:, :count]
        best_sq_dists[query_idx] = np.take_along_axis(
            merged_sq_dists, nearest_idx, axis=1
        )
        best_ids[query_idx] = np.take_along_axis(merged_ids, nearest_idx, axis=1)
        sq_radius[query_idx] = best_sq_dists[query_idx].max(axis=1)

    if len(queries) and len(candidates):
        tree = KDTree(candidate_points, _LEAF_ROWS)
        candidates_by_leaf = _indices_by_leaf(
            tree.locate(candidate_points), tree.leaf_count
        )
        query_leaves = tree.locate(query_points)
        for query_idx, candidate_idx in zip(
            _indices_by_leaf(query_leaves, tree.leaf_count), candidates_by_leaf
        ):
            update_nearest(query_idx, candidate_idx)
        for leaf, query_idx in tree.within(query_points, sq_radius):
            update_nearest(
                query_idx[query_leaves[query_idx] != leaf], candidates_by_leaf[leaf]
            )
    return best_ids, np.where(best_ids == query_ids[:, None], np.inf, best_sq_dists)


def _indices_by_leaf(leaves: np.ndarray, leaf_count: int) -> list[np.ndarray]:
    return np.split(
        leaves.argsort(), np.bincount(leaves, minlength=leaf_count).cumsum()[:-1]
    )
