"""Silhouette scores for labelled rows, computed without pairwise distances.

A row's silhouette is (b - a) / max(a, b), where a is its mean distance to the other rows in
its cluster and b is its smallest mean distance to another cluster. The score is 0 for a
singleton cluster or when a = b, and null if there is no other cluster.

With squared distances, these means can be derived exactly from each cluster's moments: the
mean of |x - y|^2 over a cluster's rows y is |x - mean|^2 plus the cluster's variance.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import geometry
from larder.functions.matrices import (
    DISTANCES_PER_BATCH,
    fast_squared_distances,
    to_matrix,
)
from larder.functions.names import column, columns
from larder.operators import joins
from larder.operators.scoring import can_unroll, argmin_and_min
from larder.sources.scratch import materialize

# Mean distances within this tolerance are treated as equal, to absorb floating-point error.
EQUALITY_TOLERANCE = 1e-22


def silhouette_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute per-point silhouette scores. ``a`` is NaN for points in singleton clusters."""
    differs = np.abs(b - a) > EQUALITY_TOLERANCE
    return np.divide(b - a, np.maximum(a, b), out=np.zeros(len(a)), where=differs)


def leave_one_out_factor(counts: np.ndarray) -> np.ndarray:
    """Return the factor n / (n - 1) that excludes a row from its mean intra-cluster distance."""
    return np.divide(
        counts, counts - 1, out=np.full(len(counts), np.nan), where=counts > 1
    )


def row_silhouettes(df: DataFrame, vector_col: str, label_col: str) -> DataFrame:
    """Add each row's squared-Euclidean ``silhouette`` and nearest other cluster (``neighbour``).

    ``vector_col`` must hold equal-length arrays, and ``label_col`` non-null integers.
    """
    metrics = Summarizer.metrics("count", "mean", "variance")
    summary = metrics.summary(array_to_vector(column(vector_col)))
    variance = F.aggregate(
        vector_to_array(F.col("s.variance")), F.lit(0.0), lambda acc, x: acc + x
    )
    moments = materialize(
        df.groupBy(column(label_col).alias("label"))
        .agg(summary.alias("s"))
        .select(
            "label",
            F.col("s.count").alias("count"),
            vector_to_array(F.col("s.mean")).alias("mean"),
            (variance * (F.col("s.count") - 1) / F.col("s.count")).alias("variance"),
        )
    )
    num_labels, dim = moments.agg(F.count("*"), F.max(F.size("mean"))).first()
    label_type = df.schema[label_col].dataType
    if num_labels < 2:
        return df.withColumns(
            {
                "neighbour": F.lit(None).cast(label_type),
                "silhouette": F.lit(None).cast("double"),
            }
        )

    if can_unroll(num_labels, dim):
        distances_df = _compare_unrolled(df, vector_col, label_col, moments, dim)
    else:
        num_slices = math.ceil(num_labels * 8 * (dim + 3) / joins.BROADCAST_BYTES)
        distances_df = _compare_in_slices(
            df, vector_col, label_col, moments, dim, num_slices
        )
    a, b = F.col("_a"), F.col("_b")
    score = F.when(
        F.abs(b - a) > EQUALITY_TOLERANCE, (b - a) / F.greatest(a, b)
    ).otherwise(0.0)
    return distances_df.select(
        *columns(df.columns),
        F.col("_neighbour").cast(label_type).alias("neighbour"),
        score.alias("silhouette"),
    )


def _compare_unrolled(
    df: DataFrame, vector_col: str, label_col: str, moments: DataFrame, dim: int
) -> DataFrame:
    """Add a, b and the neighbour using JVM expressions, for few labels and low dimensionality."""
    clusters = sorted(moments.collect())
    coord_cols = [f"_x_{i}" for i in range(dim)]
    points = df.withColumns(
        {
            "_label": column(label_col),
            **{c: column(vector_col)[i] for i, c in enumerate(coord_cols)},
        }
    )
    intra_cluster_cases, inter_cluster_exprs = [], []
    for label, count, mean, variance in clusters:
        centre_distance = geometry.squared_distance(
            coord_cols, geometry.double_literals(mean)
        )
        distance = f"{centre_distance} + {geometry.double(variance)}"
        scale = geometry.double(count / (count - 1)) if count > 1 else "NULL"
        intra_cluster_cases.append(f"WHEN {label} THEN ({distance}) * {scale}")
        inter_cluster_exprs.append(
            f"if(_label = {label}, double('Infinity'), {distance})"
        )
    neighbour_idx, b = argmin_and_min(inter_cluster_exprs)
    return points.withColumns(
        {
            "_a": F.expr(f"CASE _label {' '.join(intra_cluster_cases)} END"),
            "_b": b,
            "_neighbour": F.lit([cluster.label for cluster in clusters])[neighbour_idx],
        }
    )


def _compare_in_slices(
    df: DataFrame,
    vector_col: str,
    label_col: str,
    moments: DataFrame,
    dim: int,
    num_slices: int,
) -> DataFrame:
    """Add a, b and the neighbour using NumPy, slicing the labels to bound the broadcast size."""
    distances_df = df.withColumns(
        {
            "_a": F.lit(None).cast("double"),
            "_best": F.lit(None).cast("struct<b:double,label:long>"),
        }
    )
    for i in range(num_slices):
        moments_slice = moments.filter(
            F.pmod(F.xxhash64("label"), F.lit(num_slices)) == i
        ).toArrow()
        if not len(moments_slice):
            continue
        compare_udf = _make_label_comparator(moments_slice.sort_by("label"), dim)
        result = compare_udf(column(label_col).cast("long"), column(vector_col))
        slice_best = F.struct(result["b"].alias("b"), result["label"].alias("label"))
        distances_df = distances_df.withColumns(
            {
                "_a": F.coalesce("_a", F.nanvl(result["a"], F.lit(None))),
                "_best": F.least("_best", slice_best),
            }
        )
        if num_slices > 1:
            distances_df = materialize(distances_df)
    return distances_df.withColumns(
        {"_b": F.col("_best.b"), "_neighbour": F.col("_best.label")}
    )


def _make_label_comparator(moments: pa.Table, dim: int):
    labels = moments["label"].to_numpy().astype(np.int64)
    means = to_matrix(moments["mean"], dim)
    variances = moments["variance"].to_numpy()
    scales = leave_one_out_factor(moments["count"].to_numpy())
    batch_size = max(64, DISTANCES_PER_BATCH // len(labels))

    @F.arrow_udf("a double, b double, label long")
    def compare_with_labels(row_labels: pa.Array, vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors, dim)
        row_labels = row_labels.to_numpy()
        own_idx = np.minimum(np.searchsorted(labels, row_labels), len(labels) - 1)
        neighbour_idx = np.zeros(len(points), dtype=np.int64)
        for start in range(0, len(points), batch_size):
            batch = slice(start, start + batch_size)
            distances = (
                fast_squared_distances(points[batch], means) + variances[:, None]
            )
            distances[labels[:, None] == row_labels[batch]] = np.inf
            neighbour_idx[batch] = distances.argmin(axis=0)

        def exact_distances(label_idx: np.ndarray) -> np.ndarray:
            return (
                np.square(points - means[label_idx]).sum(axis=1) + variances[label_idx]
            )

        a = np.where(
            labels[own_idx] == row_labels,
            exact_distances(own_idx) * scales[own_idx],
            np.nan,
        )
        b = np.where(
            labels[neighbour_idx] == row_labels, np.inf, exact_distances(neighbour_idx)
        )
        return pa.StructArray.from_arrays(
            [a, b, labels[neighbour_idx]], ["a", "b", "label"]
        )

    return compare_with_labels


def label_silhouettes(df: DataFrame, vector_col: str, label_col: str) -> DataFrame:
    """Return ``row_count`` and mean ``silhouette`` per label, plus the ``overall_silhouette``."""
    scored = row_silhouettes(
        df.select(column(label_col), column(vector_col)), vector_col, label_col
    )
    label_scores = materialize(
        scored.groupBy(column(label_col)).agg(
            F.count("*").alias("row_count"), F.avg("silhouette").alias("silhouette")
        )
    )
    weighted_sum = F.sum(F.col("silhouette") * F.col("row_count"))
    overall_score = label_scores.agg(
        F.try_divide(weighted_sum, F.sum("row_count"))
    ).first()[0]
    return label_scores.withColumn(
        "overall_silhouette", F.lit(overall_score).cast("double")
    )
