"""Nearest-centre cluster assignment. Requires no shuffle and supports streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.features import NUTRIENTS, FeatureSpec
from larder.functions import geometry
from larder.functions.matrices import to_matrix
from larder.functions.names import column, columns, quote
from larder.model import ClusterModel
from larder.operators.cleaning import nullify_invalid_features, parse_features
from larder.operators.rowwise import with_columns_no_pushdown
from larder.operators.statistics import scaled_names, standardize

# Above these sizes, unrolled distance expressions exceed the JVM's method size limit for JIT
# compilation and run ten times slower, so scoring falls back to a NumPy UDF.
MAX_UNROLLED_CENTRES = 48
MAX_UNROLLED_FEATURES = 32


def can_unroll(centre_count: int, feature_count: int) -> bool:
    return (
        centre_count <= MAX_UNROLLED_CENTRES and feature_count <= MAX_UNROLLED_FEATURES
    )


def argmin_and_min(exprs: Sequence[str]) -> tuple[Column, Column]:
    """Return the 0-based index and value of the smallest SQL expression (lowest index on ties).

    Each expression is deliberately referenced twice. Subexpression elimination then evaluates it
    once, in its own method, instead of inlining them all into one that is too large to compile.
    """
    args_sql = ", ".join(exprs)
    min_sql = f"least({args_sql})" if len(exprs) > 1 else args_sql
    return F.expr(f"int(array_position(array({args_sql}), {min_sql})) - 1"), F.expr(
        min_sql
    )


def assign_clusters(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Add ``cluster_id``, ``distance``, ``squared_distance`` and the ``z_`` scores of a model.

    Ties go to the lowest id. Null features are excluded from the distances.
    """
    scaled_cols = scaled_names(model.features)
    cluster_id, sq_distance = _nearest(
        scaled_cols, model, unroll=can_unroll(model.k, len(scaled_cols))
    )
    assigned_df = with_columns_no_pushdown(
        standardize(df, model.scaling),
        {"cluster_id": cluster_id, "squared_distance": sq_distance},
    )
    return assigned_df.withColumn("distance", F.sqrt("squared_distance"))


def assign_clusters_per_model(
    df: DataFrame, models: Sequence[ClusterModel]
) -> DataFrame:
    """Add a ``cluster_ids`` array with the row's cluster under each model, in a single scan."""
    centre_count = sum(model.k for model in models)
    scaled_exprs, cluster_exprs = {}, []
    for model_index, model in enumerate(models):
        scaled_cols = [
            f"_z_{model_index}_{feature_index}"
            for feature_index in range(len(model.features))
        ]
        scaled_exprs.update(
            zip(scaled_cols, map(F.expr, geometry.z_score_exprs(model.scaling)))
        )
        cluster_exprs.append(
            _nearest(
                scaled_cols, model, unroll=can_unroll(centre_count, len(scaled_cols))
            )[0]
        )
    cluster_ids = F.array(*cluster_exprs).cast("array<int>")
    return with_columns_no_pushdown(
        df.withColumns(scaled_exprs), {"cluster_ids": cluster_ids}
    ).drop(*scaled_exprs)


def centre_coordinate(model: ClusterModel, feature_index: int) -> Column:
    """Look up one scaled coordinate of the centre for the row's ``cluster_id``."""
    coordinates = geometry.double_literals(
        centre[feature_index] for centre in model.centres
    )
    return F.expr(f"array({', '.join(coordinates)})[cluster_id]")


def assign_and_impute_incomplete(
    df: DataFrame,
    model: ClusterModel,
    min_known: int = 3,
    spec: FeatureSpec = NUTRIENTS,
) -> DataFrame:
    """Assign raw rows rejected by cleaning to clusters by their valid features, and impute the rest.

    A row needs at least ``min_known`` valid features. Missing or invalid values are imputed from
    the centre in original units, and ``known_features`` counts the values that were not imputed.
    """
    non_null_count = sum(column(name).isNotNull().cast("int") for name in spec.names)
    validated_df = nullify_invalid_features(
        parse_features(df.filter(non_null_count >= min_known), spec), spec
    )
    incomplete_df = validated_df.withColumn("known_features", non_null_count).filter(
        F.col("known_features").between(min_known, len(spec.features) - 1)
    )
    scaling = model.scaling
    imputed_exprs = {
        name: F.coalesce(
            column(name), mean + std * centre_coordinate(model, feature_index)
        )
        for feature_index, (name, mean, std) in enumerate(
            zip(scaling.features, scaling.means, scaling.stds)
        )
    }
    return assign_clusters(incomplete_df, model).withColumns(imputed_exprs)


def _nearest(
    scaled_cols: Sequence[str], model: ClusterModel, unroll: bool
) -> tuple[Column, Column]:
    if unroll:
        quoted_cols = [quote(name) for name in scaled_cols]
        return argmin_and_min(
            [
                geometry.squared_distance(quoted_cols, geometry.double_literals(c))
                for c in model.centres
            ]
        )

    centres = np.array(model.centres)

    @F.arrow_udf("cluster_id int, squared_distance double")
    def nearest_centre(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors, centres.shape[1])
        min_sq_distances = np.full(len(points), np.inf)
        cluster_ids = np.zeros(len(points), dtype=np.int32)
        for index, centre in enumerate(centres):
            sq_distances = np.nansum(np.square(points - centre), axis=1)
            cluster_ids[sq_distances < min_sq_distances] = index
            min_sq_distances = np.minimum(min_sq_distances, sq_distances)
        return pa.StructArray.from_arrays(
            [cluster_ids, min_sq_distances], ["cluster_id", "squared_distance"]
        )

    assignment = nearest_centre(F.array(*columns(scaled_cols)))
    return assignment["cluster_id"], assignment["squared_distance"]
