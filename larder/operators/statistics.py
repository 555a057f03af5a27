"""Feature moments, quantiles and PCA projections for cleaned data."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import geometry
from larder.functions.names import column, columns, prefix_names, quote
from larder.model import Scaling
from larder.operators.ranking import OrderedGroups

PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The relative rank error of a percentile sketch is at most 1/accuracy.
PERCENTILE_ACCURACY = 2000


def deviation(value: Column) -> Column:
    """Return the sample standard deviation: exactly 0 for one distinct value, null for none."""
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.stddev_samp(value))


def feature_statistics(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, standard deviation, min and max per group and feature in one pass."""
    stat_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(position).alias("position"),
            F.count("*").alias("row_count"),
            F.avg(value).alias("mean"),
            deviation(value).alias("std"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
        for position, (name, value) in enumerate(zip(features, columns(features)))
    ]
    return _aggregate_and_unpivot(df, by, stat_structs)


def fit_scaling(df: DataFrame, features: Sequence[str]) -> Scaling:
    """Fit each feature's mean and standard deviation. Both are 0 for empty input."""
    stats = sorted(feature_statistics(df, features).collect(), key=lambda s: s.position)
    means = tuple(s.mean or 0.0 for s in stats)
    return Scaling(tuple(features), means, tuple(s.std or 0.0 for s in stats))


def scaled_names(features: Sequence[str]) -> list[str]:
    return prefix_names("z", features)


def standardize(df: DataFrame, scaling: Scaling) -> DataFrame:
    """Add each feature's z-score as ``z_<feature>``."""
    z_scores = zip(scaled_names(scaling.features), geometry.z_score_exprs(scaling))
    return df.withColumns({name: F.expr(expr) for name, expr in z_scores})


def feature_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute sample covariance and Pearson correlation for every feature pair in one pass."""
    stds = {name: deviation(column(name)) for name in features}
    pair_structs = []
    for feature_a, feature_b in combinations(features, 2):
        covariance = F.covar_samp(column(feature_a), column(feature_b))
        correlation = F.try_divide(covariance, stds[feature_a] * stds[feature_b])
        pair_structs.append(
            F.struct(
                F.lit(feature_a).alias("feature_a"),
                F.lit(feature_b).alias("feature_b"),
                F.count("*").alias("row_count"),
                covariance.alias("covariance"),
                correlation.alias("correlation"),
            )
        )
    return _aggregate_and_unpivot(df, [], pair_structs)


def feature_drift(df: DataFrame, scaling: Scaling, by: Sequence[str] = ()) -> DataFrame:
    """Measure each group's feature drift from a model's scaling, in model standard deviations.

    Data matching the training distribution gives a ``mean_shift`` of 0 and a ``spread_ratio``
    of 1. Both are null where the model's standard deviation is 0.
    """
    model_mean = F.lit(list(scaling.means))[F.col("position")]
    model_std = F.lit(list(scaling.stds))[F.col("position")]
    observed_std = F.when(F.col("row_count") > 1, F.col("std"))
    return feature_statistics(df, scaling.features, by).select(
        *columns(by),
        "feature",
        "row_count",
        "mean",
        F.try_divide(F.col("mean") - model_mean, model_std).alias("mean_shift"),
        F.try_divide(observed_std, model_std).alias("spread_ratio"),
    )


def principal_projection(
    df: DataFrame, features: Sequence[str], n_components: int = 2
) -> DataFrame:
    """Standardize the features and add the top principal components as ``pc1``, ``pc2``, etc.

    The covariance of standardized features equals their correlation, so one pass yields both the
    scaling and the matrix. Each component's sign makes its largest-magnitude loading positive.
    ``explained_share`` is the combined explained variance ratio of the components.
    """
    feature_cols = columns(features)
    pairs = list(combinations(range(len(features)), 2))
    moments = df.agg(
        F.array(*(F.coalesce(F.avg(col), F.lit(0.0)) for col in feature_cols)),
        F.array(*(F.coalesce(deviation(col), F.lit(0.0)) for col in feature_cols)),
        F.array(*(F.covar_samp(feature_cols[i], feature_cols[j]) for i, j in pairs)),
    )
    means, stds, covariances = moments.first()
    correlation = np.diag([float(std > 0) for std in stds])
    for (i, j), covariance in zip(pairs, covariances):
        if stds[i] and stds[j]:
            correlation[i, j] = correlation[j, i] = covariance / (stds[i] * stds[j])

    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    z_score_cols = [quote(name) for name in scaled_names(features)]
    pca_cols = {}
    for component, eigenvector in enumerate(
        eigenvectors.T[::-1][:n_components], start=1
    ):
        loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        pca_cols[f"pc{component}"] = F.expr(
            geometry.dot_product(z_score_cols, loadings)
        )
    explained_var = float(eigenvalues[-n_components:].sum())
    total_var = float(eigenvalues.sum())
    pca_cols["explained_share"] = F.try_divide(F.lit(explained_var), F.lit(total_var))
    return standardize(
        df, Scaling(tuple(features), tuple(means), tuple(stds))
    ).withColumns(pca_cols)


def approximate_percentiles(
    df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Estimate ``PERCENTILES`` per group and feature using mergeable sketches."""
    summaries = []
    for name in features:
        estimates = F.percentile_approx(
            column(name), list(PERCENTILES.values()), PERCENTILE_ACCURACY
        )
        summaries.append(
            F.struct(
                F.lit(name).alias("feature"),
                F.count("*").alias("row_count"),
                *(estimates[idx].alias(label) for idx, label in enumerate(PERCENTILES)),
            )
        )
    return _aggregate_and_unpivot(df, by, summaries)


def exact_quartiles(
    df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the min, max and linearly interpolated quartiles per group and feature.

    Spark's ``percentile`` holds all of a group's values in one task. To avoid that, count each
    distinct value first, then use a distributed running sum to find the values at the target ranks.
    """
    group_keys = [*by, "position"]
    unpivoted = df.select(
        *columns(by),
        F.posexplode(F.array(*columns(features))).alias("position", "value"),
    )
    counts = unpivoted.groupBy(*columns(group_keys), "value").count()
    ranked = (
        OrderedGroups(counts, group_keys, ["value"])
        .add_running_sums(seen=F.col("count"))
        .rows
    )

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("seen") > rank, F.col("value")))

    quartiles = []
    for label, probability in QUARTILES.items():
        rank = probability * (F.col("total_seen") - 1)
        lower = value_at_rank(F.floor(rank))
        upper = value_at_rank(F.ceil(rank))
        quartiles.append((lower + (upper - lower) * F.max(rank % 1)).alias(label))
    summary = ranked.groupBy(*columns(group_keys)).agg(
        F.sum("count").alias("row_count"),
        F.min("value").alias("min_value"),
        *quartiles,
        F.max("value").alias("max_value"),
    )
    feature = F.lit(list(features))[F.col("position")].alias("feature")
    return summary.select(
        *columns(by), feature, "row_count", "min_value", *QUARTILES, "max_value"
    )


def _aggregate_and_unpivot(
    df: DataFrame, by: Sequence[str], aggregates: list[Column]
) -> DataFrame:
    """Compute all aggregate structs in one aggregation, then unpivot to one row per struct."""
    wide_df = df.groupBy(*columns(by)).agg(F.array(*aggregates).alias("_structs"))
    return wide_df.select(*columns(by), F.inline("_structs"))
