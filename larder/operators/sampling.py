"""Sampling for model training, manual review and coresets of large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.geometry import squared_distance
from larder.functions.names import column, columns, quote
from larder.functions.randomness import portable_uniform, uniform
from larder.operators.joins import join_lookup, join_on
from larder.operators.ranking import top_per_group

DEFAULT_SEED = 42


def bernoulli_sample(
    df: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row independently; a fraction of 1 or more returns all rows.

    The same seed selects the same rows as long as the input partitioning is unchanged.
    """
    require_valid_fraction(fraction)
    return df if fraction >= 1 else df.sample(fraction=float(fraction), seed=seed)


def keyed_sample(
    df: DataFrame, key: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep or drop all rows of a key together, regardless of partitioning. Null keys are dropped.

    A larger fraction returns a superset, so a sample can be extended without resampling.
    """
    require_valid_fraction(fraction)
    return df.filter(portable_uniform(column(key), seed) < fraction)


def stratified_sample(
    df: DataFrame, by: Sequence[str], key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``size`` rows per group, with a ``weight`` that sums to the group's row count."""
    randomized_df = df.withColumn("_draw", uniform(column(key), seed))
    sampled_df = top_per_group(randomized_df, by, ["_draw", column(key)], size).drop(
        "_draw", "position"
    )
    group_size = F.count("*")
    weight = group_size / F.least(group_size, F.lit(size))
    return join_on(sampled_df, df.groupBy(*columns(by)).agg(weight.alias("weight")), by)


def build_coreset(
    points_df: DataFrame,
    by: Sequence[str],
    coordinate_cols: Sequence[str],
    key: str,
    size: int,
    seeds: Sequence[int] = (DEFAULT_SEED,),
) -> DataFrame:
    """Sample about ``size`` weighted rows per group and ``seed`` to approximate the group's distances.

    Sampling is half uniform and half proportional to the squared distance from the group mean
    (Bachem, Lucic and Krause, "Scalable k-Means Clustering via Lightweight Coresets", 2018), so
    rare outliers are retained even in very large groups. Groups of at most ``size`` rows are kept
    in full. The result includes each group's size as ``group_rows``. All seeds are sampled
    independently in a single pass.
    """
    mean_cols = [f"_mean_{index}" for index in range(len(coordinate_cols))]
    moments_df = points_df.groupBy(*columns(by)).agg(
        F.count("*").alias("group_rows"),
        sum(F.var_pop(column(name)) for name in coordinate_cols).alias("_variance"),
        *(
            F.avg(column(name)).alias(mean_col)
            for name, mean_col in zip(coordinate_cols, mean_cols)
        ),
    )
    sq_distance = F.expr(
        squared_distance([quote(name) for name in coordinate_cols], mean_cols)
    )
    # For identical points the variance is just floating-point noise, so sample uniformly.
    relative_sq_distance = F.when(
        F.col("_variance") > 1e-20, sq_distance / F.col("_variance")
    ).otherwise(1.0)
    probability = inclusion_probability(size, F.col("group_rows"), relative_sq_distance)
    return (
        join_lookup(points_df, moments_df, by)
        .withColumns(
            {
                "_chance": probability,
                "seed": F.explode(F.array(*map(_long_literal, seeds))),
            }
        )
        .filter(uniform(column(key), F.col("seed")) < F.col("_chance"))
        .select(
            *columns([*by, *coordinate_cols]),
            F.expr("1 / _chance AS weight"),
            "group_rows",
            "seed",
        )
    )


def _long_literal(number: int) -> Column:
    return F.lit(number).cast("long")


def inclusion_probability(
    size: int, row_count: Column, relative_sq_distance: Column
) -> Column:
    """Return a row's probability of inclusion in a coreset of about ``size`` out of ``row_count`` rows.

    ``relative_sq_distance`` is its squared distance from the mean, divided by the group average.
    """
    probability = F.least(
        size * (1 + relative_sq_distance) / (2 * row_count), F.lit(1.0)
    )
    return F.when(row_count > size, probability).otherwise(1.0)


def require_valid_fraction(fraction: float) -> None:
    if not fraction >= 0:
        raise ValueError(f"The sample fraction must not be negative, got {fraction}")
