"""Cluster reports. Unless noted, the input is clean rows with a ``cluster_id``.

Every window either has at most one row per cluster in each partition or is a top-n filter, so
a heavily skewed cluster is never shuffled to a single task. Broadcast tables also have one row
per cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.names import column, columns, prefix_names
from larder.functions.text import list_entries, words
from larder.model import ClusterModel
from larder.operators.evaluation import compute_agreement_metrics
from larder.operators.ranking import top_per_group
from larder.operators.scoring import (
    assign_clusters_per_model,
    centre_coordinate,
    argmin_and_min,
)
from larder.operators.statistics import scaled_names
from larder.operators.words import TOP_WORDS
from larder.sources.tables import create_small_df

_NAME_BUCKETS = 1024


def cluster_stats(
    assigned_df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the size and feature means of each non-empty cluster, in original units."""
    mean_exprs = [
        F.avg(column(f)).alias(name)
        for f, name in zip(features, prefix_names("avg", features))
    ]
    return assigned_df.groupBy(*columns(by), "cluster_id").agg(
        F.count("*").alias("cluster_count"), *mean_exprs
    )


def centres_table(spark: SparkSession, model: ClusterModel) -> DataFrame:
    """Return one row per centre, with its scaled coordinates as ``centre_<feature>``."""
    centre_cols = prefix_names("centre", model.features)
    schema = ", ".join(
        ["cluster_id int", *(f"`{name}` double" for name in centre_cols)]
    )
    return create_small_df(
        spark, [(i, *centre) for i, centre in enumerate(model.centres)], schema
    )


def centre_costs(assigned_df: DataFrame, model: ClusterModel) -> DataFrame:
    """Return every centre with its row count and sum of squared distances."""
    costs_df = assigned_df.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_count"), F.sum("squared_distance").alias("cost")
    )
    centres_df = centres_table(assigned_df.sparkSession, model)
    return centres_df.join(costs_df, "cluster_id", "left").fillna(
        0, ["cluster_count", "cost"]
    )


def cluster_examples(
    assigned_df: DataFrame, name_col: str, tie_breakers: Sequence[str], top_n: int = 5
) -> DataFrame:
    """Return each cluster's first rows with a non-null name, in code point order of the raw name."""
    named_df = assigned_df.filter(column(name_col).isNotNull())
    return top_per_group(
        named_df, ["cluster_id"], columns([name_col, *tie_breakers]), top_n
    )


def cluster_representatives(
    assigned_df: DataFrame, name_col: str, key: str, top_n: int = 10
) -> DataFrame:
    """Return the rows nearest each cluster's centre, deduplicated by name.

    A first scan finds a distance cutoff guaranteed to include ``top_n`` distinct names: names
    in different hash buckets are distinct, so the per-bucket minima give an upper bound. Only
    rows within the cutoff are then deduplicated, which avoids shuffling every name.
    """
    named_df = assigned_df.filter(column(name_col).isNotNull())
    bucket = F.pmod(F.xxhash64(column(name_col)), F.lit(_NAME_BUCKETS))
    bucket_minima_df = named_df.groupBy("cluster_id", bucket).agg(
        F.min("distance").alias("distance")
    )
    cutoffs_df = bucket_minima_df.groupBy("cluster_id").agg(
        F.get(F.sort_array(F.collect_list("distance")), top_n - 1).alias("reach")
    )
    candidates_df = named_df.join(F.broadcast(cutoffs_df), "cluster_id").filter(
        F.col("reach").isNull() | (F.col("distance") <= F.col("reach"))
    )
    order_by = ["distance", column(key)]
    deduplicated_df = top_per_group(
        candidates_df.drop("reach"), ["cluster_id", name_col], order_by, 1
    )
    return top_per_group(
        deduplicated_df.drop("position"), ["cluster_id"], order_by, top_n
    )


def cluster_outliers(
    assigned_df: DataFrame, model: ClusterModel, num_stddevs: float = 3
) -> DataFrame:
    """Return rows beyond their cluster's ``threshold``, with the ``feature`` that deviates most.

    The threshold is the mean distance in the cluster plus ``num_stddevs`` standard deviations.
    """
    threshold = F.avg("distance") + num_stddevs * F.stddev_samp("distance")
    has_variance = F.min("distance") < F.max("distance")
    thresholds_df = assigned_df.groupBy("cluster_id").agg(
        F.when(has_variance, threshold).alias("threshold")
    )
    outliers_df = assigned_df.join(F.broadcast(thresholds_df), "cluster_id").filter(
        "distance > threshold"
    )

    deviation_exprs = {
        f"_gap_{feature_index}": F.abs(
            column(scaled_col) - centre_coordinate(model, feature_index)
        )
        for feature_index, scaled_col in enumerate(scaled_names(model.features))
    }
    max_deviation_index, _ = argmin_and_min([f"-{name}" for name in deviation_exprs])
    feature = F.lit(list(model.features))[max_deviation_index]
    return (
        outliers_df.withColumns(deviation_exprs)
        .withColumn("feature", feature)
        .drop(*deviation_exprs)
    )


def cluster_keywords(
    assigned_df: DataFrame, text_col: str, min_products: int = 5, top_n: int = TOP_WORDS
) -> DataFrame:
    """Return each cluster's most distinctive words, ranked by its ``share`` of each word's rows.

    ``products`` counts the cluster's rows that contain a word and must be at least ``min_products``.
    """
    distinct_words = F.array_distinct(words(column(text_col)))
    words_df = assigned_df.select("cluster_id", F.explode(distinct_words).alias("word"))
    counts_df = words_df.groupBy("cluster_id", "word").agg(
        F.count("*").alias("products")
    )
    share = F.col("products") / F.sum("products").over(Window.partitionBy("word"))
    candidates_df = counts_df.withColumn("share", share).filter(
        F.col("products") >= min_products
    )
    order_by = [F.desc("share"), F.desc("products"), "word"]
    return top_per_group(candidates_df, ["cluster_id"], order_by, top_n).select(
        "cluster_id", "position", "word", "products", "share"
    )


def brand_mix(assigned_df: DataFrame, brands_col: str = "brands") -> DataFrame:
    """Return each brand's product distribution over clusters. A row counts for every brand it lists."""
    exploded_df = assigned_df.select(
        F.explode(list_entries(column(brands_col))).alias("brand"), "cluster_id"
    )
    counts_df = exploded_df.groupBy("brand", "cluster_id").agg(
        F.count("*").alias("products")
    )
    return _with_shares(
        counts_df, "brand", "cluster_id", "products", "share", "is_main"
    )


def cluster_sizes_by_model(df: DataFrame, models: Sequence[ClusterModel]) -> DataFrame:
    """Return each model's cluster sizes, including empty clusters. Expects clean, unlabelled rows."""
    labels_df = assign_clusters_per_model(df, models).select(
        F.posexplode("cluster_ids").alias("model_index", "cluster_id")
    )
    counts_df = labels_df.groupBy("model_index", "cluster_id").agg(
        F.count("*").alias("cluster_count")
    )
    clusters_df = create_small_df(
        df.sparkSession,
        [
            (index, m.run_id, cluster_id)
            for index, m in enumerate(models)
            for cluster_id in range(m.k)
        ],
        "model_index int, run_id string, cluster_id int",
    )
    sizes_df = clusters_df.join(
        counts_df, ["model_index", "cluster_id"], "left"
    ).fillna(0, "cluster_count")
    total_rows = F.sum("cluster_count").over(Window.partitionBy("model_index"))
    share = F.try_divide("cluster_count", total_rows).alias("share")
    return sizes_df.select("run_id", "cluster_id", "cluster_count", share)


def category_agreement(
    df: DataFrame, models: Sequence[ClusterModel], category_col: str
) -> DataFrame:
    """Measure each model's agreement with a known category. Expects clean, unlabelled rows."""
    categorized_df = df.filter(column(category_col).isNotNull())
    metrics_df = compute_agreement_metrics(
        assign_clusters_per_model(categorized_df, models), category_col
    )
    runs = [(index, model.run_id) for index, model in enumerate(models)]
    models_df = create_small_df(df.sparkSession, runs, "model_index int, run_id string")
    joined_df = models_df.join(metrics_df, "model_index", "left")
    return joined_df.drop("model_index").fillna(0, ["row_count"])


def cluster_migration(df: DataFrame, old: ClusterModel, new: ClusterModel) -> DataFrame:
    """Count the rows for each pair of old and new cluster. Expects clean, unlabelled rows."""
    cluster_ids = F.col("cluster_ids")
    transitions_df = (
        assign_clusters_per_model(df, [old, new])
        .groupBy(
            cluster_ids[0].alias("old_cluster_id"),
            cluster_ids[1].alias("new_cluster_id"),
        )
        .agg(F.count("*").alias("row_count"))
    )
    return _with_shares(
        transitions_df,
        "old_cluster_id",
        "new_cluster_id",
        "row_count",
        "share_of_old",
        "is_successor",
    )


def _with_shares(
    counts_df: DataFrame,
    group_col: str,
    cluster_col: str,
    count_col: str,
    share_col: str,
    is_largest_col: str,
) -> DataFrame:
    """Add each cluster's share of its group's rows and flag the largest (lowest id on ties)."""
    rank_window = Window.partitionBy(group_col).orderBy(F.desc(count_col), cluster_col)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.withColumns(
        {
            share_col: F.col(count_col) / F.sum(count_col).over(group_window),
            is_largest_col: F.row_number().over(rank_window) == 1,
        }
    )
