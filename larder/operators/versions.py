"""Deduplication, scoring and history of product versions from the export and the update feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.features import NUTRIENTS
from larder.functions.names import columns
from larder.model import ClusterModel
from larder.operators.cleaning import clean, is_clean, parse_features
from larder.operators.ranking import OrderedGroups
from larder.operators.rowwise import deduplicate_by_key
from larder.operators.scoring import assign_clusters

# Sorts versions from oldest to latest, nulls first. A row without a timestamp is therefore
# oldest, and on equal timestamps an update supersedes an export row, whose update_id is null.
VERSION_ORDER = ["modified_at", "update_id", "row_id"]


def latest_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, plus any extra aggregates.

    Partial aggregation reduces hot keys within each partition before the shuffle.
    """
    value_cols = [name for name in df.columns if name != key]
    latest = F.max_by(F.struct(*columns(value_cols)), F.struct(*columns(order_by)))
    aggregated = df.groupBy(key).agg(latest.alias("_latest"), *aggregates)
    return aggregated.select(key, "_latest.*", *aggregated.columns[2:])


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version per code, keeping tombstones so older updates cannot undo them."""
    return latest_per_key(versions, "code", VERSION_ORDER)


def export_to_versions(products: DataFrame) -> DataFrame:
    """Convert export rows with a non-null code to the version schema."""
    return products.filter(F.col("code").isNotNull()).select(
        "code",
        *NUTRIENTS.columns,
        F.col("last_modified_at").alias("modified_at"),
        F.lit(None).cast("long").alias("update_id"),
        "row_id",
        F.lit(False).alias("deleted"),
    )


def updates_to_versions(updates: DataFrame) -> DataFrame:
    """Convert update feed rows to the version schema."""
    row_id = F.lit(None).cast("long").alias("row_id")
    return updates.select(
        "code", *NUTRIENTS.columns, "modified_at", "update_id", row_id, "deleted"
    )


def clean_updates(updates: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return valid updates, excluding deletes, deduplicated by ``update_id``."""
    upserts = updates.filter(~F.col("deleted")).select(
        "update_id", *keep, *NUTRIENTS.names
    )
    return deduplicate_by_key(clean(upserts), "update_id")


def score_versions(versions: DataFrame, model: ClusterModel) -> DataFrame:
    """Add a ``status`` to every version, and a ``cluster_id`` and ``distance`` to scored ones."""
    status = (
        F.when(F.col("deleted"), "deleted")
        .when(is_clean(), "scored")
        .otherwise("rejected")
    )
    labelled = assign_clusters(parse_features(versions), model).withColumn(
        "status", status
    )
    is_scored = F.col("status") == "scored"
    return labelled.select(
        *columns(versions.columns),
        "status",
        *(
            F.when(is_scored, F.col(name)).alias(name)
            for name in ("cluster_id", "distance")
        ),
    )


def cluster_history(updates: DataFrame, model: ClusterModel) -> DataFrame:
    """Build an SCD Type 2 history: one row per code and run of consecutive updates in a cluster.

    Deletes and rejected updates have a null cluster. The feed may be heavily skewed towards one
    code, so a code's updates are numbered block by block rather than in a single task.
    """
    states = score_versions(updates, model).select(
        "code", "modified_at", "update_id", "cluster_id"
    )
    state = F.coalesce("cluster_id", F.lit(-1))
    starts_period = ~state.eqNullSafe(F.col("previous"))
    with_periods = (
        OrderedGroups(states.distinct(), ["code"], ["modified_at", "update_id"])
        .add_previous("previous", state)
        .add_running_sums(period=starts_period.cast("int"))
        .rows
    )

    # The first update of a period also closes the previous period.
    period = F.col("period").cast("int")
    current = F.struct(period.alias("period"), F.lit(True).alias("is_own"))
    previous = F.struct((period - 1).alias("period"), F.lit(False).alias("is_own"))
    periods = F.when(
        starts_period & (period > 1), F.array(current, previous)
    ).otherwise(F.array(current))
    is_own_period = F.col("is_own")
    return (
        with_periods.select("code", "cluster_id", "modified_at", F.inline(periods))
        .groupBy("code", "period")
        .agg(
            F.max(F.when(is_own_period, F.col("cluster_id"))).alias("cluster_id"),
            F.count_if(is_own_period).alias("updates"),
            F.min(F.when(is_own_period, F.col("modified_at"))).alias("valid_from"),
            F.min(F.when(~is_own_period, F.col("modified_at"))).alias("valid_to"),
        )
    )
