"""Fit one k-means model per group, sharing each pass over the data across groups.

The centres stay in a DataFrame and are attached to the rows with a lookup join, so there is no
limit on the number or size of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.geometry import squared_distance
from larder.functions.names import column, columns, quote
from larder.operators.joins import Lookup, join_lookup, join_on
from larder.operators.lloyd import MAX_ITERATIONS
from larder.operators.rowwise import with_columns_no_pushdown
from larder.operators.sampling import DEFAULT_SEED
from larder.operators.scoring import argmin_and_min
from larder.operators.seeding import initialize_centres
from larder.operators.statistics import deviation, scaled_names
from larder.sources.scratch import materialize

# A group of any size converges once a full pass reduces its cost by less than this fraction.
MIN_GAIN = 0.005


def fit_group_scalings(
    df: DataFrame, by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute each group's row count (``group_rows``) and feature ``means`` and ``stds`` arrays."""
    return df.groupBy(*columns(by)).agg(
        F.count("*").alias("group_rows"),
        F.array(*map(F.avg, columns(features))).alias("means"),
        F.array(*map(deviation, columns(features))).alias("stds"),
    )


def standardize_in_groups(
    df: DataFrame, scalings_df: DataFrame, by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Add per-group z-scores as ``z_`` columns, dropping groups missing from ``scalings_df``."""
    z_scores = {
        scaled_name: F.coalesce(
            F.try_divide(column(name) - F.col("means")[index], F.col("stds")[index]),
            F.lit(0.0),
        )
        for index, (name, scaled_name) in enumerate(
            zip(features, scaled_names(features))
        )
    }
    scalings_df = scalings_df.select(*columns(by), "means", "stds")
    return join_lookup(df, scalings_df, by).withColumns(z_scores).drop("means", "stds")


class GroupedKMeans:
    """Fits k centres to the ``coordinates`` of each group in ``by``."""

    def __init__(
        self,
        by: Sequence[str],
        coordinates: Sequence[str],
        k: int,
        seed: int = DEFAULT_SEED,
    ):
        self.by = list(by)
        self.coordinates = list(coordinates)
        self.k = k
        self.seed = seed

    def fit(self, points_df: DataFrame, key: str) -> DataFrame:
        """Return one row per group with its ``centres``. Scans ``points_df`` several times."""
        initial_df = initialize_centres(
            points_df, self.by, self.coordinates, key, [(self.k, self.seed)]
        )
        # Ties resolve to the first centre, so padded duplicates stay empty and change no labels.
        padded_centres = F.expr(
            f"concat(centres, array_repeat(centres[0], {self.k} - size(centres)))"
        )
        centres_df = initial_df.select(
            *columns(self.by),
            padded_centres.alias("centres"),
            F.lit(True).alias("is_moving"),
        )
        for _ in range(MAX_ITERATIONS):
            active_df = centres_df.filter("is_moving").drop("is_moving")
            if active_df.isEmpty():
                break
            updated_df = self._iterate(points_df, Lookup(active_df, self.by))
            centres_df = materialize(
                centres_df.filter("NOT is_moving").unionByName(updated_df)
            )
        return centres_df.drop("is_moving")

    def assign(
        self, points_df: DataFrame, centres_df: DataFrame, label_col: str = "cluster_id"
    ) -> DataFrame:
        """Add the index of the nearest centre in each row's group as ``label_col``."""
        return self._label(join_lookup(points_df, centres_df, self.by), label_col).drop(
            "centres", "_cost"
        )

    def _label(self, joined_df: DataFrame, label_col: str) -> DataFrame:
        point = [quote(name) for name in self.coordinates]
        cluster_id, cost = argmin_and_min(
            [
                squared_distance(
                    point, [f"centres[{index}][{axis}]" for axis in range(len(point))]
                )
                for index in range(self.k)
            ]
        )
        return with_columns_no_pushdown(
            joined_df, {label_col: cluster_id, "_cost": cost}
        )

    def _iterate(self, points_df: DataFrame, centres_lookup: Lookup) -> DataFrame:
        """Run one Lloyd iteration, updating each centre in the lookup to its cluster mean."""
        shifts = [
            F.avg(column(name) - F.col("centres")[F.col("_label")][axis])
            for axis, name in enumerate(self.coordinates)
        ]
        cluster_stats_df = (
            self._label(centres_lookup.attach_to(points_df), "_label")
            .groupBy(*columns(self.by), "_label")
            .agg(
                F.array(*shifts).alias("shift"),
                (F.count("*") * sum(shift * shift for shift in shifts)).alias("gain"),
                F.sum("_cost").alias("cost"),
            )
        )
        group_updates_df = cluster_stats_df.groupBy(*columns(self.by)).agg(
            F.map_from_entries(F.collect_list(F.struct("_label", "shift"))).alias(
                "shifts"
            ),
            (F.sum("gain") > MIN_GAIN * F.sum("cost") + 1e-12).alias("is_moving"),
        )
        updated_centres = F.transform(
            "centres",
            lambda centre, index: F.zip_with(
                centre,
                F.coalesce(F.try_element_at("shifts", index), F.array()),
                lambda coordinate, shift: coordinate + F.coalesce(shift, F.lit(0.0)),
            ),
        )
        return join_on(centres_lookup.table, group_updates_df, self.by).select(
            *columns(self.by), updated_centres.alias("centres"), "is_moving"
        )
