"""Streaming k-means over product updates, with weekly centroid updates and exponential decay."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from larder.functions.names import columns
from larder.model import ClusterModel
from larder.operators.reports import centres_table
from larder.operators.scoring import assign_clusters
from larder.operators.statistics import scaled_names
from larder.operators.versions import clean_updates
from larder.sources.loads import LoadedTable
from larder.sources.schemas import build_feature_fields_ddl
from larder.sources.scratch import cached
from larder.sources.tables import create_small_df
from larder.streaming.base import foreach_batch_idempotent
from larder.streaming.updates import ModelStreamJob

DECAY = 0.5


@dataclass(frozen=True)
class _WeekState:
    """A week's initial centroids and weights, plus its running per-cluster counts and sums."""

    monday: date
    centres: np.ndarray
    weights: np.ndarray
    counts: np.ndarray
    sums: np.ndarray

    @classmethod
    def starting(
        cls, week_start: date, centres: np.ndarray, weights: np.ndarray
    ) -> _WeekState:
        return cls(
            week_start,
            centres,
            weights,
            np.zeros(len(centres)),
            np.zeros(centres.shape),
        )

    def rows(self) -> list[tuple]:
        values = (
            value.tolist()
            for value in (self.centres, self.weights, self.counts, self.sums)
        )
        return [
            (self.monday, cluster_id, *row)
            for cluster_id, row in enumerate(zip(*values))
        ]

    def outcome(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the centroids and weights after applying the week's updates so far."""
        if not self.counts.any():
            return self.centres, self.weights
        weights = DECAY * self.weights + self.counts
        delta = self.sums - self.counts[:, None] * self.centres
        step = np.divide(
            delta, weights[:, None], out=np.zeros(delta.shape), where=delta != 0
        )
        return self.centres + step, weights


class WeeklyKMeans(ModelStreamJob):
    """Update a model's centroids week by week, preserving its scaling and cluster ids.

    All updates in a week are assigned to that week's initial centroids. Cleaned updates and each
    week's initial state are persisted, so late data is added to its own week and all later weeks
    are recomputed. The result is therefore independent of micro-batch boundaries.
    """

    WEEKS = (
        "monday date, cluster_id int, centre array<double>, weight double, "
        "week_count double, week_sum array<double>"
    )
    EDITS = f"monday date, {build_feature_fields_ddl('double')}"

    def __init__(self, spark: SparkSession, job_dir: str, model: ClusterModel):
        super().__init__(spark, job_dir, model)
        self._state = LoadedTable(spark, self.path("centres"), self.WEEKS)
        self._edits = LoadedTable(spark, self.path("edits"), self.EDITS)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        updates = clean_updates(stream_df, keep=["received_at"])
        week_start = F.trunc(F.col("received_at").cast("date"), "week").alias("monday")
        return foreach_batch_idempotent(
            updates.select(week_start, *columns(self.model.features)), self._add
        )

    def result(self) -> DataFrame:
        centres, weights = self._outcome(self._stored_weeks())
        centres_df = centres_table(self.spark, self.model.with_centres(centres))
        weight = F.lit(weights)[F.col("cluster_id")].alias("weight")
        return centres_df.select("cluster_id", weight, *columns(centres_df.columns[1:]))

    def _add(self, load_id: str, batch_df: DataFrame) -> bool:
        if self._state.has(load_id):
            return False
        stored_weeks = {week.monday: week for week in self._stored_weeks()}
        # Sort so that min/max statistics can prune other weeks' cached batches and row groups.
        with cached(batch_df.sortWithinPartitions("monday")) as batch_df:
            affected_weeks = {
                day for (day,) in batch_df.select("monday").distinct().collect()
            }
            self._edits.apply(load_id, batch_df)
            first_affected = min(affected_weeks, default=date.max)
            weeks = []
            for week_start in sorted(affected_weeks | stored_weeks.keys()):
                if week_start < first_affected:
                    weeks.append(stored_weeks[week_start])
                    continue
                # Stored initial centroids are stale for every week after the first affected one.
                is_stale = week_start in stored_weeks and week_start > first_affected
                initial_state = _WeekState.starting(week_start, *self._outcome(weeks))
                week = (
                    initial_state
                    if is_stale
                    else stored_weeks.get(week_start, initial_state)
                )
                source_df = self._edits.read() if is_stale else batch_df
                weeks.append(
                    self._with_edits(
                        week, source_df.filter(F.col("monday") == week_start)
                    )
                )
        rows = [row for week in weeks for row in week.rows()]
        return self._state.replace(
            load_id, create_small_df(self.spark, rows, self.WEEKS).coalesce(1)
        )

    def _with_edits(self, week: _WeekState, updates: DataFrame) -> _WeekState:
        assigned = assign_clusters(updates, self.model.with_centres(week.centres))
        totals = assigned.groupBy("cluster_id").agg(
            F.count("*"), *map(F.sum, columns(scaled_names(self.model.features)))
        )
        counts = week.counts.copy()
        sums = week.sums.copy()
        for cluster_id, count, *feature_sums in totals.collect():
            counts[cluster_id] += count
            sums[cluster_id] += feature_sums
        return replace(week, counts=counts, sums=sums)

    def _outcome(self, weeks: list[_WeekState]) -> tuple[np.ndarray, np.ndarray]:
        if not weeks:
            return np.array(self.model.centres), np.ones(self.model.k)
        return weeks[-1].outcome()

    def _stored_weeks(self) -> list[_WeekState]:
        """Load the weekly states, oldest first. Only k small rows per week are collected."""
        by_week = groupby(
            sorted(self._state.read().collect()), key=lambda row: row.monday
        )
        return [
            _WeekState(week_start, *map(np.array, zip(*(row[2:] for row in rows))))
            for week_start, rows in by_week
        ]
