"""Scheduled model refresh: upsert updates, retrain on drift, publish if improved, and relabel.

The job directory contains ``catalog/`` (current products), ``registry/`` (models published by this
job) and ``labels/`` (cluster assignments, committed together with the refresh decision). Every step
is idempotent, so an interrupted refresh can simply be rerun.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import astuple, dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.randomness import uniform
from larder.jobs.catalog import ProductCatalog
from larder.model import ClusterModel, Scaling, new_run_id
from larder.operators import lloyd
from larder.operators.cleaning import clean
from larder.operators.packed import packed
from larder.operators.sampling import DEFAULT_SEED
from larder.operators.scoring import assign_clusters
from larder.operators.statistics import fit_scaling
from larder.sources import filesystem
from larder.sources.loads import LoadedTable
from larder.sources.models import get_latest_model, publish_model, read_registry
from larder.sources.scratch import stashed
from larder.sources.tables import create_small_df


@dataclass(frozen=True)
class RefreshPolicy:
    """Thresholds for retraining and publishing a model.

    ``max_drift`` is the largest tolerated change in a feature's mean or standard deviation, in units
    of the model's standard deviation. To be published, a candidate must reduce the cost on the
    ``held_out`` fraction of products by a relative margin of more than ``min_improvement``.
    """

    max_drift: float = 0.05
    min_improvement: float = 0.01
    held_out: float = 0.2
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class RefreshDecision:
    """The outcome of a refresh. The costs are None unless the model was retrained."""

    previous_run_id: str
    run_id: str
    drift: float
    previous_cost: float | None = None
    candidate_cost: float | None = None

    SCHEMA = (
        "previous_run_id string, run_id string, drift double, "
        "previous_cost double, candidate_cost double"
    )

    @property
    def published(self) -> bool:
        return self.run_id != self.previous_run_id


class ModelRefresh:
    """Refresh job that starts from the read-only ``models`` registry and publishes under ``base_dir``."""

    LABELS = "code string, run_id string, cluster_id int, distance double"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        models: DataFrame,
        policy: RefreshPolicy = RefreshPolicy(),
    ):
        self.spark = spark
        self.policy = policy
        self.catalog = ProductCatalog(spark, filesystem.join(base_dir, "catalog"))
        self._models = models
        self._registry_path = filesystem.join(base_dir, "registry")
        self._labels = LoadedTable(
            spark, filesystem.join(base_dir, "labels"), self.LABELS
        )

    def current_model(self) -> ClusterModel:
        models = self._models
        if filesystem.exists(self.spark, self._registry_path):
            models = models.unionByName(read_registry(self.spark, self._registry_path))
        return get_latest_model(models)

    def labels(self) -> DataFrame:
        """Return each cleaned product's cluster assignment from the last completed refresh."""
        return self._labels.read()

    def last_decision(self) -> DataFrame:
        return self._labels.read_companion("decision", RefreshDecision.SCHEMA)

    def run(self, loads: Iterable[tuple[str, DataFrame]]) -> RefreshDecision:
        """Merge any unprocessed (load id, updates) pairs into the catalog, then run one refresh."""
        for load_id, updates in loads:
            self.catalog.add_updates(load_id, updates)

        model = self.current_model()
        with stashed(
            clean(self.catalog.read().select("code", *model.features))
        ) as products:
            model, decision = self._review(products, model)
            if decision.published:
                publish_model(self.spark, model, self._registry_path)
            labels = assign_clusters(products, model).withColumn(
                "run_id", F.lit(model.run_id)
            )
            decision_df = create_small_df(
                self.spark, [astuple(decision)], RefreshDecision.SCHEMA
            )
            self._labels.replace(new_run_id(), labels, decision=decision_df)
        return decision

    def _review(
        self, products: DataFrame, model: ClusterModel
    ) -> tuple[ClusterModel, RefreshDecision]:
        """Retrain if drift exceeds the threshold, and return the selected model and the decision."""
        if products.isEmpty():
            return model, RefreshDecision(model.run_id, model.run_id, 0.0)
        scaling = fit_scaling(products, model.features)
        decision = RefreshDecision(
            model.run_id, model.run_id, drift(model.scaling, scaling)
        )
        if decision.drift <= self.policy.max_drift:
            return model, decision

        # Evaluate both models with the current scaling, on a holdout set excluded from retraining.
        # Warm-starting from the previous centres preserves the meaning of the cluster ids.
        baseline = model.rescaled(scaling)
        is_held_out = uniform("code", self.policy.seed) < self.policy.held_out
        with packed(products.filter(~is_held_out), model.features) as points:
            [candidate] = lloyd.refine_centres(
                points, [baseline], min_gain=self.policy.min_improvement / 20
            )
        with packed(products.filter(is_held_out), model.features) as points:
            baseline_moments, candidate_moments = lloyd.cluster_moments(
                points, [baseline, candidate.model]
            )

        if (
            candidate_moments.cost
            < (1 - self.policy.min_improvement) * baseline_moments.cost
        ):
            model = candidate.model.as_new_run()
        return model, replace(
            decision,
            run_id=model.run_id,
            previous_cost=baseline_moments.cost,
            candidate_cost=candidate_moments.cost,
        )


def drift(old: Scaling, new: Scaling) -> float:
    """Return the largest change in any feature's mean or standard deviation.

    Changes are in units of the old standard deviation, so the result is infinite if a previously
    constant feature has changed.
    """
    deltas = np.abs(
        [np.subtract(new.means, old.means), np.subtract(new.stds, old.stds)]
    ).max(0)
    zero_std_drift = np.where(deltas > 1e-12, np.inf, 0.0)
    return float(
        np.divide(
            deltas, old.stds, out=zero_std_drift, where=np.array(old.stds) > 0
        ).max()
    )
