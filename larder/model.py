"""Dataclasses for a fitted clustering model: scaling parameters and centres in scaled space."""

from __future__ import annotations

import secrets
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime, timezone

import numpy as np

Point = tuple[float, ...]


def as_points(rows: Iterable[Iterable[float]]) -> tuple[Point, ...]:
    return tuple(tuple(float(value) for value in row) for row in rows)


@dataclass(frozen=True)
class Scaling:
    """Per-feature standardization, ``(x - mean) / std``. Zero-variance features scale to 0."""

    features: tuple[str, ...]
    means: Point
    stds: Point

    def scale(self, values: np.ndarray) -> np.ndarray:
        """Scale a matrix with one row per point."""
        return (values - np.array(self.means)) / np.array(
            [std or np.inf for std in self.stds]
        )

    def unscale(self, points: np.ndarray) -> np.ndarray:
        """Convert scaled points back to the original units."""
        return np.array(self.means) + points * np.array(self.stds)


@dataclass(frozen=True)
class ClusterModel:
    """Cluster centres in scaled units. Each centre's zero-based index is its cluster id."""

    scaling: Scaling
    centres: tuple[Point, ...]
    run_id: str = ""

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaling.features

    @property
    def k(self) -> int:
        return len(self.centres)

    def with_centres(self, centres: Iterable[Iterable[float]]) -> ClusterModel:
        return replace(self, centres=as_points(centres))

    def rescaled(self, scaling: Scaling) -> ClusterModel:
        """Return a copy that uses ``scaling``, preserving the centres in original units."""
        centres = scaling.scale(self.scaling.unscale(np.array(self.centres)))
        return replace(self, scaling=scaling, centres=as_points(centres))

    def as_new_run(self) -> ClusterModel:
        """Return a copy with a new run id that sorts after the current one."""
        return replace(self, run_id=new_run_id(after=self.run_id))


def new_run_id(after: str = "") -> str:
    """Return a UTC timestamp plus eight random hex digits, such as ``20250301T101500Z-3fa85f64``.

    The greatest id identifies the latest model. If the generated id does not sort after ``after``,
    as can happen for two runs in the same second, the suffix is appended to ``after`` instead.
    """
    suffix = secrets.token_hex(4)
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{suffix}"
    return run_id if run_id > after else f"{after}-{suffix}"
