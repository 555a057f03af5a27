"""SQL expression strings for feature scaling and distances.

A model expands to one term per centroid and feature. A SQL string sends all the terms to the
JVM in one call, whereas building the same expression from ``Column`` objects would take hundreds.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from larder.functions.names import quote
from larder.model import Scaling


def double(value: float) -> str:
    """Format a double as a SQL literal that round-trips exactly."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def double_literals(values: Iterable[float]) -> list[str]:
    return [double(value) for value in values]


def z_score_exprs(scaling: Scaling) -> list[str]:
    """Build a z-score expression for each feature, preserving nulls."""
    return [
        (
            f"({quote(name)} - {double(mean)}) / {double(std)}"
            if std
            else f"if({quote(name)} IS NULL, NULL, 0D)"
        )
        for name, mean, std in zip(scaling.features, scaling.means, scaling.stds)
    ]


def squared_distance(point: Sequence[str], centroid: Sequence[str]) -> str:
    """Build a squared Euclidean distance expression that ignores null coordinates."""
    return " + ".join(
        f"coalesce(pow({x} - {c}, 2), 0D)" for x, c in zip(point, centroid)
    )


def dot_product(point: Sequence[str], direction: Iterable[float]) -> str:
    return " + ".join(f"{x} * {double(weight)}" for x, weight in zip(point, direction))
