"""Feature columns used for clustering and their valid value ranges."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Feature:
    """A numeric column with inclusive bounds.

    ``header`` is the column name in delimited exports, if it differs from ``name``.
    """

    name: str
    low: float
    high: float
    header: str | None = None


@dataclass(frozen=True)
class FeatureSpec:
    """The features in vector order, plus descriptive passthrough columns."""

    features: tuple[Feature, ...]
    descriptive: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def columns(self) -> list[str]:
        """All required column names."""
        return [*self.descriptive, *self.names]

    @property
    def headers(self) -> list[str]:
        """The header names of ``columns`` in delimited exports."""
        return [*self.descriptive, *(f.header or f.name for f in self.features)]

    def spelled_as(self, columns: Collection[str]) -> FeatureSpec:
        """Return a copy that uses the export header for any feature name not in ``columns``."""
        features = tuple(
            replace(f, name=f.header) if f.header and f.name not in columns else f
            for f in self.features
        )
        return replace(self, features=features)


# Nutrients per 100 g, each bounded by its plausible range in real food.
NUTRIENTS = FeatureSpec(
    features=(
        Feature("energy_kcal_100g", 0, 1000, header="energy-kcal_100g"),
        Feature("fat_100g", 0, 100),
        Feature("carbohydrates_100g", 0, 100),
        Feature("sugars_100g", 0, 100),
        Feature("proteins_100g", 0, 100),
        Feature("salt_100g", 0, 20),
    ),
    descriptive=("product_name", "brands"),
)
