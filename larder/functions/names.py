"""Safely reference arbitrary column names, such as ``energy-kcal_100g`` or ``fat.total``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column using ``expr``, which needs a quarter of the JVM calls of ``col``."""
    return F.expr(quote(name))


def columns(names: Iterable[str]) -> list[Column]:
    return [column(name) for name in names]


def prefix_names(prefix: str, names: Iterable[str]) -> list[str]:
    """Build derived column names: ``prefix_names("avg", ["fat"])`` returns ``["avg_fat"]``."""
    return [f"{prefix}_{name}" for name in names]
