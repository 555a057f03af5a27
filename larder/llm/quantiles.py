"""Mergeable quantile sketches, stored as rows and computed using only SQL functions.

A sketch counts values in logarithmic buckets (DDSketch; Masson et al., VLDB 2019). Two sketches
are merged by summing their counts. Unlike sampling sketches, they give the same quantiles
regardless of row order or partitioning, so a task retry cannot change a threshold.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum relative error of a quantile. At this accuracy, values from 1e-9 to 1e9 fall into about
# 4,200 buckets, regardless of the row count.
RELATIVE_ACCURACY = 0.005

_LOG_GROWTH = 2 * math.log1p(RELATIVE_ACCURACY)


def build_sketches(
    df: DataFrame, group_by: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Return (group, ``signal``, ``bucket``, ``weight``) rows for each signal's positive values."""
    buckets = (
        F.struct(
            F.lit(name).alias("signal"),
            F.round(F.log(value) / _LOG_GROWTH).cast("int").alias("bucket"),
        )
        for name, value in values.items()
    )
    return (
        df.select(*group_by, F.inline(F.array(*buckets)))
        .filter(F.col("bucket").isNotNull())
        .groupBy(*group_by, "signal", "bucket")
        .agg(F.count("*").alias("weight"))
    )


def merge(sketches: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Merge sketches by ``group_by``, to roll up finer groups or combine multiple loads."""
    return sketches.groupBy(*group_by, "signal", "bucket").agg(
        F.sum("weight").alias("weight")
    )


def estimate_quantiles(
    sketches: DataFrame, group_by: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return ``count`` and one column per named quantile (0 to 1) for each group and signal."""
    sketch_window = Window.partitionBy(*group_by, "signal")
    cdf = F.sum("weight").over(sketch_window.orderBy("bucket")) / F.sum("weight").over(
        sketch_window
    )
    value = F.exp(F.col("bucket") * _LOG_GROWTH)
    return (
        sketches.withColumn("seen", cdf)
        .groupBy(*group_by, "signal")
        .agg(
            F.sum("weight").alias("count"),
            *(
                F.min(F.when(F.col("seen") >= q, value)).alias(name)
                for name, q in probabilities.items()
            ),
        )
    )
