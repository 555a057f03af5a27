"""Validation of array columns used as clustering input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.names import column


def filter_valid_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    """Keep rows whose vector contains only finite numbers and has the most common length.

    Ties are broken by the greater length. Vectors are cast to ``array<double>``.
    """
    vector = column(vector_col)
    # array_contains returns null instead of false if the array has a null, so this rejects both.
    has_no_nan_or_null = ~F.array_contains(vector, float("nan"))
    has_no_inf = (F.array_min(vector) > float("-inf")) & (
        F.array_max(vector) < float("inf")
    )
    cast_df = df.withColumn(vector_col, vector.cast("array<double>"))
    finite_df = cast_df.filter(has_no_nan_or_null & has_no_inf)
    length_counts = finite_df.groupBy(F.size(vector).alias("length")).count()
    most_common = length_counts.orderBy(F.desc("count"), F.desc("length")).first()
    return (
        finite_df.filter(F.size(vector) == most_common.length)
        if most_common
        else finite_df
    )
