"""Variants of ``withColumns`` and ``dropDuplicates`` for expensive expressions and heavy duplication."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from larder.functions.names import quote


def with_columns_no_pushdown(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown on them.

    Catalyst pushes a filter below a projection by inlining the expressions, so expensive ones are
    re-evaluated for each comparison. It cannot push a filter below the generator that produces
    its columns, so the values are passed through a generator that yields a single row.
    """
    projected_df = df.withColumns(exprs)
    passthrough_cols = [
        quote(name) for name in projected_df.columns if name not in exprs
    ]
    barrier_sql = f"inline(array(struct({', '.join(map(quote, exprs))})))"
    return projected_df.selectExpr(*passthrough_cols, barrier_sql).selectExpr(
        *map(quote, projected_df.columns)
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key. The key must be a non-null integer column.

    In streaming queries, Spark shuffles every duplicate to its key's partition with no partial
    aggregation. Each Arrow batch is therefore deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    if df.isStreaming:
        df = df.mapInArrow(deduplicate_batches, df.schema)
    return df.dropDuplicates([key])
