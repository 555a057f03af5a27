"""Points cached as dense blocks for iterative or multi-model jobs.

Catalyst generates new code whenever model parameters change, and evaluates it row by row.
Blocks are passed to NumPy with no per-row overhead, and any number of models can share a pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.names import columns
from larder.sources.scratch import cached

BLOCK_BYTES = 32 << 10

# Kernels process this many points at a time, so that their working arrays stay in the CPU cache.
KERNEL_ROWS = 8192

# Above this partition count, partial sums are aggregated in Spark before being collected.
MAX_COLLECTED_PARTIALS = 256

Kernel = Callable[[np.ndarray], np.ndarray]


class PackedPoints:
    def __init__(self, blocks_df: DataFrame, width: int):
        self._blocks = blocks_df
        self._width = width
        self._partitions = blocks_df.rdd.getNumPartitions()

    def total(self, kernel: Kernel) -> np.ndarray:
        """Sum ``kernel(matrix)`` over all points in one distributed pass.

        The kernel's result must have the same shape for any number of points, including zero.
        """
        width = self._width
        empty_result = kernel(np.empty((0, width)))

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(empty_result.shape)
            for batch in batches:
                points = np.frombuffer(b"".join(batch["block"].to_pylist())).reshape(
                    -1, width
                )
                for start in range(0, len(points), KERNEL_ROWS):
                    total += kernel(
                        np.asfortranarray(points[start : start + KERNEL_ROWS])
                    )
            yield pa.record_batch(
                {"slot": np.arange(total.size), "value": total.ravel()}
            )

        partials_df = self._blocks.mapInArrow(sum_partition, "slot long, value double")
        if self._partitions > MAX_COLLECTED_PARTIALS:
            partials_df = partials_df.groupBy("slot").agg(F.sum("value").alias("value"))
        collected = partials_df.toArrow()
        slots = collected["slot"].to_numpy()
        values = collected["value"].to_numpy()
        return (
            np.bincount(slots, values, empty_result.size)
            .astype(np.float64)
            .reshape(empty_result.shape)
        )


@contextmanager
def packed(rows: DataFrame, features: Sequence[str]) -> Iterator[PackedPoints]:
    """Cache the features of cleaned rows as dense blocks for the duration of the context."""
    rows_per_block = max(1, BLOCK_BYTES // (8 * len(features)))

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.column_stack([values.to_numpy() for values in batch.columns])
            offsets = range(0, len(points), rows_per_block)
            blocks = [
                points[start : start + rows_per_block].tobytes() for start in offsets
            ]
            yield pa.record_batch({"block": pa.array(blocks, pa.binary())})

    feature_cols = [col.cast("double") for col in columns(features)]
    with cached(
        rows.select(*feature_cols).mapInArrow(pack_batches, "block binary")
    ) as blocks_df:
        yield PackedPoints(blocks_df, len(features))
