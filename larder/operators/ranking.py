"""Ranks and running totals within groups that may be far too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.names import columns
from larder.operators.joins import join_on
from larder.sources.scratch import materialize

BLOCK_COLUMN = "_block"


def top_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    top_n: int,
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with a 1-based ``position`` column.

    Filtering directly on the row number lets Spark limit each group within each input
    partition, before the shuffle. This applies for ``top_n`` up to the window group limit
    threshold, which is 1,000 by default.
    """
    window = Window.partitionBy(*columns(group_by)).orderBy(*order_by)
    return rows.withColumn("position", F.row_number().over(window)).filter(
        F.col("position") <= top_n
    )


class OrderedGroups:
    """Window functions over whole groups, computed without shuffling a group to a single task.

    Rows are range-partitioned by (group, order) into blocks of about equal size, so a large
    group spans many blocks. Each function is evaluated per block and then corrected using
    aggregates from the group's other blocks. Only groups that cross a block boundary need a
    correction, so there are at most two per block, regardless of skew, and they can be broadcast.

    ``order_by`` must define a total order within each group.
    """

    def __init__(
        self, rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
    ):
        self.group_by = list(group_by)
        self._keys = [*self.group_by, BLOCK_COLUMN]
        self._inside = Window.partitionBy(*columns(self._keys)).orderBy(*order_by)
        # Spark picks range boundaries by sampling. Checkpoint to keep them stable in later passes.
        partitioned_df = rows.repartitionByRange(*columns(group_by), *order_by)
        checkpointed_df = materialize(
            partitioned_df.withColumn(BLOCK_COLUMN, F.spark_partition_id())
        )
        # Hash partitioning by block id would leave some tasks empty and give others several blocks.
        self._rows = checkpointed_df.repartitionById(
            max(checkpointed_df.rdd.getNumPartitions(), 1), BLOCK_COLUMN
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(BLOCK_COLUMN)

    def add_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the previous row's ``value`` as ``name``, or null for the first row of a group."""
        lagged_df = self._rows.withColumn("_value", value).withColumns(
            {
                "_row": F.row_number().over(self._inside),
                "_lagged": F.lag("_value").over(self._inside),
            }
        )
        last_values_df = lagged_df.groupBy(*columns(self._keys)).agg(
            F.max_by("_value", "_row").alias("_last")
        )
        carryover_df = self._corrections(
            last_values_df, {"_carried": F.lag("_last").over(self._across)}
        )
        previous_value = F.when(F.col("_row") > 1, F.col("_lagged")).otherwise(
            F.col("_carried")
        )
        self._rows = (
            join_on(lagged_df, carryover_df, self._keys, "left")
            .withColumn(name, previous_value)
            .drop("_value", "_row", "_lagged", "_carried")
        )
        return self

    def add_running_sums(self, **values: Column) -> OrderedGroups:
        """Add each value's running sum as ``<name>`` and its group total as ``total_<name>``."""
        full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        running_frame = (Window.unboundedPreceding, Window.currentRow)
        block_sums_df = self._rows.groupBy(*columns(self._keys)).agg(
            *(F.sum(value).alias(name) for name, value in values.items())
        )
        correction_exprs, output_exprs = {}, {}
        for name, value in values.items():
            for output_col, frame in (
                (name, running_frame),
                (f"total_{name}", full_frame),
            ):
                other_blocks_sum = F.sum(name).over(
                    self._across.rowsBetween(*frame)
                ) - F.col(name)
                correction_exprs[f"_{output_col}"] = other_blocks_sum
                local_sum = F.sum(value).over(self._inside.rowsBetween(*frame))
                output_exprs[output_col] = local_sum + F.coalesce(
                    f"_{output_col}", F.lit(0)
                )
        self._rows = (
            join_on(
                self._rows,
                self._corrections(block_sums_df, correction_exprs),
                self._keys,
                "left",
            )
            .withColumns(output_exprs)
            .drop(*correction_exprs)
        )
        return self

    @property
    def _across(self):
        """The window over a group's blocks. A group has at most one block per shuffle partition."""
        return Window.partitionBy(*columns(self.group_by)).orderBy(BLOCK_COLUMN)

    def _corrections(
        self, block_stats_df: DataFrame, exprs: dict[str, Column]
    ) -> DataFrame:
        block_count = F.count("*").over(Window.partitionBy(*columns(self.group_by)))
        return F.broadcast(
            block_stats_df.withColumns({**exprs, "_blocks": block_count})
            .filter(F.col("_blocks") > 1)
            .select(*columns(self._keys), *exprs)
        )
