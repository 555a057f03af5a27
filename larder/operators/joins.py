"""Lookup joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from larder.functions.names import column, columns
from larder.sources.scratch import materialize

BROADCAST_BYTES = 32 << 20
ROWS_PER_SALT = 1_000_000
MAX_HOT_KEYS = 10_000
_ROW_OVERHEAD_BYTES = 32


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its matching row in ``lookup_df``; see ``Lookup``."""
    return Lookup(lookup_df, on).attach_to(rows, how)


class Lookup:
    """A materialized table with one row per key, whose estimated size sets the join strategy.

    Tables up to ``BROADCAST_BYTES`` are broadcast to avoid a shuffle. Larger tables use a shuffle
    join, with each hot key salted in proportion to its row count. Key comparison is null-safe,
    as in ``groupBy``.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]):
        observation = Observation()
        estimated_bytes = F.sum(
            F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
        )
        self.table = materialize(
            table.observe(observation, estimated_bytes.alias("bytes"))
        )
        self.on = list(on)
        self.size_in_bytes = observation.get.get("bytes") or 0

    def attach_to(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the table; ``how`` is ``inner`` or ``left``."""
        if self.size_in_bytes <= BROADCAST_BYTES:
            return join_on(rows, F.broadcast(self.table), self.on, how)

        # Any key excluded by the limit accounts for at most 1 / MAX_HOT_KEYS of the rows.
        hot_keys_df = materialize(
            rows.groupBy(*columns(self.on))
            .agg(F.ceil(F.count("*") / ROWS_PER_SALT).cast("int").alias("_salts"))
            .filter(F.col("_salts") > 1)
            .orderBy(F.desc("_salts"))
            .limit(MAX_HOT_KEYS)
        )

        def with_salt(df: DataFrame, salt) -> DataFrame:
            joined_df = join_on(df, F.broadcast(hot_keys_df), self.on, "left")
            return joined_df.withColumn("_salt", salt).drop("_salts")

        # Salting by partition id also distributes exact duplicate rows.
        n_salts = F.coalesce("_salts", F.lit(1))
        salted_df = with_salt(rows, F.spark_partition_id() % n_salts)
        replicated_lookup_df = with_salt(
            self.table, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return join_on(salted_df, replicated_lookup_df, [*self.on, "_salt"], how).drop(
            "_salt"
        )


def join_on(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join."""
    key_aliases = {name: f"_right_{index}" for index, name in enumerate(on)}
    conditions = [
        column(name).eqNullSafe(column(alias)) for name, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
