"""Apply deduplication decisions to the input rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm import corpus
from larder.llm.corpus import KEY_COLUMNS
from larder.llm.storage import materialize


def select_kept_rows(rows: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per key (``KEY_COLUMNS``) marked as ``kept`` in ``decisions``.

    ``decisions`` must have one row per input row. Only dropped or duplicate keys are joined, and
    only rows with duplicate keys are deduplicated.
    """
    key_stats = decisions.groupBy(*KEY_COLUMNS).agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = materialize(key_stats.filter("NOT kept OR rows > 1"), "exceptions")
    unique_rows = corpus.without(rows, affected_keys)
    duplicate_keys = affected_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_rows
    return unique_rows.unionByName(
        corpus.only(rows, duplicate_keys).dropDuplicates(KEY_COLUMNS)
    )
