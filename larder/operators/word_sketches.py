"""Approximate word statistics in fixed memory, for vocabularies too large to shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.names import column
from larder.functions.text import words
from larder.operators.words import tokenize

# 2^14 registers: 8 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14

# Partition sketches are first merged into this many groups, so no single task reads them all.
MERGE_GROUPS = 256


def estimate_vocabulary_sizes(
    lines: DataFrame, by: str, text_col: str = "value"
) -> DataFrame:
    """Count lines and words exactly and estimate ``distinct_words``, per group and in total.

    The total is a union of the groups' HyperLogLog sketches, so the text is read only once.
    """
    exploded_words = F.posexplode_outer(words(column(text_col))).alias("index", "word")
    tokens = lines.select(column(by), exploded_words)
    group_stats = tokens.groupBy(column(by)).agg(
        F.count_if(F.coalesce("index", F.lit(0)) == 0).alias("line_count"),
        F.count("word").alias("word_count"),
        F.hll_sketch_agg("word", HLL_PRECISION).alias("sketch"),
    )
    total_stats = group_stats.agg(
        F.coalesce(F.sum("line_count"), F.lit(0)).alias("line_count"),
        F.coalesce(F.sum("word_count"), F.lit(0)).alias("word_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    combined = group_stats.withColumn("is_total", F.lit(False)).unionByName(
        total_stats.withColumn("is_total", F.lit(True)), allowMissingColumns=True
    )
    distinct_words = F.hll_sketch_estimate("sketch").alias("distinct_words")
    return combined.select(
        "is_total", column(by), "line_count", "word_count", distinct_words
    )


def find_frequent_words(
    lines: DataFrame, support: float = 0.001, text_col: str = "value"
) -> DataFrame:
    """Return all words with relative frequency of at least ``support``, and none below half of it.

    A frequent-items sketch with m counters has an error of about 3.5/m of the total count. With
    16/support counters the error stays below ``support`` / 4, so a threshold of 0.75 * ``support``
    separates the words that must be reported from those that must not.
    """
    num_counters = math.ceil(16 / support)
    max_candidates = math.ceil(2 / support)
    tokens = tokenize(lines, text_col).withColumn(
        "merge_group", F.spark_partition_id() % MERGE_GROUPS
    )
    partial_sketches = tokens.groupBy("merge_group").agg(
        F.expr(f"approx_top_k_accumulate(word, {num_counters})").alias("sketch"),
        F.count("*").alias("total_words"),
    )
    # Spark cannot combine zero sketches, so group by a constant to get no rows for empty input.
    merged_sketch = partial_sketches.groupBy(F.lit("all").alias("scope")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("total_words").alias("total_words"),
    )
    candidates = merged_sketch.selectExpr(
        "total_words", f"inline(approx_top_k_estimate(sketch, {max_candidates}))"
    )
    return candidates.filter(
        F.col("count") >= 0.75 * support * F.col("total_words")
    ).select(
        F.col("item").alias("word"),
        F.col("count").alias("estimated_count"),
        "total_words",
    )
