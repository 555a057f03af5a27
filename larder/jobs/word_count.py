"""Batch and incremental word counts over text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import words
from larder.sources.files import read_text
from larder.sources.loads import LoadedTable
from larder.sources.tables import create_small_df, write_table


def run_word_count(
    spark: SparkSession, input_path: str, top: int = words.TOP_WORDS
) -> DataFrame:
    """Print and return the most frequent words in the text files under ``input_path``."""
    top_words_df = words.top_words(words.count_words(read_text(spark, input_path)), top)
    report = create_small_df(spark, top_words_df.collect(), top_words_df.schema)
    report.show(top, truncate=False)
    return report


def write_vocabulary(lines: DataFrame, path: str) -> DataFrame:
    """Write every word with its rank and coverage, globally sorted by rank."""
    return write_table(words.rank_vocabulary(words.count_words(lines)), path)


class WordCountTable:
    """Incremental word count table that tracks each word's first and last received date.

    Each load is aggregated and written separately, without rereading earlier text or counts.
    Duplicate loads are skipped, and an interrupted write leaves the previous version readable.
    """

    SCHEMA = "word string, count bigint, first_received date, last_received date"

    def __init__(self, spark: SparkSession, path: str):
        self._table = LoadedTable(spark, path, self.SCHEMA, self._merge, "word")

    def add(self, load_id: str, lines: DataFrame) -> bool:
        """Add word counts for a load of lines (value, received_at). Return False if already applied."""
        dated_lines = lines.withColumn("day", F.col("received_at").cast("date"))
        occurrences = words.tokenize(dated_lines, keep=["day"]).select(
            "word",
            F.lit(1).alias("count"),
            F.col("day").alias("first_received"),
            F.col("day").alias("last_received"),
        )
        return self._table.apply(load_id, occurrences)

    def read(self) -> DataFrame:
        return self._table.read()

    @staticmethod
    def _merge(counts: DataFrame) -> DataFrame:
        return counts.groupBy("word").agg(
            F.sum("count").alias("count"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
        )
