"""Word statistics for the ``text_lines`` and ``documents`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.functions import text
from larder.jobs.word_count import write_vocabulary
from larder.operators import word_sketches, words
from larder.plans.inputs import text_lines
from larder.sources.scratch import new_scratch_path
from larder.sources.tables import read_table, repartition_small_input


def lowercase(spark: SparkSession, tables: str) -> DataFrame:
    """Lowercase each line, using the same normalization as the word count."""
    return text_lines(spark, tables).select(
        "line_id", text.lowercase("value").alias("value")
    )


def split_whitespace(spark: SparkSession, tables: str) -> DataFrame:
    """Split each line into an array of tokens on runs of whitespace."""
    tokens = text.split_whitespace("value").alias("pieces")
    return text_lines(spark, tables).select("line_id", tokens)


def explode_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per lowercased token, including leading and trailing empty tokens."""
    return words.explode_tokens(text_lines(spark, tables), keep=["line_id"])


def drop_empty_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per non-empty token in each line."""
    return words.drop_empty_tokens(explode_tokens(spark, tables))


def line_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Return each word with its line ID and position in the line, for use in lookups."""
    return words.tokenize_with_positions(text_lines(spark, tables), "line_id")


def sort_by_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Return all word counts in descending order of frequency."""
    return words.sort_by_frequency(words.count_words(text_lines(spark, tables)))


def top_words(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 20 most frequent words."""
    return words.top_words(words.count_words(text_lines(spark, tables)))


def word_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the ranked vocabulary, with the cumulative token share at each rank."""
    return write_vocabulary(
        text_lines(spark, tables), new_scratch_path(spark, "vocabulary")
    )


def top_words_per_source(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 20 most frequent words per source, with their share of its tokens."""
    counts_df = words.count_words(
        repartition_small_input(text_lines(spark, tables)), by=["source"]
    )
    return words.top_word_shares(counts_df, ["source"])


def document_word_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Return each word's total count and document frequency per language."""
    documents_df = repartition_small_input(read_table(spark, tables, "documents"))
    return words.count_words_and_documents(documents_df, "text", ["lang"])


def word_pair_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Count bigrams to find common phrases that single-word counts miss."""
    return words.count_word_pairs(text_lines(spark, tables))


def rising_words(spark: SparkSession, tables: str) -> DataFrame:
    """Return each week's 20 words with the largest week-over-week increase in count."""
    return words.find_trending_words(text_lines(spark, tables), "written_at")


def approx_vocabulary_size(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct word counts per source and overall without building a vocabulary."""
    return word_sketches.estimate_vocabulary_sizes(text_lines(spark, tables), "source")


def approx_frequent_words(spark: SparkSession, tables: str) -> DataFrame:
    """Find all words that make up more than 0.1% of tokens, using fixed memory."""
    return word_sketches.find_frequent_words(text_lines(spark, tables))
