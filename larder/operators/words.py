"""Exact word statistics.

All counts use hash aggregation with a map-side partial aggregate, so a very common word is
shuffled once per input partition rather than once per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.names import column, columns
from larder.functions.text import lowercase, split_whitespace, words
from larder.operators.joins import join_lookup, join_on
from larder.operators.ranking import top_per_group
from larder.sources.scratch import materialize

TOP_WORDS = 20

# This many words and their totals fit in a broadcast lookup table, even at 90 bytes per word.
COMMON_WORDS = 250_000


def explode_tokens(
    lines: DataFrame, text_col: str = "value", keep: Sequence[str] = ()
) -> DataFrame:
    """Explode text into lowercase tokens, including empty ones from leading or trailing spaces."""
    tokens = split_whitespace(lowercase(column(text_col)))
    return lines.select(*columns(keep), F.explode(tokens).alias("word"))


def drop_empty_tokens(tokens: DataFrame) -> DataFrame:
    return tokens.filter(F.col("word") != "")


def tokenize(
    lines: DataFrame, text_col: str = "value", keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per word occurrence, retaining the columns in ``keep``."""
    return drop_empty_tokens(explode_tokens(lines, text_col, keep))


def tokenize_with_positions(
    lines: DataFrame, key: str, text_col: str = "value"
) -> DataFrame:
    """Return one row per word occurrence, with its 1-based word ``position`` in the line."""
    tokens = lines.select(
        column(key), F.posexplode(words(column(text_col))).alias("index", "word")
    )
    return tokens.select(column(key), (F.col("index") + 1).alias("position"), "word")


def count_words(
    lines: DataFrame, text_col: str = "value", by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``count`` of each ``word``, grouped by the columns in ``by``."""
    return tokenize(lines, text_col, by).groupBy(*columns(by), "word").count()


def sort_by_frequency(counts: DataFrame) -> DataFrame:
    """Sort by descending count, breaking ties by word in code point order."""
    return counts.orderBy(F.desc("count"), "word")


def top_words(counts: DataFrame, n: int = TOP_WORDS) -> DataFrame:
    """Return the top ``n`` words, using a bounded heap per partition instead of a full sort."""
    return sort_by_frequency(counts).limit(n)


def top_words_per_group(
    counts: DataFrame, by: Sequence[str], n: int = TOP_WORDS
) -> DataFrame:
    ranked = top_per_group(counts, by, [F.desc("count"), "word"], n)
    return ranked.select(*columns(by), "position", "word", "count")


def top_word_shares(
    counts: DataFrame, by: Sequence[str], n: int = TOP_WORDS
) -> DataFrame:
    """Return each group's top ``n`` words, with their ``share`` of the group's total word count."""
    totals = counts.groupBy(*columns(by)).agg(F.sum("count").alias("total"))
    ranked = join_on(top_words_per_group(counts, by, n), totals, by)
    return ranked.withColumn("share", F.col("count") / F.col("total")).drop("total")


def rank_vocabulary(counts: DataFrame) -> DataFrame:
    """Add each word's frequency rank (``position``) and ``cumulative_share`` of all occurrences.

    Words are sorted once and not shuffled again. Within a run of words with equal counts, both
    values increase linearly, so running sums are only needed over the runs. A text of n words has
    fewer than sqrt(2n) distinct counts, and each partition boundary adds at most one run.
    """
    sort_cols = [F.desc("count"), "word"]
    sorted_counts = counts.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    index_cols = {
        "block": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    indexed = materialize(sorted_counts.withColumns(index_cols))
    runs = indexed.groupBy("block", "count").agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    occurrences = F.col("count") * F.col("n")
    cumulative_window = Window.orderBy("first")
    run_offsets = runs.select(
        "block",
        "count",
        "first",
        (F.sum("n").over(cumulative_window) - F.col("n")).alias("words_before"),
        (F.sum(occurrences).over(cumulative_window) - occurrences).alias(
            "covered_before"
        ),
        F.sum(occurrences).over(Window.partitionBy()).alias("total"),
    )
    rank_in_run = F.col("place") - F.col("first") + 1
    share = (F.col("covered_before") + rank_in_run * F.col("count")) / F.col("total")
    return indexed.join(F.broadcast(run_offsets), ["block", "count"]).select(
        "word",
        "count",
        (F.col("words_before") + rank_in_run).alias("position"),
        share.alias("cumulative_share"),
    )


def count_words_and_documents(
    documents: DataFrame, text_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute each word's total ``count`` and document frequency (``document_count``).

    Each document emits its words followed by its distinct words, so both counts come from one
    aggregation without shuffling (document, word) pairs.
    """
    tokenized = documents.select(*columns(by), words(column(text_col)).alias("words"))
    tokens = tokenized.withColumn("length", F.size("words")).select(
        *columns(by),
        "length",
        F.posexplode(F.concat("words", F.array_distinct("words"))).alias(
            "index", "word"
        ),
    )
    return tokens.groupBy(*columns(by), "word").agg(
        F.count_if(F.col("index") < F.col("length")).alias("count"),
        F.count_if(F.col("index") >= F.col("length")).alias("document_count"),
    )


def count_word_pairs(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Count bigrams. ``follow_share`` is a bigram's share of those with the same first word."""
    tokenized = lines.select(words(column(text_col)).alias("words"))
    bigrams = F.arrays_zip(
        F.col("words").alias("first_word"),
        F.slice("words", 2, F.greatest(F.size("words"), F.lit(0))).alias("second_word"),
    )
    # A single string key reduces shuffle size. Words contain no spaces, so it splits back safely.
    counts = (
        tokenized.select(F.inline(bigrams))
        .filter(F.col("second_word").isNotNull())
        .groupBy(F.concat_ws(" ", "first_word", "second_word").alias("phrase"))
        .count()
        .select(
            F.substring_index("phrase", " ", 1).alias("first_word"),
            F.substring_index("phrase", " ", -1).alias("second_word"),
            "count",
        )
    )
    share = F.col("count") / F.col("total")
    return (
        _with_first_word_totals(materialize(counts))
        .withColumn("follow_share", share)
        .drop("total")
    )


def _with_first_word_totals(bigram_counts: DataFrame) -> DataFrame:
    """Add to each bigram the ``total`` count of all bigrams with the same first word.

    Totals for the ``COMMON_WORDS`` most frequent first words are broadcast to avoid shuffling
    their bigrams. Only the remaining bigrams are shuffled and summed over a window. These have no
    hot keys, since each first word accounts for less than 1 / ``COMMON_WORDS`` of all occurrences.
    """
    total = F.col("total")
    totals = materialize(
        bigram_counts.groupBy("first_word").agg(F.sum("count").alias("total"))
    )
    cutoff = _max_rare_word_total(totals)
    if cutoff is None:
        return join_lookup(bigram_counts, totals, ["first_word"])

    joined = join_lookup(
        bigram_counts, totals.filter(total > cutoff), ["first_word"], "left"
    )
    window_total = F.sum("count").over(Window.partitionBy("first_word"))
    rare_bigrams = joined.filter(total.isNull()).withColumn("total", window_total)
    return joined.filter(total.isNotNull()).unionByName(rare_bigrams)


def _max_rare_word_total(totals: DataFrame) -> int | None:
    """Return the largest ``total`` outside the top ``COMMON_WORDS``, or None if there is none."""
    # A text of n words has fewer than sqrt(2n) distinct totals, so this global window is small.
    rank = F.sum("count").over(Window.orderBy(F.desc("total")))
    ranked = totals.groupBy("total").count().withColumn("rank", rank)
    return ranked.filter(F.col("rank") > COMMON_WORDS).agg(F.max("total")).first()[0]


def find_trending_words(
    lines: DataFrame, time_col: str, text_col: str = "value", n: int = TOP_WORDS
) -> DataFrame:
    """Return each calendar week's top ``n`` words by week-over-week increase in count.

    Weeks start on Monday. A week is excluded if the previous week has no words, since every word
    would then appear to be trending.
    """
    with_week = lines.filter(column(time_col).isNotNull()).withColumn(
        "week", F.trunc(column(time_col).cast("date"), "week")
    )
    counts = count_words(with_week, text_col, ["week"])

    # Each word has one row per week, so window partitions are bounded by the number of weeks.
    word_window = Window.partitionBy("word").orderBy("week")
    is_consecutive_week = F.lag("week").over(word_window) == F.date_sub("week", 7)
    previous_count = F.when(
        is_consecutive_week, F.lag("count").over(word_window)
    ).otherwise(0)
    gains = counts.withColumn("previous_count", previous_count).withColumn(
        "gain", F.col("count") - F.col("previous_count")
    )
    sort_cols = [F.desc("gain"), "word"]
    top_gains = materialize(top_per_group(gains, ["week"], sort_cols, n))

    # Every week with words appears in top_gains, even if none of its gains are positive.
    comparable_weeks = top_gains.select(F.date_add("week", 7).alias("week"))
    trending = top_gains.filter("gain > 0").join(comparable_weeks, "week", "left_semi")
    return trending.select(
        "week", "position", "word", "count", "previous_count", "gain"
    )
