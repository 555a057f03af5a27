"""Filter low-quality documents using thresholds learned separately for each language and source.

Only DataFrame functions are used. One pass computes the text metrics, quantile sketches of those
metrics give each group its thresholds, and the thresholds are joined back to the documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm import corpus, quantiles
from larder.llm.corpus import KEY_COLUMNS
from larder.llm.storage import materialize
from larder.operators.joins import Lookup, join_on

GROUP_COLUMNS = ["lang", "source"]
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts. High outliers indicate poor quality, as do low ones if two-sided."""

    numerator: str
    denominator: str
    two_sided: bool = False

    @property
    def smoothed(self) -> Column:
        """The add-one smoothed rate, since a text cannot resolve a rate below one occurrence."""
        return F.try_divide(F.col(self.numerator) + 1, self.denominator)

    def is_outside(self, bounds: Column, z_score: float) -> Column:
        count = F.col(self.numerator)
        size = F.col(self.denominator)
        above = count - z_score * F.sqrt(count) > bounds["high"] * size
        below = count + z_score * F.sqrt(count) < bounds["low"] * size
        return above | below if self.two_sided else above


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", two_sided=True),
    "symbols": Signal("n_symbols", "n_words"),
    "capitals": Signal("n_capitals", "word_chars"),
    "non_letters": Signal("n_non_letters", "word_chars"),
    "duplicate_lines": Signal("n_dup_lines", "n_words"),
    "repeated_words": Signal("n_repeat_words", "n_words"),
}


@dataclass(frozen=True)
class Policy:
    """Settings for deriving thresholds from quantiles, shared by all signals and groups.

    A group's spread is the ratio between its median and the nearer of its 10th and 90th
    percentiles, which is robust to outliers on one side. The thresholds are the median multiplied
    and divided by ``spread ** reach``. A text must cross one by ``chance`` standard errors of its
    own count, so an occasional symbol does not get it rejected.

    A group with fewer than ``min_group_size`` texts falls back to the merged sketch of its
    language, or to that of the whole corpus if the language also has too few texts.
    """

    reach: float = 2.5
    chance: float = 4.0
    min_group_size: int = 100


def assess_quality(
    docs: DataFrame, policy: Policy = Policy(), history: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``reasons`` for each row.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words, or if more than
    ``MAX_REPEAT_PERCENT`` percent of them are in repeated n-grams of ``REPEAT_WINDOW`` words. Null
    and empty texts therefore fail.

    The remaining texts determine the thresholds for their ``lang`` and ``source`` (see
    ``compute_thresholds``), together with ``history``, the ``sketch_signals`` output of earlier
    loads. ``reasons`` lists the ``SIGNALS`` that are out of bounds.

    Null languages and sources form their own groups. Duplicate texts in a group count once towards
    its thresholds and all get the same result. Each text is measured in full in a single task,
    regardless of length. Other columns are ignored, and empty input gives an empty result.
    """
    doc_id = corpus.restore_doc_id("doc").alias("doc_id")
    assessed = _apply_thresholds(_compute_document_metrics(docs), policy, history)
    return assessed.select(doc_id, *COUNT_COLUMNS, "base_failed", "kept", "reasons")


def drop_low_quality(
    docs: DataFrame, policy: Policy = Policy(), history: DataFrame | None = None
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, unchanged.

    Rows are materialized with their metrics, so only the thresholds need joining at any input size.
    """
    assessed = _apply_thresholds(
        _compute_document_metrics(docs, with_rows=True), policy, history
    )
    return corpus.unpack_documents(assessed.filter("kept").select("whole.*"), docs)


def sketch_signals(docs: DataFrame) -> DataFrame:
    """Build quantile sketches of each group's ``SIGNALS``. Union them to merge multiple loads."""
    return _build_sketches(_compute_document_metrics(docs))


def compute_thresholds(sketches: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return the ``low`` and ``high`` thresholds and sample ``count`` per group and ``signal``.

    ``basis`` is the level of the sketch that was used: ``source``, ``language`` or ``corpus``.
    """

    def compute_level(group_by: list[str], basis: str) -> DataFrame:
        merged = quantiles.merge(sketches, group_by)
        estimates = quantiles.estimate_quantiles(
            merged, group_by, lower=0.1, median=0.5, upper=0.9
        )
        margin = F.pow(F.expr("least(median / lower, upper / median)"), policy.reach)
        bounds = F.struct(
            (F.col("median") / margin).alias("low"),
            (F.col("median") * margin).alias("high"),
            "count",
            F.lit(basis).alias("basis"),
        )
        return estimates.select(*group_by, "signal", bounds.alias(f"of_{basis}"))

    levels = join_on(
        compute_level(GROUP_COLUMNS, "source"),
        compute_level(["lang"], "language"),
        ["lang", "signal"],
    )
    selected_bounds = (
        F.when(F.col("of_source.count") >= policy.min_group_size, F.col("of_source"))
        .when(F.col("of_language.count") >= policy.min_group_size, F.col("of_language"))
        .otherwise(F.col("of_corpus"))
    )
    levels = levels.join(F.broadcast(compute_level([], "corpus")), "signal")
    return levels.withColumn("fence", selected_bounds).select(
        *GROUP_COLUMNS, "signal", "fence.*"
    )


def compute_text_metrics(df: DataFrame) -> DataFrame:
    """Replace ``text`` with the counts used by the quality rules."""
    text = corpus.text_or_empty()
    tokenized = df.withColumns(
        {
            "words": F.array_remove(F.split(text, r"\s+"), ""),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "n_lines": F.size("lines"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    metrics = tokenized.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    return metrics.drop("text", "words", "lines")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Most texts have no repeated n-grams, so the sort only runs for those with duplicate hashes.
    """
    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (F.get(sorted_ngrams, index - 1)["words"] == ngram["words"]) | (
                F.get(sorted_ngrams, index + 1)["words"] == ngram["words"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(
                start - F.get(repeat_starts, index - 1), F.lit(REPEAT_WINDOW)
            )

        return F.aggregate(
            F.transform(repeat_starts, count_new_words),
            F.lit(0),
            lambda acc, n: acc + n,
        )

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.array_join(get_ngram(start), " ").alias("words"), start.alias("start")
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
    sorted_ngrams = F.sort_array(F.transform(starts, build_ngram_struct))
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(
            F.size(F.array_distinct(hashes)) == F.size(words) - (REPEAT_WINDOW - 1), 0
        )
        .otherwise(
            _evaluate_once(
                _evaluate_once(sorted_ngrams, find_repeat_starts), count_covered_words
            )
        )
    )


def _evaluate_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return F.transform(F.array(value), func)[0]


def _compute_document_metrics(docs: DataFrame, with_rows: bool = False) -> DataFrame:
    group_columns = (F.col("row")[name].alias(name) for name in GROUP_COLUMNS)
    payload_columns = [F.struct("row", "text").alias("whole")] if with_rows else []
    metrics = materialize(
        compute_text_metrics(
            corpus.pack_documents(docs).select(
                *KEY_COLUMNS, *group_columns, *payload_columns, "text"
            )
        ),
        "measures",
    )
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return metrics.withColumn("base_failed", failed)


def _build_sketches(metrics: DataFrame) -> DataFrame:
    rates = {name: signal.smoothed for name, signal in SIGNALS.items()}
    # Deduplicate so that a heavily duplicated text cannot narrow the thresholds around itself.
    distinct_texts = metrics.filter("NOT base_failed").drop("doc", "whole").distinct()
    return quantiles.build_sketches(distinct_texts, GROUP_COLUMNS, rates)


def _apply_thresholds(
    metrics: DataFrame, policy: Policy, history: DataFrame | None
) -> DataFrame:
    sketches = materialize(_build_sketches(metrics), "quality-sketches")
    thresholds = compute_thresholds(
        sketches if history is None else sketches.unionByName(history), policy
    )
    bounds_by_signal = F.map_from_entries(
        F.collect_list(F.struct("signal", F.struct("low", "high")))
    )
    threshold_lookup = Lookup(
        thresholds.groupBy(*GROUP_COLUMNS).agg(bounds_by_signal.alias("fences")),
        GROUP_COLUMNS,
    )
    violations = (
        F.when(
            signal.is_outside(F.try_element_at("fences", F.lit(name)), policy.chance),
            name,
        )
        for name, signal in SIGNALS.items()
    )
    return (
        threshold_lookup.attach_to(metrics, "left")
        .withColumn("reasons", F.array_compact(F.array(*violations)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("reasons") == 0))
    )
