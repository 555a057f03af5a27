"""Detect benchmark passages in training documents, tolerating a few word substitutions.

Both datasets are hashed with spaced seeds: fixed masks that ignore some positions in a window. The
masks are chosen so that at least one skips every substituted word. Spark joins on the seed hashes,
then verifies each candidate pair of windows word by word.
"""

from __future__ import annotations

import logging
import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm import corpus
from larder.llm.corpus import KEY_COLUMNS
from larder.llm.hashing import HashedWords
from larder.llm.storage import materialize

log = logging.getLogger(__name__)

# Shorter items, such as "none of the above", occur in any corpus by chance.
MIN_ITEM_WORDS = 5

# A Bloom filter drops most training hashes before the join. Once it reaches its size limit,
# additional seeds only raise the false positive rate.
BLOOM_BITS_PER_SEED = 64
MAX_BLOOM_BITS = 1 << 28
NUM_BLOOM_PROBES = 4

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pN\pM]+"
_SEED_SCHEMA = "seed long, start long, words array<long>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    max_substitutions: int = 2,
    min_item_words: int = MIN_ITEM_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_overlap_words`` and ``item_id`` for each input row.

    A document is contaminated if ``window_size`` consecutive words match a window of a benchmark
    item (``item_id``, ``text``) with at most ``max_substitutions`` substitutions. There are no false
    negatives. Case, punctuation and whitespace are ignored. Items shorter than a window are compared
    in full, with the substitution limit scaled proportionally and rounded down. Items with fewer than
    ``min_item_words`` words are skipped; a warning logs the count, and ``find_skipped_items`` lists them.

    ``n_overlap_words`` counts the words covered by matching windows, and ``item_id`` is the smallest
    matching item id. Null and empty texts are never flagged. Texts and items are never truncated.
    """
    overlaps = _find_overlaps(
        docs, benchmark, window_size, max_substitutions, min_item_words
    )
    return (
        corpus.pack_documents(docs)
        .select(*KEY_COLUMNS)
        .join(overlaps, KEY_COLUMNS, "left")
        .select(
            corpus.restore_doc_id("doc").alias("doc_id"),
            F.col("n_overlap_words").isNotNull().alias("contaminated"),
            F.coalesce("n_overlap_words", F.lit(0)).alias("n_overlap_words"),
            "item_id",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    max_substitutions: int = 2,
    min_item_words: int = MIN_ITEM_WORDS,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags and return the rest unchanged."""
    overlaps = _find_overlaps(
        docs, benchmark, window_size, max_substitutions, min_item_words
    )
    return corpus.unpack_documents(
        corpus.without(corpus.pack_documents(docs), overlaps), docs
    )


def find_skipped_items(
    benchmark: DataFrame, min_item_words: int = MIN_ITEM_WORDS
) -> DataFrame:
    """Return ``item_id`` and ``n_words`` for items whose text is null or too short to search for."""

    def count_words(texts: list[bytes], _) -> dict:
        return {"n_words": np.diff(_tokenize_and_hash(texts).bounds)}

    items = benchmark.select("item_id", "text")
    items = corpus.map_texts(items, count_words, "n_words long", keep=["item_id"])
    return items.filter(F.col("n_words") < max(min_item_words, 1))


@dataclass(frozen=True)
class SeedMask:
    """The offsets that a spaced seed hashes within a window of ``length`` words."""

    length: int
    offsets: tuple[int, ...]


def build_spaced_seed_masks(window_size: int, max_substitutions: int) -> list[SeedMask]:
    """Build masks such that, for any ``max_substitutions`` positions, at least one skips them all.

    Positions are assigned round-robin to ``max_substitutions + 2`` classes, so at least two classes
    contain no substitution. Each pair of classes forms a mask.
    """
    n_classes = max_substitutions + 2
    if max_substitutions and not 0 <= max_substitutions <= window_size - 2:
        raise ValueError("max_substitutions must be between 0 and window - 2")
    return [
        SeedMask(
            window_size, tuple(p for p in range(window_size) if p % n_classes in pair)
        )
        for pair in combinations(range(n_classes), 2)
    ]


def _find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int,
    max_substitutions: int,
    min_item_words: int,
) -> DataFrame:
    masks = build_spaced_seed_masks(window_size, max_substitutions)
    for length in range(max(min_item_words, 1), window_size):
        masks += build_spaced_seed_masks(
            length, min(max_substitutions * length // window_size, max(length - 2, 0))
        )
    if n_skipped := find_skipped_items(
        benchmark, min(min_item_words, window_size)
    ).count():
        log.warning(
            "%d benchmark items are too short to search; see unsearched_items",
            n_skipped,
        )
    benchmark_seeds = materialize(
        _build_benchmark_seeds(benchmark, masks, window_size), "test-seeds"
    )
    counts_by_length = dict(
        benchmark_seeds.groupBy(F.size("test_words")).count().collect()
    )
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_seeds, sum(counts_by_length.values()))
    )
    active_masks = [mask for mask in masks if mask.length in counts_by_length]

    def extract_training_seeds(texts: list[bytes], _) -> dict:
        return _extract_seeds(
            _tokenize_and_hash(texts),
            active_masks,
            lambda seeds, _: _probe_bloom_filter(bloom.value, seeds),
        )

    texts = corpus.pack_documents(docs).select(*KEY_COLUMNS, "text")
    candidates = corpus.map_texts(
        texts, extract_training_seeds, _SEED_SCHEMA, keep=KEY_COLUMNS
    ).join(benchmark_seeds, "seed")
    length = F.size("words")
    word_matches = F.zip_with(
        "words", "test_words", lambda word, benchmark_word: word == benchmark_word
    )
    n_substitutions = F.size(F.array_remove(word_matches, True))
    substitution_limit = F.least(
        max_substitutions * length / window_size, F.greatest(length - 2, F.lit(0))
    )
    verified_df = candidates.filter(
        (length == F.size("test_words")) & (n_substitutions <= substitution_limit)
    )
    covered_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    overlaps = (
        verified_df.groupBy(*KEY_COLUMNS, "start")
        .agg(F.max(length).alias("length"), F.min("item_id").alias("item_id"))
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.flatten(F.collect_list(covered_positions)).alias("words"),
            F.min("item_id").alias("item_id"),
        )
        .selectExpr(
            *KEY_COLUMNS,
            "bigint(size(array_distinct(words))) AS n_overlap_words",
            "item_id",
        )
    )
    return materialize(overlaps, "overlaps")


def _build_benchmark_seeds(
    benchmark: DataFrame, masks: list[SeedMask], window_size: int
) -> DataFrame:
    """Extract the benchmark's seeds, deduplicating windows shared by multiple items."""

    def extract_item_seeds(texts: list[bytes], _) -> dict:
        words = _tokenize_and_hash(texts)
        window_lengths = np.minimum(np.diff(words.bounds), window_size)

        def select_by_window_length(hashes: np.ndarray, mask: SeedMask) -> np.ndarray:
            return np.flatnonzero(
                window_lengths[words.text_of(np.arange(len(hashes)))] == mask.length
            )

        return _extract_seeds(words, masks, select_by_window_length)

    return (
        corpus.map_texts(
            benchmark.select("item_id", "text"),
            extract_item_seeds,
            _SEED_SCHEMA,
            keep=["item_id"],
        )
        .groupBy("seed", F.col("words").alias("test_words"))
        .agg(F.min("item_id").alias("item_id"))
    )


def _tokenize_and_hash(texts: list[bytes]) -> HashedWords:
    lowercased = pc.utf8_lower(
        pa.array([text.decode(errors="replace") for text in texts])
    )
    normalized = pc.replace_substring_regex(
        lowercased, _NON_ASCII_SEPARATORS, " "
    ).cast(pa.binary())
    return HashedWords.of(
        text.translate(_PUNCTUATION_TO_SPACE) for text in normalized.to_pylist()
    )


def _extract_seeds(
    words: HashedWords,
    masks: list[SeedMask],
    select_starts: Callable[[np.ndarray, SeedMask], np.ndarray],
) -> dict:
    """Return the seeds at the positions chosen by ``select_starts``, with each window's word hashes."""
    chunks = [np.empty((3, 0), np.int64)]
    for mask in masks:
        hashes = words.windows(mask.offsets) + np.uint64(
            sum(1 << p % 63 for p in mask.offsets)
        )
        starts = select_starts(hashes, mask)
        starts = starts[words.fits(starts, mask.length)]
        chunks.append(
            [hashes[starts].view(np.int64), starts, np.full(len(starts), mask.length)]
        )
    seeds, starts, lengths = np.hstack(chunks)
    text_indices = words.text_of(starts)
    windows = words.hashes[corpus.concat_ranges(starts, lengths)].view(np.int64)
    return {
        "index": text_indices,
        "seed": seeds,
        "start": starts - words.bounds[text_indices],
        "words": pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), windows),
    }


def _build_bloom_filter(benchmark_seeds: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a blocked Bloom filter with Spark. Each seed sets a few bits in one 64-bit block."""
    n_bits = min(
        1 << (BLOOM_BITS_PER_SEED * n_seeds | 1024).bit_length(), MAX_BLOOM_BITS
    )
    bloom = np.zeros(n_bits // 64, np.uint64)
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _probe_shifts()
    )
    blocks = (
        benchmark_seeds.groupBy(
            F.expr(f"shiftright(seed, 32) & {len(bloom) - 1}").alias("word")
        )
        .agg(F.bit_or(F.expr(" | ".join(bit_exprs))).alias("bits"))
        .toArrow()
    )
    bloom[blocks["word"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)
    return bloom


def _probe_shifts() -> range:
    return range(8, 8 + 6 * NUM_BLOOM_PROBES, 6)


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the positions of the seeds that may be present in the benchmark."""
    seeds = seeds.view(np.int64)
    blocks = bloom.view(np.int64)[(seeds >> 32) & (len(bloom) - 1)]
    positions = np.arange(len(seeds))
    for shift in _probe_shifts():
        hits = np.flatnonzero((blocks >> ((seeds >> shift) & 63)) & 1)
        positions = positions[hits]
        seeds = seeds[hits]
        blocks = blocks[hits]
    return positions
