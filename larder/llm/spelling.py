"""Map rare spelling variants to their canonical form using a trie of letter counts.

The trie is range-partitioned into pages of adjacent leaves, one per task. Each word is indexed in
one home page and probes the pages reachable with up to one extra and one missing letter. Spark then
reduces the verified pairs to one preferred form per word and resolves their roots with self-joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm import corpus
from larder.llm.count_trie import CountTrie, WordBatch, search
from larder.llm.storage import materialize

LETTERS = r"A-Za-zÀ-ÿ"

WORDS_PER_PAGE = 50_000
SAMPLES_PER_PAGE = 64

# Caps the number of samples and page boundaries (8 bytes each). Past it, pages get larger instead.
MAX_PAGES = 1 << 16

_PAIR_SCHEMA = "word string, n long, other string, other_n long"


def extract_words(docs: DataFrame, letters: str = LETTERS) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each maximal run of ``letters``, with A-Z lowercased.

    Null and empty texts produce no rows, long texts are read in full, and duplicate rows are each
    processed. Other columns are ignored.
    """
    tokens = F.split(corpus.lower_ascii(corpus.text_or_empty()), f"[^{letters}]+")
    return docs.select("doc_id", F.explode(tokens).alias("word")).filter(
        F.col("word") != ""
    )


def count_spellings(
    words: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return each distinct ``word`` and its count ``n``, filtered by minimum length and count."""
    long_words = words.filter(F.length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def group_variants(
    vocabulary: DataFrame, min_ratio: float = 10, page_words: int = WORDS_PER_PAGE
) -> DataFrame:
    """Add ``form``, ``root``, ``n_near`` and ``form_n`` to a (``word``, ``n``) vocabulary.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point, and
    ``n_near`` counts a word's neighbours. ``form`` is the most frequent one, with ties broken by
    code point order, or null unless it is at least ``min_ratio`` times as frequent as the word.
    ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Counts of duplicate words are summed, and rows with a null word or no positive count are
    dropped. Words may be empty or of any length. Other columns are ignored, and empty input gives
    an empty result. ``page_words`` controls task size and never changes the result.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be above 1, or forms could lead in a circle")
    words = _aggregate_word_counts(vocabulary)
    symmetric_pairs = F.array(
        F.struct(
            "word", (-F.col("other_n")).alias("rarity"), F.col("other").alias("near")
        ),
        F.expr("struct(other AS word, -n AS rarity, word AS near)"),
    )
    neighbours = (
        _find_pairs(words, page_words)
        .select(F.inline(symmetric_pairs))
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.min(F.struct("rarity", "near")).alias("best"),
        )
    )
    best_n = -F.col("best.rarity")
    meets_min_ratio = best_n >= min_ratio * F.col("n").cast("decimal(20, 0)")
    forms = words.join(neighbours, "word", "left").select(
        "word",
        F.when(meets_min_ratio, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(meets_min_ratio, best_n).alias("form_n"),
    )
    forms = materialize(forms, "forms")
    return forms.join(_resolve_roots(forms), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_single_edit_pairs(
    vocabulary: DataFrame, page_words: int = WORDS_PER_PAGE
) -> DataFrame:
    """Return each pair at edit distance 1 once, as (``word``, ``n``, ``other``, ``other_n``).

    A word has fewer than ``(2 * length + 1) * alphabet_size`` neighbours.
    Duplicate and invalid rows are handled as in ``group_variants``.
    """
    return _find_pairs(_aggregate_word_counts(vocabulary), page_words)


def _aggregate_word_counts(vocabulary: DataFrame) -> DataFrame:
    valid_words = vocabulary.filter(F.col("word").isNotNull() & (F.col("n") > 0))
    return materialize(
        valid_words.groupBy("word").agg(F.sum("n").cast("long").alias("n")), "spellings"
    )


def _find_pairs(words: DataFrame, page_words: int) -> DataFrame:
    boundaries = _compute_page_boundaries(words, page_words)
    n_pages = len(boundaries) + 1

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in corpus.slice_batch(batch, "word"):
                yield _route_to_pages(chunk, boundaries)

    salted = words.withColumn("salt", F.xxhash64("word"))
    probes = salted.mapInArrow(
        route_batches, "word string, n long, page int, is_home boolean"
    )
    pages = probes.repartitionById(n_pages, "page").sortWithinPartitions(
        F.desc("is_home")
    )
    return pages.mapInArrow(_search_page, _PAIR_SCHEMA)


def _compute_page_boundaries(words: DataFrame, page_words: int) -> np.ndarray:
    """Return the trie paths that separate pages. A leaf larger than a page has its path repeated."""
    n_words = words.count()
    n_pages = min(-(-n_words // page_words), MAX_PAGES)
    if n_pages < 2:
        return np.empty(0, np.int64)

    def compute_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"path": WordBatch(batch["word"].to_pylist()).paths})

    sample_modulus = max(n_words // (n_pages * SAMPLES_PER_PAGE), 1)
    sample = words.select("word").filter(
        F.pmod(F.hash("word"), F.lit(sample_modulus)) == 0
    )
    paths = np.sort(
        sample.mapInArrow(compute_paths, "path long").toArrow()["path"].to_numpy()
    )
    return paths[np.arange(1, n_pages) * len(paths) // n_pages] if len(paths) else paths


def _route_to_pages(batch: pa.RecordBatch, boundaries: np.ndarray) -> pa.RecordBatch:
    """Replicate each word to every page it must probe. ``is_home`` marks the one that indexes it."""
    words = WordBatch(batch["word"].to_pylist())
    n_pages = len(boundaries) + 1

    def find_page_ranges(leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_pages = np.searchsorted(boundaries, leaves)
        return (
            first_pages,
            np.searchsorted(boundaries, leaves, side="right") - first_pages + 1,
        )

    probe_keys = []
    for word_indices, leaves in chain(search(words, 0), search(words, 1)):
        first_pages, page_counts = find_page_ranges(leaves)
        probe_keys.append(
            np.repeat(word_indices, page_counts) * n_pages
            + corpus.concat_ranges(first_pages, page_counts)
        )
    word_indices, pages = np.divmod(np.unique(np.concatenate(probe_keys)), n_pages)
    first_pages, page_counts = find_page_ranges(words.paths)
    home_pages = first_pages + batch["salt"].to_numpy() % page_counts
    probes = batch.select(["word", "n"]).take(word_indices)
    probes = probes.append_column("page", pa.array(pages, pa.int32()))
    return probes.append_column("is_home", pa.array(pages == home_pages[word_indices]))


def _search_page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the ``is_home`` rows, which come first, then stream any number of probes against them."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if batch["is_home"].false_count:
            break
    if not any(batch["is_home"].true_count for batch in buffered):
        return
    home_words = pa.concat_batches(
        [batch.filter(batch["is_home"]) for batch in buffered]
    )
    trie = CountTrie(WordBatch(home_words["word"].to_pylist()))
    for batch in chain(buffered, batches):
        probe_indices, match_indices = trie.near(WordBatch(batch["word"].to_pylist()))
        columns = [
            *batch.select(["word", "n"]).take(probe_indices),
            *home_words.select(["word", "n"]).take(match_indices),
        ]
        yield pa.record_batch(columns, ["word", "n", "other", "other_n"])


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word with a form by pointer jumping. Each join doubles the hops."""
    links = forms.filter(F.col("form").isNotNull()).selectExpr("word", "form AS root")
    while True:
        next_hops = links.selectExpr("word AS root", "root AS further")
        updated_links = links.join(next_hops, "root", "left").selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        updated_links = materialize(updated_links, "roots")
        links = updated_links.drop("moved")
        if updated_links.filter("moved").isEmpty():
            return links
