"""Detect and collapse periodic runs of words (tandem repeats) using multi-scale minimizers.

Within a run, each window of words recurs one period later, and so does its smallest k-mer. At each
scale, two consecutive equal minimizers therefore give a candidate period, and the run is extended
by comparing the surrounding words. Periods too short for any scale are scanned directly. Hashes
only generate candidates; run boundaries come from exact word comparison.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from larder.llm import corpus
from larder.llm.hashing import mix64

# Periods up to this length are scanned directly.
MAX_SCANNED_PERIOD = 8

_POSITION_MASK = np.uint64((1 << 32) - 1)
_WORD_WITH_LEADING_SPACE = re.compile(rb"\s*+\S+")
_RESULT_SCHEMA = (
    "text string, n_words long, n_dropped long, "
    "runs array<struct<start: long, length: long, period: long>>"
)


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Collapse each run to a single period and add ``n_words``, ``n_dropped`` and ``runs``.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of
    at least ``min_words`` words and at least ``min_repeats`` times its smallest period. ``runs``
    lists every run as (``start``, ``length``, ``period``), measured in words with a zero-based
    start, ordered by start and period. Runs may overlap. A word and its leading whitespace are
    removed if it falls after the first period of any run. All other text is unchanged.

    Null text becomes an empty string. Each text is processed in full by the task that reads it,
    using memory proportional to its word count, with no shuffle. Rows are processed independently,
    so null and duplicate ids have no effect. Other columns pass through, and empty input produces
    empty output.
    """
    if min_repeats < 3:
        raise ValueError(
            "min_repeats must be at least 3, so that a window and its repeat fit"
        )

    def collapse_batch(texts: list[bytes], batch: pa.RecordBatch) -> dict:
        n_words, runs = find_runs(batch["text"], min_words, min_repeats)
        collapsed_texts, n_dropped = zip(*map(_collapse_runs, texts, runs))
        return {
            "text": collapsed_texts,
            "n_words": n_words,
            "n_dropped": n_dropped,
            "runs": runs,
        }

    collapsed_docs = corpus.map_texts(
        corpus.pack_documents(docs).select("row", "text"),
        collapse_batch,
        _RESULT_SCHEMA,
        ["row"],
    )
    return corpus.unpack_documents(
        collapsed_docs, docs, ["n_words", "n_dropped", "runs"]
    )


def find_runs(
    texts: pa.Array, min_words: int, min_repeats: int
) -> tuple[np.ndarray, list[list[tuple[int, int, int]]]]:
    """Return the word count and periodic runs of each text in a non-empty array."""
    words = _WordIds(texts)
    period_by_span: dict[tuple[int, int], int] = {}
    # Periods are generated in ascending order, so the first one seen for a span is its smallest.
    for start, end, period in chain(
        _scan_short_period_runs(words.ids, min_words),
        _find_runs_by_minimizers(words, min_repeats),
    ):
        if end - start >= max(min_words, min_repeats * period):
            period_by_span.setdefault((start, end), period)
    runs = [[] for _ in range(len(texts))]
    for start, period, end in sorted(
        (start, p, end) for (start, end), p in period_by_span.items()
    ):
        text_idx, word_offset = words.locate(start)
        runs[text_idx].append((word_offset, end - start, period))
    return words.counts, runs


class _WordIds:
    """A batch of texts, dictionary-encoded into a single array of word ``ids``.

    Texts are sorted longest first, so larger scales need a shorter prefix of the array. Ids are not
    shared between texts, and each text ends with a unique sentinel, so runs never span two texts.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        word_ids = (
            tokens.flatten().filter(is_word).dictionary_encode().indices.to_numpy()
        )
        self.counts = np.bincount(text_indices, minlength=len(texts))
        self._order = np.argsort(-self.counts)
        self._bounds = np.append(0, np.cumsum(self.counts[self._order] + 1))
        self.ids = -1 - np.arange(self._bounds[-1])
        starts = self._bounds[np.argsort(self._order)]
        self.ids[corpus.concat_ranges(starts, self.counts)] = (
            text_indices << 32
        ) + word_ids

    def end_of_texts_with(self, min_words: int) -> int:
        return int(self._bounds[np.count_nonzero(self.counts >= min_words)])

    def locate(self, position: int) -> tuple[int, int]:
        """Map a position in ``ids`` to a text index and a word offset within that text."""
        sorted_idx = np.searchsorted(self._bounds, position, side="right") - 1
        return int(self._order[sorted_idx]), position - int(self._bounds[sorted_idx])


def _scan_short_period_runs(
    ids: np.ndarray, min_words: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, period) for short-period spans of at least ``min_words`` words."""
    for period in range(1, MAX_SCANNED_PERIOD + 1):
        is_repeat = np.concatenate([[False], ids[period:] == ids[:-period], [False]])
        starts, stops = np.flatnonzero(is_repeat[1:] != is_repeat[:-1]).reshape(-1, 2).T
        is_long = stops + period - starts >= min_words
        for start, stop in zip(starts[is_long].tolist(), stops[is_long].tolist()):
            yield start, stop + period, period


def _find_runs_by_minimizers(
    words: _WordIds, min_repeats: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, period) for candidate runs seeded by equal minimizers at each scale.

    A scale covers periods from ``min_period`` to ``k``, which is 1.5 times as long. Its windows
    span ``2 * min_period`` words, so a window and its repeat fit in three periods. A k-mer is at
    least one period long, so it cannot recur sooner within the run, and only consecutive
    minimizers need to be paired.
    """
    hashes = mix64(words.ids.view(np.uint64))
    k = 1
    min_period = MAX_SCANNED_PERIOD + 1
    while end := words.end_of_texts_with(min_repeats * min_period):
        hashes = hashes[:end]
        max_period = min_period * 3 // 2
        while step := min(k, max_period - k):
            hashes = mix64(hashes[:-step]) + hashes[step:]
            k = k + step
        positions = _minimizers(hashes, 2 * min_period - k + 1)
        positions = positions[np.argsort(hashes[positions], kind="stable")]
        gaps = np.diff(positions)
        is_seed = (np.diff(hashes[positions]) == 0) & (gaps >= min_period) & (gaps <= k)
        scanned_up_to = (0, 0)
        for period, position in sorted(
            zip(gaps[is_seed].tolist(), positions[:-1][is_seed].tolist())
        ):
            if (period, position) >= scanned_up_to:
                start, stop = _extend_run(words.ids, position, period)
                scanned_up_to = (period, stop)
                yield start, stop + period, period
        min_period = k + 1


def _minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the sorted positions of the leftmost minimum hash in each sliding window."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, window_size - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima[np.append(True, minima[1:] != minima[:-1])] & _POSITION_MASK).astype(
        np.int64
    )


def _extend_run(ids: np.ndarray, position: int, period: int) -> tuple[int, int]:
    """Return the range around ``position`` in which each word equals the one a period later."""
    left_extension = _common_prefix_length(
        ids[:position][::-1], ids[: position + period][::-1]
    )
    return position - left_extension, position + _common_prefix_length(
        ids[position + period :], ids[position:]
    )


def _common_prefix_length(shorter: np.ndarray, longer: np.ndarray) -> int:
    """Return the length of the common prefix, comparing chunks that double in size."""
    n_matched = 0
    while n_matched < len(shorter):
        chunk = slice(n_matched, min(2 * n_matched + 256, len(shorter)))
        if (mismatches := shorter[chunk] != longer[chunk]).any():
            return n_matched + int(mismatches.argmax())
        n_matched = chunk.stop
    return n_matched


def _collapse_runs(text: bytes, runs: list[tuple[int, int, int]]) -> tuple[bytes, int]:
    """Return the text with each run collapsed to one period, and the number of words dropped."""
    if not runs:
        return text, 0
    stripped = text.rstrip()
    words = _WORD_WITH_LEADING_SPACE.findall(stripped)
    keep_mask = np.ones(len(words), bool)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = False
    return b"".join(compress(words, keep_mask.tolist())) + text[len(stripped) :], int(
        (~keep_mask).sum()
    )
