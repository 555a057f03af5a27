"""Deduplicate substrings across a corpus using a compacted de Bruijn graph.

Each window of k words is an edge whose successor is the window one word later. A duplicated
passage forms a path of repeated edges, and the path branches wherever its occurrences diverge.

1. Use minimizers to filter out windows that cannot be duplicates before building edges. Identical
   candidate regions are added to the graph once, weighted by their occurrence count.
2. Count the edges and join repeated edges with their successors to find path endpoints.
3. Join the endpoints with the edges' source positions to compact each nonbranching path into one
   span per occurrence, as in TwoPaCo (Minkin et al., 2017).
4. Compare the words at these positions and remove all but the first occurrence of each span.
"""

from __future__ import annotations

import hashlib
import re
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm import corpus
from larder.llm.corpus import KEY_COLUMNS
from larder.llm.hashing import HashedWords
from larder.llm.storage import materialize

_WORD_WITH_TRAILING_SPACE = re.compile(rb"\S+\s*")
_LOW_32_MASK = np.uint64((1 << 32) - 1)


def drop_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove duplicate passages and add ``n_words``, ``n_removed`` and ``removed_spans``.

    Text is split on ASCII whitespace and compared without normalization. A word and its trailing
    whitespace are removed if the word is in a window of ``window`` words that also occurs earlier,
    either under a smaller id or in the same text. Windows are matched against the original input.
    ``removed_spans`` lists the removals as (``start``, ``n_words``), with zero-based word offsets.

    Null texts become empty strings. Duplicate rows count as one document and are not deduplicated
    against each other. Different texts with the same id are ordered by hash. Texts are never
    truncated.
    """
    rows = corpus.pack_documents(docs)
    duplicates = _find_path_occurrences(rows, window).filter(
        F.col("place") != F.col("first")
    )
    spans_to_remove = duplicates.groupBy("place.doc", "place.version").agg(
        F.collect_list("place.start").alias("starts"),
        F.collect_list("length").alias("lengths"),
    )
    output_schema = (
        "text string, n_words long, n_removed long, "
        "removed_spans array<struct<start: long, n_words: long>>"
    )
    rows_with_spans = rows.join(
        materialize(spans_to_remove, "gaps"), KEY_COLUMNS, "left"
    ).drop(*KEY_COLUMNS)
    cleaned = corpus.map_texts(
        rows_with_spans, _remove_spans, output_schema, keep=["row"]
    )
    return corpus.unpack_documents(
        cleaned, docs, ["n_words", "n_removed", "removed_spans"]
    )


def _find_path_occurrences(rows: DataFrame, window: int) -> DataFrame:
    """Return each compacted path occurrence's ``place``, ``length`` and ``first`` occurrence."""
    if window < 1:
        raise ValueError("window must be at least 1")
    regions = _find_candidate_regions(rows.select(*KEY_COLUMNS, "text"), window)
    regions = materialize(
        regions.withColumn("wording", F.unhex(F.sha2("text", 256))), "regions"
    )
    unique_regions = regions.groupBy("wording", "text").agg(
        F.count("*").alias("copies")
    )
    unique_regions = materialize(
        unique_regions.withColumn("stretch", F.monotonically_increasing_id()),
        "stretches",
    )
    position = F.struct(
        *KEY_COLUMNS, (F.col("region") + F.col("offset")).alias("start")
    )
    spans = regions.join(
        materialize(_build_compacted_paths(unique_regions, window), "compacted-paths"),
        "wording",
    )
    spans = materialize(
        spans.select(position.alias("place"), "length", "digest"), "spans"
    )
    first_spans = materialize(
        spans.groupBy("digest").agg(F.min("place").alias("first")), "first-spans"
    )
    return spans.join(first_spans, "digest")


def _build_compacted_paths(unique_regions: DataFrame, window: int) -> DataFrame:
    """Return the repeated nonbranching paths per ``wording``, in the ``_hash_spans`` schema."""
    edges = _build_edges(unique_regions, window)
    endpoints = materialize(_path_ends(edges), "path-ends")
    paths = (
        edges.join(endpoints, "edge")
        .groupBy("stretch")
        .agg(
            *(
                F.sort_array(F.collect_set(F.when(F.col(end), F.col("offset")))).alias(
                    f"{end}s"
                )
                for end in ("head", "tail")
            )
        )
    )
    return _hash_spans(
        unique_regions.join(materialize(paths, "paths"), "stretch"), window
    )


def _find_candidate_regions(texts: DataFrame, window: int) -> DataFrame:
    """Return regions covering all possible duplicate windows, with word offsets in ``region``.

    A window's anchor is its minimizer: the word n-gram with the smallest hash. Duplicate windows
    have the same anchor at different positions, so a window whose anchor occurs once is unique.
    """
    anchor_words = max(1, 2 * window // 5)

    def find_anchors(texts: list[bytes], _) -> dict:
        words = HashedWords.of(texts)
        hashes = words.windows(range(anchor_words))
        sort_keys = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
        minimizers = sort_keys[: max(len(words.hashes) - window + 1, 0)].copy()
        for shift in range(1, window - anchor_words + 1):
            np.minimum(
                minimizers, sort_keys[shift : shift + len(minimizers)], out=minimizers
            )
        starts = np.flatnonzero(words.fits(np.arange(len(minimizers)), window))
        positions = (minimizers[starts] & _LOW_32_MASK).astype(np.int64)
        run_starts = np.flatnonzero(np.diff(positions, prepend=-1))
        text_indices = words.text_of(starts[run_starts])
        return {
            "index": text_indices,
            "anchor": hashes[positions[run_starts]],
            "start": starts[run_starts] - words.bounds[text_indices],
            "length": np.diff(run_starts, append=len(starts)) + window - 1,
        }

    def extract_regions(texts: list[bytes], batch: pa.RecordBatch) -> dict:
        result = {"index": [], "region": [], "text": []}
        records = zip(texts, batch["starts"], batch["lengths"])
        for index, (text, starts, lengths) in enumerate(records):
            words = text.split()
            for start, length in _find_true_runs(
                _span_coverage_mask(len(words), starts, lengths)
            ):
                result["index"].append(index)
                result["region"].append(start)
                result["text"].append(b" ".join(words[start : start + length]))
        return result

    anchors = corpus.map_texts(
        texts, find_anchors, "anchor long, start int, length int", keep=KEY_COLUMNS
    )
    anchors = materialize(anchors, "anchors")
    repeated_anchors = (
        anchors.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    candidates = (
        anchors.join(
            materialize(repeated_anchors, "repeated-anchors"), "anchor", "semi"
        )
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.collect_list("start").alias("starts"),
            F.collect_list("length").alias("lengths"),
        )
    )
    candidate_texts = texts.join(materialize(candidates, "candidates"), KEY_COLUMNS)
    return corpus.map_texts(
        candidate_texts, extract_regions, "region int, text string", keep=KEY_COLUMNS
    )


def _build_edges(unique_regions: DataFrame, window: int) -> DataFrame:
    """Build one ``edge`` per window in each region, with its ``offset`` and the ``next`` edge."""

    def hash_windows(texts: list[bytes], _) -> dict:
        words = HashedWords.of(texts)
        hashes = words.windows(range(window)).view(np.int64)
        starts = np.flatnonzero(words.fits(np.arange(len(hashes)), window))
        text_indices = words.text_of(starts)
        edges = hashes[starts]
        return {
            "index": text_indices,
            "offset": starts - words.bounds[text_indices],
            "edge": edges,
            "next": np.ma.array(
                np.roll(edges, -1), mask=np.diff(text_indices, append=-1) != 0
            ),
        }

    keep_columns = ["stretch", "copies"]
    output_schema = "offset int, edge long, next long"
    return corpus.map_texts(
        unique_regions.select(*keep_columns, "text"),
        hash_windows,
        output_schema,
        keep_columns,
    )


def _path_ends(edges: DataFrame) -> DataFrame:
    """Return the repeated edges that are the ``head`` or ``tail`` of a nonbranching path.

    A path continues past an edge if its successor is always the same and occurs nowhere else.
    """
    has_unique_successor = (F.count("next") == F.count("*")) & (
        F.min("next") == F.max("next")
    )
    graph = edges.groupBy("edge").agg(
        F.sum("copies").alias("copies"),
        F.when(has_unique_successor, F.min("next")).alias("successor"),
    )
    graph = materialize(graph.filter("copies > 1"), "graph")
    outgoing = graph.filter("successor IS NOT NULL").selectExpr(
        "edge AS source", "successor AS edge", "copies"
    )
    incoming = graph.selectExpr("edge AS target", "edge", "copies")
    unmatched = outgoing.join(incoming, ["edge", "copies"], "full").filter(
        "source IS NULL OR target IS NULL"
    )
    unmatched_ends = unmatched.selectExpr(
        "coalesce(source, target)", "source IS NULL", "target IS NULL"
    )
    tail_edges = graph.filter("successor IS NULL").selectExpr(
        "edge", "false AS head", "true AS tail"
    )
    return tail_edges.union(unmatched_ends)


def _hash_spans(paths: DataFrame, window: int) -> DataFrame:
    """Return each path's ``offset`` and ``length`` in its region, and the SHA-256 of its words.

    Spans are matched only by this digest, so edge hash collisions cannot cause false removals.
    """

    def hash_batch(texts: list[bytes], batch: pa.RecordBatch) -> dict:
        result = {"index": [], "offset": [], "length": [], "digest": []}
        records = zip(texts, batch["heads"].to_pylist(), batch["tails"].to_pylist())
        for index, (text, heads, tails) in enumerate(records):
            words = text.split()
            for head, tail in zip(heads, tails, strict=True):
                result["index"].append(index)
                result["offset"].append(head)
                result["length"].append(tail + window - head)
                passage = b" ".join(words[head : tail + window])
                result["digest"].append(hashlib.sha256(passage).digest())
        return result

    return corpus.map_texts(
        paths, hash_batch, "offset int, length int, digest binary", keep=["wording"]
    )


def _remove_spans(texts: list[bytes], batch: pa.RecordBatch) -> dict:
    result = {"text": [], "n_words": [], "n_removed": [], "removed_spans": []}
    for text, starts, lengths in zip(texts, batch["starts"], batch["lengths"]):
        n_words, removed_spans = len(text.split()), []
        if starts.is_valid:
            is_removed = _span_coverage_mask(n_words, starts, lengths)
            indent = text[: len(text) - len(text.lstrip())]
            text = indent + b"".join(
                compress(
                    _WORD_WITH_TRAILING_SPACE.findall(text), (~is_removed).tolist()
                )
            )
            removed_spans = _find_true_runs(is_removed)
        result["text"].append(text)
        result["n_words"].append(n_words)
        result["n_removed"].append(sum(length for _, length in removed_spans))
        result["removed_spans"].append(removed_spans)
    return result


def _span_coverage_mask(
    n_words: int, starts: pa.ListScalar, lengths: pa.ListScalar
) -> np.ndarray:
    """Return a boolean mask of the words covered by at least one span."""
    offsets = starts.values.to_numpy()
    ends = offsets + lengths.values.to_numpy()
    deltas = np.bincount(offsets, minlength=n_words + 1) - np.bincount(
        ends, minlength=n_words + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def _find_true_runs(mask: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and length of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return [
        (start, end - start) for start, end in zip(boundaries[::2], boundaries[1::2])
    ]
