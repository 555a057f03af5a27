"""Group near-duplicates by their 64-bit SimHash fingerprints (Charikar, STOC 2002)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm import corpus
from larder.llm.components import connected_components
from larder.llm.corpus import KEY_COLUMNS
from larder.llm.gray_index import find_hamming_edges
from larder.llm.hashing import xxh64_spans
from larder.llm.storage import materialize
from larder.llm.survivors import select_kept_rows

SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component, or null if it has no ids. Null texts and texts without
    words have a zero fingerprint, which is linked like any other. Texts are hashed in full
    regardless of length, and duplicate rows each get a result. Other columns are ignored.
    """
    return find_group_representatives(
        corpus.pack_documents(docs), shingle_words, max_distance
    ).select(
        corpus.restore_doc_id("doc").alias("doc_id"),
        F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        corpus.restore_doc_id("leader.doc").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the row with the smallest id in each of the ``near_duplicate_groups``, unchanged.

    Ties on id are broken by the smallest text hash, and only one copy of a duplicate row is kept.
    The keys to drop are joined to the rows as in ``corpus.without``.
    """
    packed_docs = corpus.pack_documents(docs)
    groups = find_group_representatives(packed_docs, shingle_words, max_distance)
    keep_flags = groups.withColumn("kept", F.col("leader") == F.struct(*KEY_COLUMNS))
    return corpus.unpack_documents(select_kept_rows(packed_docs, keep_flags), docs)


def compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its XXH64 shingle hashes.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Repeated shingles count once per occurrence.
    """
    normalized, word_starts, n_words = _normalize_words(texts)
    shingle_sizes = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words, n_words - shingle_sizes + 1, 0)
    first_word_indices = corpus.concat_ranges(np.cumsum(n_words) - n_words, n_shingles)
    starts = word_starts[first_word_indices]
    ends = word_starts[first_word_indices + np.repeat(shingle_sizes, n_shingles)] - 1
    bit_counts = _bit_counts(
        xxh64_spans(normalized, starts, ends - starts, SEED), n_shingles
    )
    return np.packbits(2 * bit_counts > n_shingles[:, None]).view(np.uint64)


def _normalize_words(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the lowercased, space-terminated words, their offsets, and each text's word count."""
    data = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(_NORMALIZATION_TABLE), np.uint8
    )
    in_word = data != ord(" ")
    text_ends = np.cumsum([0, *(len(text) + 1 for text in texts)])
    n_words = np.diff(
        np.searchsorted(np.flatnonzero(in_word[1:] > in_word[:-1]), text_ends)
    )
    normalized = data[1:][in_word[1:] | in_word[:-1]]
    return (
        normalized.tobytes(),
        np.append(0, np.flatnonzero(normalized == ord(" ")) + 1),
        n_words,
    )


def _bit_counts(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count how often each of the 64 bits is set in consecutive segments of the given sizes.

    Each bit is unpacked to a byte, so one addition updates eight counters. Sums cover at most 255
    hashes at a time to avoid overflow.
    """
    bounds = np.append(0, np.cumsum(sizes))
    chunk_bounds = np.union1d(bounds, np.arange(0, len(hashes), 255))
    unpacked = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    totals = np.zeros((len(chunk_bounds), 64), np.int64)
    totals[1:] = np.add.reduceat(unpacked, chunk_bounds[:-1]).view(np.uint8)
    return np.diff(totals.cumsum(axis=0)[np.searchsorted(chunk_bounds, bounds)], axis=0)


def find_group_representatives(
    packed_docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each packed row's ``KEY_COLUMNS``, ``code`` and group representative key (``leader``).

    Fingerprints are deduplicated before the search, so exact duplicates do not add to its cost.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def hash_texts(texts: list[bytes], _) -> dict:
        return {"code": compute_fingerprints(texts, shingle_words)}

    texts = packed_docs.select(*KEY_COLUMNS, "text")
    fingerprints = materialize(
        corpus.map_texts(texts, hash_texts, "code long", keep=KEY_COLUMNS),
        "fingerprints",
    )
    codes = materialize(
        fingerprints.groupBy("code").agg(F.min(F.struct(*KEY_COLUMNS)).alias("first")),
        "codes",
    )
    roots = connected_components(find_hamming_edges(codes, max_distance))
    code_roots = codes.join(roots.withColumnRenamed("node", "code"), "code", "left")
    code_roots = materialize(
        code_roots.withColumn("root", F.coalesce("root", "code")), "rooted-codes"
    )
    representatives = materialize(
        code_roots.groupBy("root").agg(F.min("first").alias("leader")), "leaders"
    )
    code_representatives = materialize(
        code_roots.join(representatives, "root").select("code", "leader"),
        "code-leaders",
    )
    return fingerprints.join(code_representatives, "code")
