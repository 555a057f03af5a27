"""Deduplicate lines across documents by probing a sharded minimal perfect hash.

One pass computes the document frequency of each line hash. Repeated hashes are sharded, and each
shard becomes a perfect hash over three arrays: fingerprints, document counts and smallest document
ids. Executors write the shards to shared storage and read them from there. Lookups are map-side
regardless of index size, so neither probes nor texts are shuffled or joined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm import corpus
from larder.llm.array_files import ArrayStore, create_temp_array_store
from larder.llm.perfect_hash import PerfectHash
from larder.llm.storage import eager_shuffle_cleanup, materialize

# A key takes 21 bytes, so a shard is a file of about 21 MB.
KEYS_PER_SHARD = 1_000_000

# Bytes of text probed per batch. Each shard is accessed once for all lines in the batch.
PROBE_SLICE_BYTES = 16 << 20

_RESULT_SCHEMA = "text string, n_lines long, n_dropped long"


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 10,
    min_documents: int = 2,
    with_counts: bool = True,
    keys_per_shard: int = KEYS_PER_SHARD,
) -> DataFrame:
    """Remove lines that are repeated across documents.

    ``with_counts`` adds ``n_lines`` (the original line count) and ``n_dropped``. Texts are split on
    line feeds. A line's deduplication key is the line with ASCII whitespace trimmed and A-Z
    lower-cased. If a key has at least ``min_chars`` code points and occurs in at least
    ``min_documents`` documents, its lines are kept only in the document with the smallest id.

    A null or empty text counts as one empty line and is returned empty. Texts are never truncated.
    Rows that share an id count as one document, as do all rows with a null id. Other columns pass
    through, and empty input gives an empty result. Lines are counted by a 128-bit hash, and the
    fingerprint check has a false positive rate of one in 2^64 probes.

    The driver collects only the shard file names. See ``ArrayStore`` for how the files are read.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    packed_docs = corpus.pack_documents(docs).drop("version")
    repeated_lines = materialize(
        _count_document_frequency(_compute_line_hashes(packed_docs, min_chars)),
        "repeated-lines",
    )
    index = corpus.Shared(
        docs.sparkSession, _build_index(repeated_lines, keys_per_shard)
    )

    def deduplicate_batch(texts: list[bytes], batch: pa.RecordBatch) -> dict:
        lines = LineHashes.of(texts, min_chars)
        counts, min_doc_ids = index.value.look_up(lines.key, lines.fingerprint)
        drop_mask = (counts >= min_documents) & (
            min_doc_ids != batch["doc"].to_numpy()[lines.text]
        )
        dropped = [set() for _ in texts]
        for text_idx, line_idx in zip(
            lines.text[drop_mask].tolist(), lines.line[drop_mask].tolist()
        ):
            dropped[text_idx].add(line_idx)
        return {
            "text": list(map(_remove_lines, texts, dropped)),
            "n_lines": [text.count(b"\n") + 1 for text in texts],
            "n_dropped": list(map(len, dropped)),
        }

    cleaned = corpus.map_texts(
        packed_docs,
        deduplicate_batch,
        _RESULT_SCHEMA,
        keep=["row"],
        slice_bytes=PROBE_SLICE_BYTES,
    )
    return corpus.unpack_documents(
        cleaned, docs, ["n_lines", "n_dropped"] if with_counts else []
    )


@dataclass(frozen=True)
class LineHashes:
    """Positions and hashes of the lines that meet the minimum length in a batch of texts."""

    text: np.ndarray
    line: np.ndarray
    key: np.ndarray
    fingerprint: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], min_chars: int) -> LineHashes:
        positions, digests = [], []
        for text_idx, text in enumerate(texts):
            for line_idx, line in enumerate(text.lower().split(b"\n")):
                key = line.strip()
                if (
                    len(key) >= 4 * min_chars
                    or len(key.decode(errors="replace")) >= min_chars
                ):
                    positions.append((text_idx, line_idx))
                    digests.append(xxhash.xxh3_128_digest(key))
        text, line = np.array(positions, np.int32).reshape(-1, 2).T
        key, fingerprint = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
        return cls(text, line, key, fingerprint)


@dataclass(frozen=True)
class LineIndex:
    """An index of repeated lines in ``n_shards`` shards, with ``files`` for the non-empty ones."""

    folder: ArrayStore
    files: dict[int, str]
    n_shards: int

    def look_up(
        self, keys: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's document count and smallest document id, or zeros if not repeated."""
        counts, min_doc_ids = np.zeros((2, len(keys)), np.int64)
        order = np.argsort(keys % self.n_shards)
        shard_ids, starts = np.unique(keys[order] % self.n_shards, return_index=True)
        for shard_id, indices in zip(shard_ids.tolist(), np.split(order, starts[1:])):
            if shard_id in self.files:
                shard = self.folder.read(self.files[shard_id])
                perfect_hash = PerfectHash(shard["level_words"], shard["bitmap"])
                slots = perfect_hash.slots(
                    _slot_keys(keys[indices], fingerprints[indices]), shard["ranks"]
                )
                is_match = (slots >= 0) & (
                    shard["fingerprints"][slots] == fingerprints[indices]
                )
                counts[indices[is_match]] = shard["counts"][slots[is_match]]
                min_doc_ids[indices[is_match]] = shard["owners"][slots[is_match]]
        return counts, min_doc_ids


def _build_index(repeated_lines: DataFrame, keys_per_shard: int) -> LineIndex:
    store = create_temp_array_store(repeated_lines.sparkSession, "line-index")
    n_shards = max(1, -(-repeated_lines.count() // keys_per_shard))

    def write_shard(lines: pa.Table) -> pa.Table:
        return pa.table(
            {"shard": lines["shard"][:1], "file": [store.write(_build_shard(lines))]}
        )

    shards = repeated_lines.withColumn("shard", F.pmod("key", F.lit(n_shards))).groupBy(
        "shard"
    )
    with eager_shuffle_cleanup(repeated_lines.sparkSession):
        files = shards.applyInArrow(write_shard, "shard long, file string").collect()
    return LineIndex(store, dict(files), n_shards)


def _build_shard(lines: pa.Table) -> dict[str, np.ndarray]:
    """Build the perfect hash and slot-indexed value arrays for one shard of repeated lines."""
    keys = _slot_keys(lines["key"].to_numpy(), lines["fingerprint"].to_numpy())
    perfect_hash = PerfectHash.build(keys)
    _, order = np.unique(
        perfect_hash.slots(keys, perfect_hash.ranks()), return_index=True
    )
    by_slot = lines.take(order)
    return {
        **vars(perfect_hash),
        "ranks": perfect_hash.ranks(),
        "fingerprints": by_slot["fingerprint"].to_numpy(),
        "counts": by_slot["documents"]
        .to_numpy()
        .clip(max=(1 << 32) - 1)
        .astype(np.uint32),
        "owners": by_slot["owner"].to_numpy(),
    }


def _slot_keys(keys: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """XOR-fold the 128-bit hash to 64 bits, so lines that collide on ``key`` get separate slots."""
    return (keys ^ fingerprints).view(np.uint64)


def _compute_line_hashes(packed_docs: DataFrame, min_chars: int) -> DataFrame:
    def hash_lines(texts: list[bytes], _) -> dict:
        lines = LineHashes.of(texts, min_chars)
        return {"index": lines.text, **vars(lines)}

    schema = "key long, fingerprint long"
    return corpus.map_texts(
        packed_docs.select("doc", "text"), hash_lines, schema, keep=["doc"]
    )


def _count_document_frequency(lines: DataFrame) -> DataFrame:
    """Count documents per repeated hash. Both aggregations combine hot keys before the shuffle."""
    return (
        lines.distinct()
        .groupBy("key", "fingerprint")
        .agg(F.min("doc").alias("owner"), F.count("*").alias("documents"))
        .filter(F.col("documents") > 1)
    )


def _remove_lines(text: bytes, dropped: set[int]) -> bytes:
    if not dropped:
        return text
    return b"\n".join(
        line for n, line in enumerate(text.split(b"\n")) if n not in dropped
    )
