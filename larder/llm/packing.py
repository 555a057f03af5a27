"""Pack documents into training sequences with best-fit bin packing, separating related documents.

Documents are split only when they exceed the sequence length (Ding et al., ICML 2024). The pieces
are hash-partitioned into small shards, which avoids skew from a hot source or a large duplicate
cluster, and each shard is packed independently. Texts are tokenized once, and their token ids are
shuffled once.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.names import column
from larder.llm import corpus, simhash
from larder.llm.corpus import KEY_COLUMNS
from larder.llm.storage import materialize
from larder.llm.tokenizer import Encoder, RankEncoder

PIECES_PER_SHARD = 4096
ENCODE_SLICE_BYTES = 4 << 20

_PIECE_COLUMNS = ["doc_id", "piece", "token_start", "n_tokens", "source", "cluster_id"]
_PIECE_KEY_COLUMNS = [*KEY_COLUMNS, "piece", "repeat"]
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, token_ids array<int>, doc_ids array<long>, "
    "pieces array<struct<offset: long, doc_id: long, piece: int, token_start: long, "
    "n_tokens: long, source: string, cluster_id: long>>"
)


def pack_sequences(
    docs: DataFrame,
    end_id: int,
    capacity: int = 2048,
    max_per_source: int = 2,
    near_copies: bool = True,
    tokenizer_path: str | None = None,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack every token into training sequences exactly once, with ``end_id`` after each document.

    Each row has ``sequence_id``, ``n_tokens``, unpadded ``token_ids``, and its ``pieces`` and their
    ``doc_ids``, ordered by offset. See ``pack_best_fit`` for the piece fields and constraints.
    Clusters are SimHash groups, or groups of exact duplicates if ``near_copies`` is false, which
    saves a pass when near-duplicates have already been removed.

    A null or empty text produces only the end token, and long texts are split into as many pieces
    as needed. Null sources never conflict, null ids stay null, and duplicate rows are each packed.
    Other columns are ignored, and empty input produces no sequences. The result is independent of
    input partitioning.
    """
    _validate_packing_limits(capacity, max_per_source)
    keyed_docs = corpus.pack_documents(docs).withColumn(
        "source", F.col("row.source").cast("string")
    )
    # Treat rows that differ only by source as distinct documents.
    version_with_source = F.xxhash64("version", "source")
    keyed_docs = keyed_docs.withColumns(
        {"cluster_id": F.col("version"), "version": version_with_source}
    )
    encoder = RankEncoder.shared(docs.sparkSession, tokenizer_path)
    token_dtype = np.min_scalar_type(
        max(encoder.value.largest_id(), end_id)
    ).newbyteorder("<")
    tokens = materialize(
        _tokenize_into_pieces(
            keyed_docs, encoder, np.array([end_id], token_dtype), capacity
        ),
        "token-pieces",
    )

    pieces = tokens.groupBy(*KEY_COLUMNS, "piece", "cluster_id").count()
    if near_copies:
        groups = simhash.find_group_representatives(
            keyed_docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
        )
        clusters = groups.select(
            *KEY_COLUMNS, F.xxhash64("leader").alias("cluster_id")
        ).dropDuplicates(KEY_COLUMNS)
        pieces = pieces.drop("cluster_id").join(clusters, KEY_COLUMNS)
    # Salt duplicate rows with an occurrence number so they can hash to different shards.
    pieces = materialize(
        pieces.withColumn("repeat", F.explode(F.sequence(F.lit(1), "count"))), "pieces"
    )
    n_pieces, max_repeats = pieces.agg(F.count("*"), F.max("count")).first()
    n_shards = max(1, -(-n_pieces // pieces_per_shard))

    tokens = tokens.drop("cluster_id").withColumn("repeat", F.lit(1).cast("long"))
    if n_pieces and max_repeats > 1:
        duplicates = pieces.filter("count > 1").select(*_PIECE_KEY_COLUMNS)
        join_keys = [*KEY_COLUMNS, "piece"]
        duplicate_tokens = tokens.drop("repeat").join(
            duplicates.filter("repeat = 1"), join_keys, "semi"
        )
        salted_tokens = materialize(
            duplicate_tokens.dropDuplicates(join_keys), "repeated-pieces"
        ).join(duplicates, join_keys)
        tokens = corpus.without(tokens, duplicates.filter("repeat = 1")).unionByName(
            salted_tokens
        )

    def build_sequences(token_table: pa.Table, piece_metadata: pa.Table) -> pa.Table:
        sort_keys = [(name, "ascending") for name in _PIECE_KEY_COLUMNS]
        cluster_ids = piece_metadata.sort_by(sort_keys)["cluster_id"]
        shard = token_table.sort_by(sort_keys).append_column("cluster_id", cluster_ids)
        return _assemble_sequences(
            _pack_shard(shard, capacity, max_per_source, n_shards), token_dtype
        )

    shard_id = F.pmod(F.xxhash64(*_PIECE_KEY_COLUMNS), F.lit(n_shards))
    left, right = (
        df.withColumn("shard", shard_id).groupBy("shard") for df in (tokens, pieces)
    )
    return left.cogroup(right).applyInArrow(build_sequences, _SEQUENCE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Count the tokens in each document, as input for ``pack_best_fit``.

    Returns ``doc_id``, ``source``, ``n_tokens`` (including one end token) and a ``cluster_id``
    shared by exact duplicates. A null or empty text counts only the end token.
    """
    encoder = Encoder.shared(docs.sparkSession, tokenizer_path)

    def count_batch_tokens(texts: list[bytes], _) -> dict:
        return {"n_tokens": [len(ids) + 1 for ids in encoder.value.encode(texts)]}

    cluster_id = F.xxhash64(corpus.text_or_empty()).alias("cluster_id")
    docs_with_cluster = docs.select("doc_id", "source", cluster_id, "text")
    return corpus.map_texts(
        docs_with_cluster,
        count_batch_tokens,
        "n_tokens long",
        keep=["doc_id", "source", "cluster_id"],
    )


def pack_best_fit(
    token_counts: DataFrame,
    capacity: int = 2048,
    max_per_source: int = 2,
    cluster: str = "cluster_id",
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each token of (``doc_id``, ``n_tokens``, ``source``, ``cluster``) rows to a sequence.

    Returns one row per piece: ``sequence_id``, ``offset`` within the sequence, ``doc_id``,
    ``piece`` (zero-based), ``token_start`` within the document, ``n_tokens``, ``source`` and
    ``cluster_id``. A sequence holds at most ``capacity`` tokens, ``max_per_source`` pieces per
    source and one piece per duplicate cluster. Sequence ids are unique and deterministic, but not
    consecutive.

    Null sources and clusters never conflict. Rows with a null or non-positive token count are
    dropped. Duplicate rows are each packed. Ties in piece length are broken by document id.
    """
    _validate_packing_limits(capacity, max_per_source)
    total_tokens = F.col("n_tokens").cast("long").alias("total")
    token_counts = token_counts.select(
        "doc_id", total_tokens, "source", column(cluster).alias("cluster_id")
    )
    # Salt duplicate rows with an occurrence number so they can hash to different shards.
    row_counts = token_counts.filter("total > 0").groupBy(*token_counts.columns).count()
    token_starts = F.sequence(F.lit(0), F.col("total") - 1, F.lit(capacity))
    pieces = (
        row_counts.withColumn("repeat", F.explode(F.sequence(F.lit(1), "count")))
        .select("*", F.posexplode(token_starts).alias("piece", "token_start"))
        .withColumn(
            "n_tokens", F.least(F.col("total") - F.col("token_start"), F.lit(capacity))
        )
    )
    pieces = materialize(pieces.select(*_PIECE_COLUMNS, "repeat"), "pieces")
    n_shards = max(1, -(-pieces.count() // pieces_per_shard))
    shard_id = F.pmod(F.xxhash64(*_PIECE_COLUMNS, "repeat"), F.lit(n_shards))

    def pack_shard(table: pa.Table) -> pa.Table:
        packed = _pack_shard(table, capacity, max_per_source, n_shards)
        return packed.select(["sequence_id", "offset", *_PIECE_COLUMNS])

    placeholder_cols = (
        F.lit(0).cast("long").alias(name) for name in ("sequence_id", "offset")
    )
    schema = pieces.select(*placeholder_cols, *_PIECE_COLUMNS).schema
    return (
        pieces.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def _validate_packing_limits(capacity: int, max_per_source: int) -> None:
    if capacity < 1 or max_per_source < 1:
        raise ValueError("capacity and max_per_source must be at least 1")


def _tokenize_into_pieces(
    keyed_docs: DataFrame, encoder: corpus.Shared, end_token: np.ndarray, capacity: int
) -> DataFrame:
    """Return one row per piece of each text, with ``ids`` serialized in ``end_token``'s dtype."""
    max_piece_bytes = end_token.itemsize * capacity

    def tokenize_and_split(texts: list[bytes], _) -> dict:
        encoded = [
            b"".join([ids.astype(end_token.dtype), end_token])
            for ids in encoder.value.encode(texts)
        ]
        pieces = (
            (text_idx, piece_idx, ids[start : start + max_piece_bytes])
            for text_idx, ids in enumerate(encoded)
            for piece_idx, start in enumerate(range(0, len(ids), max_piece_bytes))
        )
        return dict(zip(("index", "piece", "ids"), zip(*pieces)))

    passthrough_cols = [*KEY_COLUMNS, "source", "cluster_id"]
    texts = keyed_docs.select(*passthrough_cols, "text")
    result_schema = "piece int, ids binary"
    return corpus.map_texts(
        texts,
        tokenize_and_split,
        result_schema,
        passthrough_cols,
        slice_bytes=ENCODE_SLICE_BYTES,
    ).select(
        "*",
        corpus.restore_doc_id("doc").alias("doc_id"),
        (F.col("piece").cast("long") * capacity).alias("token_start"),
        F.expr(f"length(ids) div {end_token.itemsize}").alias("n_tokens"),
    )


def _pack_shard(
    shard: pa.Table, capacity: int, max_per_source: int, n_shards: int
) -> pa.Table:
    """Sort a shard's pieces longest first and assign each a ``sequence_id`` and ``offset``."""
    tiebreakers = (
        (name, "ascending")
        for name in _PIECE_COLUMNS
        if shard[name].null_count < len(shard)
    )
    shard = shard.sort_by([("n_tokens", "descending"), *tiebreakers])
    lengths, sources, clusters = (
        shard[name].to_pylist() for name in _PIECE_COLUMNS[-3:]
    )
    bin_ids, offsets = best_fit(lengths, sources, clusters, capacity, max_per_source)
    sequence_ids = np.array(bin_ids, np.int64) * n_shards + shard["shard"].to_numpy()
    packed = shard.append_column("offset", pa.array(offsets, pa.int64()))
    return packed.append_column("sequence_id", pa.array(sequence_ids))


def _assemble_sequences(packed: pa.Table, token_dtype: np.dtype) -> pa.Table:
    """Combine packed pieces and their token ``ids`` into one row per sequence."""
    packed = packed.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
    sequence_starts = (
        pc.indices_nonzero(pc.equal(packed["offset"], 0)).to_numpy().astype(np.int64)
    )
    piece_offsets = np.append(sequence_starts, len(packed))
    token_offsets = np.append(0, np.cumsum(packed["n_tokens"].to_numpy()))[
        piece_offsets
    ]
    token_ids = np.frombuffer(b"".join(packed["ids"].to_pylist()), token_dtype).astype(
        np.int32
    )
    pieces = (
        packed.select(["offset", *_PIECE_COLUMNS]).to_struct_array().combine_chunks()
    )
    return pa.table(
        {
            "sequence_id": packed["sequence_id"].take(sequence_starts),
            "n_tokens": np.diff(token_offsets),
            "token_ids": pa.ListArray.from_arrays(token_offsets, token_ids),
            "doc_ids": pa.ListArray.from_arrays(piece_offsets, pieces.field("doc_id")),
            "pieces": pa.ListArray.from_arrays(piece_offsets, pieces),
        }
    )


@dataclass
class Bin:
    """Bin state. ``closed`` is a bitmask of sources at their limit and clusters already present."""

    closed: int = 0
    sources: Counter = field(default_factory=Counter)


def best_fit(
    lengths: Sequence[int],
    sources: Sequence,
    clusters: Sequence,
    capacity: int,
    max_per_source: int,
) -> tuple[list[int], list[int]]:
    """Assign each piece, in order, to the tightest compatible bin. Return bin ids and offsets."""
    source_bits = _assign_conflict_bits(sources, 0)
    cluster_bits = _assign_conflict_bits(clusters, len(source_bits))
    bins: list[Bin] = []
    bins_by_residual: list[tuple[int, int]] = []
    bin_ids, offsets = [], []
    for length, source, cluster in zip(lengths, sources, clusters):
        source_bit = source_bits.get(source, 0)
        cluster_bit = cluster_bits.get(cluster, 0)
        conflict_mask = source_bit | cluster_bit
        for idx in range(
            bisect_left(bins_by_residual, (length, 0)), len(bins_by_residual)
        ):
            if not bins[bins_by_residual[idx][1]].closed & conflict_mask:
                residual, bin_id = bins_by_residual.pop(idx)
                break
        else:
            residual, bin_id = capacity, len(bins)
            bins.append(Bin())
        target_bin = bins[bin_id]
        target_bin.sources[source] += 1
        target_bin.closed |= (
            conflict_mask
            if target_bin.sources[source] >= max_per_source
            else cluster_bit
        )
        if residual > length:
            insort(bins_by_residual, (residual - length, bin_id))
        bin_ids.append(bin_id)
        offsets.append(capacity - residual)
    return bin_ids, offsets


def _assign_conflict_bits(values: Sequence, start_bit: int) -> dict:
    """Assign a bit to each non-null value shared by multiple pieces, as only those can conflict."""
    shared_values = [
        value
        for value, count in Counter(values).items()
        if value is not None and count > 1
    ]
    return {
        value: 1 << position for position, value in enumerate(shared_values, start_bit)
    }
