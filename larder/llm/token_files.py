"""Store a corpus as token ids, in compressed bit or byte planes with a chunk index.

Neighbouring ids are more similar at a given bit position than as whole values, so each block is
transposed into planes that are compressed separately. A store is a directory with two tables:

* ``chunks/`` has one row per batch of complete documents: their ids and lengths, and the zstandard
  frames of each block in plane order. Parquet is only used as a container, so that Spark handles
  file commits, task retries and file system access.
* ``index/`` has one small row per chunk: its document range and its ``start`` offset in the global
  token stream. It is written last, so its presence marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.llm import corpus
from larder.llm.storage import eager_shuffle_cleanup
from larder.llm.tokenizer import Encoder
from larder.sources.filesystem import join

IDS_PER_BLOCK = 1 << 16
ROW_GROUP_BYTES = 16 << 20

_CHUNK_SCHEMA = (
    "shard int, shard_offset long, n_ids long, first_doc long, last_doc long, docs array<long>, "
    "lengths array<long>, id_bits int, plane_bits int, n_bytes long, planes array<binary>"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    plane_bits: int = 8,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Tokenize each text, append ``end_id`` and write the token ids in ascending ``doc_id`` order.

    ``plane_bits`` is 8 for byte planes or 1 for bit planes. ``path`` must not already contain a
    store. Texts are never truncated, and empty input produces an empty store. A null or empty text
    is stored as just ``end_id``. Duplicate rows are preserved. Rows with the same id are ordered by
    text hash, and null ids sort last. Other columns are not stored.
    """
    if plane_bits not in (1, 8) or block_ids < 8 or block_ids % 8:
        raise ValueError(
            "plane_bits must be 1 or 8, and block_ids a positive multiple of 8"
        )
    spark = docs.sparkSession
    encoder = Encoder.shared(spark, tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        end_token = np.array([end_id], np.uint32)
        for sub_batch in (
            sub_batch for batch in batches for sub_batch in corpus.slice_batch(batch)
        ):
            encoded = encoder.value.encode(corpus.to_utf8_bytes(sub_batch["text"]))
            ids = np.concatenate(
                [segment for tokens in encoded for segment in (tokens, end_token)]
            )
            id_bits = -(-max(int(ids.max()).bit_length(), 1) // plane_bits) * plane_bits
            planes = compress(ids, id_bits, plane_bits, block_ids)
            doc_ids = sub_batch["doc"].to_pylist()
            chunk = {
                "shard": TaskContext.get().partitionId(),
                "shard_offset": offset,
                "n_ids": len(ids),
                "first_doc": doc_ids[0],
                "last_doc": doc_ids[-1],
                "docs": doc_ids,
                "lengths": [len(tokens) + 1 for tokens in encoded],
                "id_bits": id_bits,
                "plane_bits": plane_bits,
                "n_bytes": sum(map(len, planes)),
                "planes": planes,
            }
            yield pa.RecordBatch.from_pylist([chunk], schema)
            offset += len(ids)

    # The last range key is a salt that lets otherwise identical rows spread across partitions.
    rows = corpus.pack_documents(docs).select(
        *corpus.KEY_COLUMNS, corpus.text_or_empty().alias("text")
    )
    sorted_rows = (
        rows.withColumn("copy", F.spark_partition_id())
        .repartitionByRange(*corpus.KEY_COLUMNS, "copy")
        .sortWithinPartitions(*corpus.KEY_COLUMNS)
    )
    options = {
        "compression": "none",
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 1,
        "parquet.enable.dictionary": False,
    }
    chunks = sorted_rows.select("doc", "text").mapInArrow(encode_chunks, _CHUNK_SCHEMA)
    with eager_shuffle_cleanup(spark):
        chunks.write.options(**options).parquet(join(path, "chunks"))
    _build_chunk_index(_read_chunks(spark, path)).write.parquet(join(path, "index"))


def read_token_files(
    spark: SparkSession,
    path: str,
    doc_range: tuple[int, int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, token stream offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is an array, or little-endian uint32 bytes if ``as_bytes`` is set. If an inclusive
    ``doc_range`` is given, only the chunks that overlap it are decompressed.
    """
    min_id, max_id = doc_range or (-corpus.NULL_ID - 1, corpus.NULL_ID)
    overlaps_range = (F.col("last_doc") >= min_id) & (F.col("first_doc") <= max_id)
    # There is one shard per write partition, so this table is small enough to broadcast.
    shards = (
        spark.read.parquet(join(path, "index"))
        .where(overlaps_range)
        .select("shard", F.expr("start - shard_offset").alias("shard_start"))
        .distinct()
    )

    def decode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                [chunk] = batch.slice(row_index, 1).to_pylist()
                ids = decompress(
                    *(chunk[k] for k in ("planes", "n_ids", "id_bits", "plane_bits"))
                )
                bounds = np.cumsum([0, *chunk["lengths"]])
                if as_bytes:
                    doc_tokens = pa.array(
                        [tokens.tobytes() for tokens in np.split(ids, bounds[1:-1])]
                    )
                else:
                    doc_tokens = pa.ListArray.from_arrays(bounds, ids.view(np.int32))
                starts = chunk["shard_start"] + chunk["shard_offset"] + bounds[:-1]
                arrays = [chunk["docs"], starts, chunk["lengths"], doc_tokens]
                yield pa.record_batch(arrays, ["doc", "start", "n_tokens", "ids"])

    schema = f"doc long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return (
        _read_chunks(spark, path)
        .where(overlaps_range)
        .join(F.broadcast(shards), "shard")
        .mapInArrow(decode_chunks, schema)
        .where(F.col("doc").between(min_id, max_id))
        .select(
            corpus.restore_doc_id("doc").alias("doc_id"), "start", "n_tokens", "ids"
        )
    )


def compress(
    ids: np.ndarray, id_bits: int, plane_bits: int, block_ids: int
) -> list[bytes]:
    """Compress each plane of each block into a zstandard frame, least significant plane first."""
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    frames = []
    for start in range(0, len(ids), block_ids):
        for shift in range(0, id_bits, plane_bits):
            plane = (ids[start : start + block_ids] >> shift).astype(np.uint8)
            frames.append(
                compressor.compress(
                    np.packbits(plane & 1) if plane_bits == 1 else plane
                )
            )
    return frames


def decompress(
    frames: list[bytes], n_ids: int, id_bits: int, plane_bits: int
) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    ids = np.zeros(n_ids, "<u4")
    n_planes = id_bits // plane_bits
    for plane_index in range(n_planes):
        blocks = b"".join(map(decompressor.decompress, frames[plane_index::n_planes]))
        plane = np.frombuffer(blocks, np.uint8)
        plane = np.unpackbits(plane, count=n_ids) if plane_bits == 1 else plane
        ids |= plane.astype(np.uint32) << plane_index * plane_bits
    return ids


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_CHUNK_SCHEMA).parquet(join(path, "chunks"))


def _build_chunk_index(chunks: DataFrame) -> DataFrame:
    """Build the chunk index, using a running sum over shards rather than chunks or documents."""
    shard_totals = chunks.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    shard_start = F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    return chunks.join(
        F.broadcast(shard_totals.withColumn("before", shard_start)), "shard"
    ).select(
        "shard",
        "shard_offset",
        F.expr("before + shard_offset").alias("start"),
        "n_ids",
        "n_bytes",
        "first_doc",
        "last_doc",
    )
