"""Internal document representation and helpers shared by all corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.functions.names import column, columns

# Composite key that identifies a document even when ids are null or duplicated.
KEY_COLUMNS = ["doc", "version"]
NULL_ID = (1 << 63) - 1

# Target bytes of text per slice processed in Python. Larger documents are not split.
SLICE_BYTES = 1 << 20

# Broadcast up to this many keys (16 bytes each) to avoid shuffling document text.
MAX_BROADCAST_KEYS = 1_000_000


def pack_documents(docs: DataFrame) -> DataFrame:
    """Return each document's ``KEY_COLUMNS`` and ``text``, with other columns in a ``row`` struct."""
    other_cols = [name for name in docs.columns if name.lower() != "text"]
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc"),
        F.xxhash64(text_or_empty()).alias("version"),
        F.col("text").cast("string").alias("text"),
        F.struct(*columns(other_cols)).alias("row"),
    )


def unpack_documents(
    rows: DataFrame, docs: DataFrame, result_cols: Sequence[str] = ()
) -> DataFrame:
    """Restore the columns of ``docs`` from packed rows, followed by ``result_cols``."""
    replaced_cols = {name.lower() for name in result_cols}
    original_cols = [
        (
            F.col("text") if name.lower() == "text" else F.col("row").getField(name)
        ).alias(name)
        for name in docs.columns
        if name.lower() not in replaced_cols
    ]
    return rows.select(*original_cols, *result_cols)


def without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join on ``KEY_COLUMNS``. Materialize ``keys`` first: it is counted to pick a join strategy."""
    return rows.join(
        _broadcast_if_small(keys.select(*KEY_COLUMNS)), KEY_COLUMNS, "anti"
    )


def only(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join on ``KEY_COLUMNS``, returning the complement of ``without``."""
    return rows.join(
        _broadcast_if_small(keys.select(*KEY_COLUMNS)), KEY_COLUMNS, "semi"
    )


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(column(name).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def restore_doc_id(doc: Column | str) -> Column:
    """Convert ``doc`` back to ``doc_id``, mapping the ``NULL_ID`` sentinel to null."""
    return F.nullif(doc, F.lit(NULL_ID))


def map_texts(
    rows: DataFrame,
    func: Callable[[list[bytes], pa.RecordBatch], Mapping[str, Iterable]],
    result_ddl: str,
    keep: Sequence[str] = (),
    text: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func(texts, batch)`` to slices of about ``slice_bytes`` of UTF-8 text.

    ``func`` must return the columns declared in ``result_ddl``, with one value per text. To emit a
    different number of rows, it must also return ``"index"``, which maps each output row to the
    position of its input text. Columns in ``keep`` are passed through from the input.
    """
    result_schema = StructType.fromDDL(result_ddl)
    output_schema = StructType([*(rows.schema[name] for name in keep), *result_schema])
    arrow_fields = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_batch(batch, text, slice_bytes):
                values = func(to_utf8_bytes(batch_slice[text]), batch_slice)
                passthrough = batch_slice.select(list(keep))
                if "index" in values:
                    passthrough = passthrough.take(
                        pa.array(values["index"], pa.int64())
                    )
                arrays = [
                    _to_arrow(values[field.name], field.type) for field in arrow_fields
                ]
                yield pa.RecordBatch.from_arrays(
                    [*passthrough.columns, *arrays], output_schema.names
                )

    return rows.withColumn(text, text_or_empty(text)).mapInArrow(
        process_batches, output_schema
    )


def slice_batch(
    batch: pa.RecordBatch, text: str = "text", slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of about ``slice_bytes`` of text. Texts must be non-null."""
    sizes = pc.binary_length(batch[text]).to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // slice_bytes, prepend=-1))
    for start, length in zip(starts, np.diff(starts, append=len(batch))):
        yield batch.slice(start, length)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def _to_arrow(values: Iterable, kind: pa.DataType) -> pa.Array:
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.array(values, kind)


class Shared:
    """A broadcast value that each Python worker deserializes once and caches across tasks.

    Unlike a plain broadcast, it includes class definitions, so executors don't need them installed.
    """

    def __init__(self, spark: SparkSession, value):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self):
        cache = self._broadcast.value
        if "packed" in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())
