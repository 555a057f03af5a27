"""Shared streaming logic: reading input files, starting queries and writing exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from larder.sources import filesystem

# State such as the IDs of all previously seen updates can exceed the heap, so default to the
# disk-backed RocksDB store unless the session configures another provider.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for streaming jobs that process Parquet files arriving in an input directory.

    A job can be stopped at any time. A new instance with the same job directory resumes from
    the checkpoint without data loss or duplicates.
    """

    input_schema: str

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = str(job_dir)

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer that processes the input stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last completed micro-batch."""

    def start(
        self,
        input_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``1 minute``) or availableNow."""
        reader = self.spark.readStream.schema(self.input_schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(reader.parquet(str(input_dir))).trigger(**trigger)
        with _temporary_conf_defaults(self.spark, STATE_STORE_DEFAULTS):
            return writer.option("checkpointLocation", self.path("checkpoint")).start()

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Process all available input, then stop."""
        self.start(input_dir, files_per_batch=files_per_batch).awaitTermination()

    def path(self, name: str) -> str:
        return filesystem.join(self.folder, name)


def foreach_batch_idempotent(
    df: DataFrame, apply_batch: Callable[[str, DataFrame], bool]
) -> DataStreamWriter:
    """Pass each micro-batch to ``apply_batch`` with a load ID that is stable across replays.

    ``apply_batch`` returns False without reading the batch if the load was already applied.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not apply_batch(f"batch-{batch_id}", batch_df):
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("overwrite").save()

    return df.writeStream.foreachBatch(process_batch)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
