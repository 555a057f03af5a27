"""NumPy array files on shared storage, read and written by tasks without involving the driver."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from larder.sources import filesystem
from larder.sources.scratch import new_step_path

# Read cache capacity per Python worker.
CACHE_BYTES = 512 << 20

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class ArrayStore:
    """A directory of Arrow files, each containing a few named arrays.

    On a mounted file system, files are memory-mapped, so pages are loaded on demand and shared by
    all workers on a host. Otherwise, files are downloaded in full through Arrow's client for that
    store. Each worker caches the first ``CACHE_BYTES`` of files and reopens the rest on every read.
    There is no eviction: readers scan all files sequentially, so an LRU cache would never hit.
    """

    def __init__(self, uri: str):
        self.uri = uri
        self._room = CACHE_BYTES
        self._kept: dict[str, dict[str, np.ndarray]] = {}

    def write(self, arrays: Mapping[str, np.ndarray]) -> str:
        """Write arrays to a new file and return its name. Names are unique, so a failed or
        duplicate task attempt cannot corrupt the output of a successful one."""
        name = f"{uuid.uuid4().hex}.arrow"
        row = {
            key: pa.LargeListArray.from_arrays([0, len(array)], array)
            for key, array in arrays.items()
        }
        arrow_fs, directory = self._open()
        with arrow_fs.open_output_stream(f"{directory}/{name}") as stream:
            with pa.ipc.new_file(stream, pa.table(row).schema) as writer:
                writer.write(pa.table(row))
        return name

    def read(self, name: str) -> dict[str, np.ndarray]:
        if name in self._kept:
            return self._kept[name]
        arrow_fs, directory = self._open()
        with arrow_fs.open_input_file(f"{directory}/{name}") as file:
            batch = pa.ipc.open_file(file).get_batch(0)
        arrays = {key: batch[key].values.to_numpy() for key in batch.column_names}
        if batch.nbytes <= self._room:
            self._kept[name], self._room = arrays, self._room - batch.nbytes
        return arrays

    def _open(self) -> tuple[fs.FileSystem, str]:
        scheme, _, path = self.uri.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(use_mmap=True), path
        return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{path}")


def create_temp_array_store(spark: SparkSession, purpose: str) -> ArrayStore:
    """Create an empty store that is deleted when the current job step ends."""
    uri = filesystem.qualify_path(spark, new_step_path(spark, purpose))
    hadoop_fs, directory = filesystem.resolve_path(spark, uri)
    hadoop_fs.mkdirs(directory)
    return ArrayStore(uri)
