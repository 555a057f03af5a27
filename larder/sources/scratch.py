"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from larder.sources import filesystem
from larder.sources.tables import write_table

CHECKPOINT_DIR = "spark.checkpoint.dir"

_step_dir: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    Only local sessions may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="larder-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return filesystem.join(
        get_shared_dir(spark), "larder", f"{purpose}-{uuid.uuid4().hex}"
    )


def new_step_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path that is cleaned up when the current ``step``, if any, exits."""
    parent_dir = _step_dir.get() or filesystem.join(get_shared_dir(spark), "larder")
    return filesystem.join(parent_dir, f"{purpose}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate eagerly and truncate lineage, using a reliable checkpoint or, in a step, Parquet."""
    if _step_dir.get():
        return write_table(rows, new_step_path(rows.sparkSession, "rows"))
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique path in the shared directory and delete it recursively on exit."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        fs, hadoop_path = filesystem.resolve_path(spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def step(spark: SparkSession) -> Iterator[None]:
    """Scope one step of a longer job, deleting everything it materialized on exit."""
    with scratch_folder(spark, "step") as path:
        token = _step_dir.set(path)
        try:
            yield
        finally:
            _step_dir.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the block and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def stashed(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame as Parquet in its own scratch directory, deleted on exit."""
    with scratch_folder(rows.sparkSession, "stash") as path:
        yield write_table(rows, path)
