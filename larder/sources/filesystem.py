"""Lightweight metadata operations for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def join(directory: str, *names: str) -> str:
    return "/".join([str(directory).rstrip("/"), *names])


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def count_matches(spark: SparkSession, pattern: str) -> int:
    fs, hadoop_path = resolve_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to fetch them in one Py4J call instead of several per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()
