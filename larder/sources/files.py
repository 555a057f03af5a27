"""Readers and writers for text, delimited and JSON files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text into a ``value`` column, one row per line."""
    return spark.read.text(str(path))


def read_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    sep: str = "\t",
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read delimited files that share a header, with all columns as strings.

    Empty and missing fields become null, and extra fields are dropped. ``multiline``
    allows line breaks inside quoted fields, but makes the files non-splittable.
    """
    paths = list(path) if isinstance(path, (list, tuple)) else str(path)
    return spark.read.csv(paths, sep=sep, header=True, multiLine=multiline)


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Overwrite ``path`` with delimited files, including a header and preserving whitespace."""
    df.write.csv(
        str(path),
        mode="overwrite",
        sep=sep,
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_report(df: DataFrame, path: str, order_by: list[str]) -> DataFrame:
    """Write a small report (a few rows per cluster) as one sorted CSV file and read it back."""
    write_delimited(df.repartition(1).sortWithinPartitions(*order_by), path)
    reader = df.sparkSession.read.schema(df.schema)
    # Without a distinct nullValue, the reader also parses quoted empty strings as null.
    return reader.csv(str(path), header=True, multiLine=True, nullValue="\0").orderBy(
        *order_by
    )


def write_record(df: DataFrame, path: str) -> DataFrame:
    """Write a record as one JSON file, overwriting any existing output, and read it back."""
    df.coalesce(1).write.json(str(path), mode="overwrite", ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(str(path))
