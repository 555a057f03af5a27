"""Streaming ingestion of product export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from larder.operators import exports
from larder.operators.cleaning import clean
from larder.operators.quality import rejected_rows
from larder.sources import schemas
from larder.sources.loads import LoadedTable
from larder.sources.scratch import cached, step
from larder.sources.tables import filter_by_keys
from larder.streaming.base import StreamJob, foreach_batch_idempotent


class ExportIngest(StreamJob):
    """Appends the valid rows of each export file to a table and quarantines the rest.

    The stream has one row per file, emitted once all of the file's lines are in the table at
    ``lines_path``, so a file is never split across micro-batches. Each batch reads only its own
    files' lines, which skips most of the table if it is sorted by file ID.
    """

    input_schema = schemas.EXPORT_FILES_SCHEMA

    PRODUCTS = (
        "file_id bigint, line_no bigint, product_name string, brands string, "
        f"{schemas.build_feature_fields_ddl('double')}"
    )
    REJECTED_ROWS = (
        "file_id bigint, line_no bigint, line string, "
        "feature string, reason string, raw_value string, bad_features int"
    )
    REFUSED_FILES = f"{schemas.EXPORT_FILES_SCHEMA}, missing_columns string"

    def __init__(self, spark: SparkSession, job_dir: str, lines_path: str):
        super().__init__(spark, job_dir)
        self._lines_path = str(lines_path)
        self._products = LoadedTable(spark, self.path("products"), self.PRODUCTS)
        self._rejected = LoadedTable(
            spark, self.path("rejected_rows"), self.REJECTED_ROWS
        )
        self._refused = LoadedTable(
            spark, self.path("refused_files"), self.REFUSED_FILES
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return foreach_batch_idempotent(stream_df, self._add)

    def result(self) -> DataFrame:
        return self._products.read()

    def rejected_rows(self) -> DataFrame:
        return self._rejected.read()

    def refused_files(self) -> DataFrame:
        return self._refused.read()

    def _add(self, load_id: str, files_df: DataFrame) -> bool:
        all_lines_df = self.spark.read.schema(schemas.EXPORT_LINES_SCHEMA).parquet(
            self._lines_path
        )
        batch_lines_df = filter_by_keys(all_lines_df, files_df, "file_id")
        with step(self.spark):
            layouts_df = exports.parse_file_headers(files_df, batch_lines_df)
            self._refused.apply(load_id, exports.refused_files(layouts_df))
            with cached(
                exports.parse_export_rows(layouts_df, batch_lines_df)
            ) as parsed_df:
                self._rejected.apply(
                    load_id, rejected_rows(parsed_df, ["file_id", "line_no", "line"])
                )
                return self._products.apply(load_id, clean(parsed_df))
