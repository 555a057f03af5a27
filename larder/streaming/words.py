"""Streaming word counts.

Counts are additive, so each micro-batch is aggregated independently and merged into a table. The
vocabulary never has to fit in a state store, and there is no watermark to drop late lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from larder.operators import words
from larder.sources import filesystem, schemas
from larder.sources.loads import LoadedTable
from larder.sources.scratch import cached
from larder.streaming.base import StreamJob, foreach_batch_idempotent

MAX_DELAY_HOURS = 48


class RunningWordCount(StreamJob):
    """Maintain word counts over all lines, including late lines and those without a timestamp."""

    input_schema = schemas.TEXT_LINES_SCHEMA
    SCHEMA = "word string, count bigint"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._counts = LoadedTable(
            spark, self.path("counts"), self.SCHEMA, _sum_word_counts, "word"
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        occurrences = words.tokenize(stream_df).withColumn("count", F.lit(1))
        return foreach_batch_idempotent(occurrences, self._counts.apply)

    def result(self) -> DataFrame:
        return self._counts.read()


class DailyTopWords(StreamJob):
    """Rank each day's top words, quarantining lines that are too late or lack a timestamp.

    Lateness is the delay between a line's event time and its arrival time, so it is independent
    of batch boundaries. Counts are partitioned by day and each batch re-ranks only the affected
    days, so its cost does not grow with the history.
    """

    input_schema = schemas.TEXT_LINES_SCHEMA
    REPORT = "day date, position int, word string, count bigint, version bigint"

    def __init__(self, spark: SparkSession, job_dir: str, top: int = words.TOP_WORDS):
        super().__init__(spark, job_dir)
        self._top = top
        self._report = LoadedTable(
            spark, self.path("top_words"), self.REPORT, _get_latest_per_day, "day"
        )
        self._set_aside = LoadedTable(spark, self.path("set_aside"), self.input_schema)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return foreach_batch_idempotent(stream_df, self._add)

    def result(self) -> DataFrame:
        return self._report.read().drop("version")

    def set_aside(self) -> DataFrame:
        return self._set_aside.read()

    def _add(self, load_id: str, batch_df: DataFrame) -> bool:
        if self._report.has(load_id):
            return False
        deadline = F.col("written_at") + F.expr(f"INTERVAL {MAX_DELAY_HOURS} HOURS")
        is_on_time = (F.col("received_at") <= deadline).eqNullSafe(True)
        self._set_aside.apply(load_id, batch_df.filter(~is_on_time))

        on_time_df = batch_df.filter(is_on_time).withColumn(
            "day", F.col("written_at").cast("date")
        )
        with cached(words.count_words(on_time_df, by=["day"])) as counts:
            days = [day for (day,) in counts.select("day").distinct().collect()]
            # With dynamic partition overwrite, a replayed batch replaces only its own partitions.
            counts.withColumn("load", F.lit(load_id)).hint(
                "rebalance", "day"
            ).write.option("partitionOverwriteMode", "dynamic").parquet(
                self.path("counts"), mode="overwrite", partitionBy=["day", "load"]
            )

        totals = _sum_word_counts(
            self._stored_counts(days) if days else counts.limit(0), "day"
        )
        ranking = words.top_words_per_group(totals, ["day"], self._top)
        version = F.lit(self._report.load_count())
        return self._report.apply(load_id, ranking.withColumn("version", version))

    def _stored_counts(self, days: list) -> DataFrame:
        base_path = self.path("counts")
        reader = self.spark.read.schema(
            "word string, count bigint, day date, load string"
        )
        paths = [filesystem.join(base_path, f"day={day}") for day in days]
        return reader.option("basePath", base_path).parquet(*paths)


def _sum_word_counts(counts: DataFrame, *by: str) -> DataFrame:
    return counts.groupBy(*by, "word").agg(F.sum("count").alias("count"))


def _get_latest_per_day(reports: DataFrame) -> DataFrame:
    max_version = F.max("version").over(Window.partitionBy("day"))
    return (
        reports.withColumn("latest", max_version)
        .filter("version = latest")
        .drop("latest")
    )
