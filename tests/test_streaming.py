"""Streaming jobs match the batch results after a restart that replays an uncommitted batch."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from larder.plans import cleaning_sql, inputs, inputs_sql, words_sql
from larder.streaming.exports import ExportIngest
from larder.streaming.kmeans import WeeklyKMeans
from larder.streaming.updates import (
    CurrentClusters,
    DailyClusterStats,
    RunningScaling,
    ScoredUpdates,
)
from larder.streaming.words import DailyTopWords, RunningWordCount
from tests import made_up, support
from tests.support import assert_same_rows


@pytest.fixture
def stream(spark, awkward, tmp_path, configure):
    """Stream a table through a job in two halves, replaying the first half after a restart."""
    configure("spark.sql.shuffle.partitions", 2)

    def run_with_replay(table: str, job_class, *job_args):
        input_dir = tmp_path / "inbox"
        job_dir = tmp_path / "job"
        input_dir.mkdir()
        source = pq.read_table(f"{awkward}/{table}.parquet").sort_by("received_at")
        pq.write_table(source[: len(source) // 2], input_dir / "first.parquet")
        job_class(spark, job_dir, *job_args).catch_up(input_dir)

        # Delete the batch's commit file to simulate a crash after the output was written.
        for name in ("0", ".0.crc"):
            (job_dir / "checkpoint" / "commits" / name).unlink(missing_ok=True)
        pq.write_table(source[len(source) // 2 :], input_dir / "second.parquet")
        pq.write_table(source[:0], input_dir / "third.parquet")
        job_class(spark, job_dir, *job_args).catch_up(input_dir, files_per_batch=1)
        return job_class(spark, job_dir, *job_args)

    return run_with_replay


@pytest.fixture
def model(spark, awkward):
    return inputs.current_model(spark, awkward)


@pytest.fixture
def sql(awkward):
    return lambda query: support.to_tuples(support.run_sql(awkward, query))


def test_running_word_counts(stream, sql):
    job = stream("text_lines", RunningWordCount)
    assert_same_rows(job.result().collect(), sql(words_sql.WORD_COUNTS))


def test_daily_top_words_quarantines_late_and_undated_lines(stream, sql):
    job = stream("text_lines", DailyTopWords)
    counts_by_day, quarantined_ids = {}, []
    words_expr = inputs_sql.words("value")
    lines = sql(
        f"SELECT line_id, written_at, received_at, {words_expr} FROM text_lines"
    )
    for line_id, written_at, received_at, words in lines:
        if written_at is None or received_at - written_at > timedelta(hours=48):
            quarantined_ids.append(line_id)
        else:
            counts_by_day.setdefault(written_at.date(), Counter()).update(words or [])
    expected = [
        (day, rank, *entry)
        for day, counts in counts_by_day.items()
        for rank, entry in enumerate(
            Counter(dict(sorted(counts.items()))).most_common(20), 1
        )
    ]
    assert_same_rows(job.result().collect(), expected)
    assert sorted(row.line_id for row in job.set_aside().collect()) == sorted(
        quarantined_ids
    )


def test_export_rows_are_ingested_or_quarantined_exactly_once(stream, sql, awkward):
    job = stream("export_files", ExportIngest, f"{awkward}/export_lines.parquet")
    rows_sql = f"({cleaning_sql.NUMBERED_EXPORT_ROWS})"
    ingested = job.result().collect()
    assert_same_rows(
        ingested, sql(f"SELECT * EXCLUDE (line_id) FROM {inputs_sql.clean(rows_sql)}")
    )
    processed_keys = [row[:2] for row in [*ingested, *job.rejected_rows().collect()]]
    assert_same_rows(processed_keys, sql(f"SELECT file_id, line_no FROM {rows_sql}"))
    preflight_rows = sql(cleaning_sql.EXPORT_PREFLIGHT)
    rejected = [
        (file_id, missing) for file_id, _, missing, *_ in preflight_rows if missing
    ]
    assert_same_rows(
        job.refused_files().select("file_id", "missing_columns").collect(), rejected
    )


def test_updates_are_scored_exactly_once(stream, sql, model):
    expected = sql(f"SELECT * EXCLUDE (modified_at) FROM {inputs_sql.SCORED_UPDATES}")
    assert_same_rows(
        stream("product_updates", ScoredUpdates, model).result().collect(), expected
    )


def test_latest_update_determines_current_cluster(stream, sql, model):
    updates = sql(f"FROM {inputs_sql.SCORED_UPDATES} ORDER BY modified_at, update_id")
    latest = {
        code: (status, id_, ts, cluster)
        for id_, code, ts, status, cluster, _ in updates
    }
    expected = [
        (code, *rest) for code, (status, *rest) in latest.items() if status != "deleted"
    ]
    result = stream("product_updates", CurrentClusters, model).result()
    assert_same_rows(support.to_tuples(result.toArrow()), expected)


def test_late_updates_are_aggregated_by_event_date(stream, sql, model):
    expected = sql(
        f"SELECT modified_at::DATE, cluster_id, count(*), {inputs_sql.MEANS}, avg(cost) "
        f"FROM {inputs_sql.assign_clusters(inputs_sql.CLEAN_UPDATES)} GROUP BY ALL"
    )
    job = stream("product_updates", DailyClusterStats, model)
    assert_same_rows(job.result().collect(), expected)


def test_running_scaling(stream, sql):
    moments = inputs_sql.feature_moments(inputs_sql.CLEAN_UPDATES)
    expected = sql(f"SELECT feature, row_count, mean, std FROM {moments}")
    assert_same_rows(
        stream("product_updates", RunningScaling).result().collect(), expected
    )


def test_weekly_centres_match_reference(stream, awkward, model):
    result = stream("product_updates", WeeklyKMeans, model).result()
    assert np.allclose(
        sorted(result.collect()), support.compute_weekly_centres(awkward, model)
    )


def test_weekly_centres_match_reference_when_every_batch_spans_all_weeks(
    spark, awkward, model, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 2)
    source = pq.read_table(f"{awkward}/product_updates.parquet")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for file_indices in ([0, 1], [2]):
        for i in file_indices:
            pq.write_table(
                source.take(np.arange(i, len(source), 3)), input_dir / f"{i}.parquet"
            )
        WeeklyKMeans(spark, tmp_path / "job", model).catch_up(
            input_dir, files_per_batch=1
        )
    result = WeeklyKMeans(spark, tmp_path / "job", model).result()
    assert np.allclose(
        sorted(result.collect()), support.compute_weekly_centres(awkward, model)
    )


def test_active_stream_processes_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = RunningWordCount(spark, tmp_path / "job")
    query = job.start(input_dir, every="1 second")
    try:
        for text in ["Tea tea", "tea milk"]:
            lines_df = made_up.frame(spark, "text_lines", [{"value": text}])
            lines_df.coalesce(1).write.parquet(str(input_dir), mode="append")
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(job.result().collect()) == [("milk", 1), ("tea", 3)]
