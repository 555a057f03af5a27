"""Tests for physical plans and for large-data and skew code paths, forced on small inputs."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from larder.operators import joins
from larder.operators.ranking import OrderedGroups
from larder.operators.rowwise import deduplicate_by_key
from larder.operators.words import count_word_pairs, count_words, rank_vocabulary
from larder.plans import (
    catalog,
    catalog_sql,
    cleaning,
    cleaning_sql,
    clusters,
    clusters_sql,
    features,
    inputs,
    words,
    words_sql,
)
from larder.sources.tables import read_table, repartition_small_input
from tests.support import assert_matches_sql


@pytest.fixture
def as_if_large(monkeypatch, configure):
    """Disable broadcast joins and partition coalescing, and lower the salting threshold."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the keys are 0 and another third are null."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 50 END")
    return spark.range(0, 900, numPartitions=12).withColumn("key", key)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, skewed, as_if_large, how
):
    lookup_df = spark.range(-1, 30).selectExpr(
        "nullif(id, -1) AS key", "id * 2 AS value"
    )
    joined_df = joins.join_lookup(skewed, lookup_df, ["key"], how)
    assert sorted(joined_df.collect()) == sorted(
        joins.join_on(skewed, lookup_df, ["key"], how).collect()
    )
    rows_with_partition_id = joined_df.withColumn(
        "task", F.spark_partition_id()
    ).collect()
    assert len({row.task for row in rows_with_partition_id if row.key == 0}) > 3


def test_small_input_is_repartitioned_only_within_size_range(
    spark, tmp_path, monkeypatch
):
    spark.range(1000, numPartitions=1).write.parquet(f"{tmp_path}/one file.parquet")
    df = read_table(spark, tmp_path, "one file")
    assert repartition_small_input(df) is df
    monkeypatch.setattr("larder.sources.tables.SPREAD_BYTES", range(100))
    assert repartition_small_input(df) is df
    monkeypatch.setattr("larder.sources.tables.SPREAD_BYTES", range(1 << 20))
    assert (
        repartition_small_input(df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_blockwise_running_sums_match_window_functions(skewed, as_if_large):
    groups = OrderedGroups(skewed, ["key"], [F.desc("id")])
    actual_df = (
        groups.add_previous("previous", F.col("id"))
        .add_running_sums(seen=F.col("id"))
        .rows
    )
    window = Window.partitionBy("key").orderBy(F.desc("id"))
    expected_df = skewed.select(
        "*",
        F.lag("id").over(window),
        F.sum("id").over(window),
        F.sum("id").over(Window.partitionBy("key")),
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


@pytest.mark.parametrize(
    "query, sql",
    [
        (words.word_frequencies, words_sql.RANKED_VOCABULARY),
        (words.word_pair_frequencies, words_sql.WORD_PAIR_COUNTS),
        (cleaning.delimited_scan, cleaning_sql.EXPORT_ROWS),
        (clusters.cluster_feature_quartiles, clusters_sql.CLUSTER_QUARTILES),
        (catalog.product_cluster_history, catalog_sql.CLUSTER_HISTORY),
        (catalog.incremental_cluster_stats, catalog_sql.CURRENT_CLUSTER_SUMMARY),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_large_data_code_paths_match_reference_sql(
    spark, awkward, as_if_large, query, sql
):
    assert_matches_sql(query(spark, awkward), awkward, sql)


def test_top_words_uses_partial_aggregation_and_avoids_global_sort(spark, sample):
    plan = get_physical_plan(words.top_words(spark, sample))
    assert "TakeOrderedAndProject" in plan and "partial_count" in plan
    assert plan.count("Exchange") == 1 and "ReadSchema: struct<value:string>" in plan


def test_word_pairs_use_partial_aggregation_and_single_shuffle_key(
    spark, sample, monkeypatch
):
    monkeypatch.setattr("larder.operators.words.materialize", lambda df: df)
    plan = get_physical_plan(words.word_pair_frequencies(spark, sample))
    assert re.search(
        r"Exchange hashpartitioning\([^,]+, \d+\).*\n.*partial_count", plan
    )


@pytest.mark.parametrize("tables", ["awkward", "copies", "empty"], indirect=True)
def test_word_pairs_match_reference_sql_when_most_words_are_rare(
    spark, tables, monkeypatch
):
    monkeypatch.setattr("larder.operators.words.COMMON_WORDS", 2)
    pairs_df = words.word_pair_frequencies(spark, tables)
    assert_matches_sql(pairs_df, tables, words_sql.WORD_PAIR_COUNTS)


def test_only_rare_word_pairs_are_reshuffled(spark, monkeypatch, configure):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr("larder.operators.words.COMMON_WORDS", 5)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lines_df = spark.range(200).selectExpr("concat('the w', id, ' end') AS value")
    pairs_df = count_word_pairs(lines_df)
    plan = get_physical_plan(pairs_df)
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1
    assert re.search(
        r"Exchange hashpartitioning(.*\n){1,2}.*Filter isnull\(total", plan
    )
    assert sorted(pairs_df.collect()) == sorted(
        [("the", f"w{n}", 1, 1 / 200) for n in range(200)]
        + [(f"w{n}", "end", 1, 1.0) for n in range(200)]
    )


def test_cluster_examples_apply_group_limit_before_shuffle(spark, sample):
    plan = get_physical_plan(clusters.cluster_examples(spark, sample))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_cleaning_prunes_columns_and_parses_each_feature_once(spark, sample, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_physical_plan(features.scaler_statistics(spark, sample))
    assert (
        plan.count("RLIKE") == 6
        and "PushedFilters: [IsNotNull(energy_kcal_100g)" in plan
    )
    assert "ingredients_text" not in plan and "product_name" not in plan


@pytest.mark.parametrize(
    "query",
    [
        cleaning.row_funnel,
        cleaning.delimited_scan,
        features.standardize,
        clusters.sort_by_cluster,
    ],
    ids=lambda query: query.__name__,
)
def test_common_queries_avoid_python_udfs_and_cross_joins(spark, sample, query):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        get_physical_plan(query(spark, sample)),
    )


def test_stream_is_partially_deduplicated_before_shuffle(spark, tmp_path):
    updates_df = spark.range(0, 9000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    updates_df.write.parquet(str(tmp_path / "inbox"))
    deduplicated_df = deduplicate_by_key(
        spark.readStream.schema(updates_df.schema).parquet(f"{tmp_path}/inbox"), "key"
    )
    writer = deduplicated_df.writeStream.format("noop").trigger(availableNow=True)
    query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    [state] = query.lastProgress.stateOperators
    assert (
        state.numRowsTotal == 6001
        and state.customMetrics["numDroppedDuplicateRows"] <= 2
    )


def test_ranked_vocabulary_is_ordered_without_extra_shuffle_or_sort(
    spark, sample, as_if_large
):
    ranked_df = rank_vocabulary(count_words(inputs.text_lines(spark, sample)))
    probe_side_plan = get_physical_plan(ranked_df).partition("BroadcastExchange")[0]
    assert "Exchange" not in probe_side_plan and "Sort" not in probe_side_plan
    positions = [row.position for row in ranked_df.collect()]
    assert positions == list(range(1, len(positions) + 1))
