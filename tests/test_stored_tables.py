"""Tests for incrementally loaded tables: idempotency, out-of-order loads and failure recovery."""

from dataclasses import replace
from datetime import date, timedelta
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from larder.jobs.catalog import ClusterSummary, ProductCatalog
from larder.jobs.refresh import ModelRefresh, RefreshPolicy
from larder.jobs.word_count import WordCountTable
from larder.plans import catalog, catalog_sql, inputs, inputs_sql
from larder.sources import buckets, filesystem, loads, scratch
from larder.sources.loads import LoadedTable, split_into_monthly_loads
from larder.sources.tables import create_small_df
from tests import made_up, support
from tests.made_up import NUTRIENT_PROFILES, MONDAY, update

COUNTS_SCHEMA = "id bigint, n bigint"


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def create_counts_df(spark, num_rows):
    return spark.range(num_rows, numPartitions=1).withColumn("n", F.lit(1))


def test_small_loads_are_compacted_without_rewriting_large_table(spark, tmp_path):
    table = LoadedTable(spark, tmp_path, COUNTS_SCHEMA, add_up, "id", max_increments=2)
    table.apply("large", create_counts_df(spark, 50_000))
    for i in range(5):
        assert table.apply(f"small/{i}.0", create_counts_df(spark, 3))
    assert not table.apply("small/2.0", create_counts_df(spark, 3))
    assert table.read().filter("n > 1").orderBy("id").collect() == [
        (0, 6),
        (1, 6),
        (2, 6),
    ]
    assert len(table.superseded_folders()) == 4
    assert not any(
        directory.endswith("0000") for directory in table.superseded_folders()
    )


def test_failed_load_leaves_table_unchanged(spark, tmp_path):
    table = LoadedTable(spark, tmp_path, COUNTS_SCHEMA, add_up, "id", max_increments=0)
    assert table.read().isEmpty()
    table.apply("first", create_counts_df(spark, 2))
    failing_df = create_counts_df(spark, 1).withColumn(
        "n", F.raise_error(F.lit("lost")).cast("int")
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        table.apply("second", create_counts_df(spark, 9), companion=failing_df)
    assert sorted(table.read().collect()) == [(0, 1), (1, 1)]
    assert table.apply("second", create_counts_df(spark, 1))
    assert sorted(table.read().collect()) == [(0, 2), (1, 1)]


def get_physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("changed", [2, 9_000_000])
def test_merge_on_read_uses_single_scan_without_shuffle(spark, tmp_path, changed):
    table = LoadedTable(spark, tmp_path, COUNTS_SCHEMA, add_up, "id", buckets=8)
    table.apply("snapshot", create_counts_df(spark, 5000))
    table.apply(
        "changes",
        create_counts_df(spark, changed).union(
            create_small_df(spark, [(None, 1)], COUNTS_SCHEMA)
        ),
    )
    plan = get_physical_plan(table.read())
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
    counts = table.read().groupBy("n").count().orderBy("n").collect()
    assert counts == [(1, abs(changed - 5000) + 1), (2, min(changed, 5000))]


def test_key_lookups_do_not_shuffle_table(spark, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    table = LoadedTable(spark, tmp_path, COUNTS_SCHEMA, add_up, "id", buckets=5)
    table.apply("large", create_counts_df(spark, 5000))
    table.apply("small", create_counts_df(spark, 2))
    small_df = table.read_keys(create_counts_df(spark, 3))
    large_df = table.read_keys(create_counts_df(spark, 3000))
    assert "PushedFilters: [In(id" in get_physical_plan(
        small_df
    ) and "5 out of 5" not in get_physical_plan(small_df)
    assert sorted(small_df.collect()) == [(0, 2), (1, 2), (2, 1)]
    plan_above_scan, _, remaining_plan = get_physical_plan(large_df).partition(
        "FileScan"
    )
    assert "Exchange" not in plan_above_scan and "FileScan" not in remaining_plan
    assert large_df.agg(F.count("*"), F.sum("n")).first() == (3000, 3002)


def test_bucket_count_is_preserved_until_full_rewrite(spark, tmp_path):
    def count_bucket_files(table):
        return len(table.read().inputFiles())

    table_dir = tmp_path / "it's 100% odd"
    LoadedTable(spark, table_dir, COUNTS_SCHEMA, add_up, "id", buckets=3).apply(
        "a", create_counts_df(spark, 100)
    )
    table = LoadedTable(spark, table_dir, COUNTS_SCHEMA, add_up, "id", buckets=5)
    table.apply("b", create_counts_df(spark, 100))
    assert (
        count_bucket_files(table) == 2 * 3
        and table.read().filter("n = 2").count() == 100
    )
    table.replace("c", table.read())
    assert (
        count_bucket_files(table) == 5 and table.read().filter("n = 2").count() == 100
    )


def test_bucket_count_scales_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 100_000)
    table = LoadedTable(spark, tmp_path, COUNTS_SCHEMA, add_up, "id")
    file_counts = []
    for i, num_rows in enumerate([100, 40_000, 100]):
        table.apply(str(i), create_counts_df(spark, num_rows))
        file_counts.append(len(table.read().inputFiles()))
    assert (
        file_counts[0] == 2
        and file_counts[1] > 4
        and file_counts[2] == 2 * file_counts[1]
    )
    assert table.read().filter("n = 3").count() == 100


def test_read_raises_when_committed_part_is_missing(spark, tmp_path):
    table = LoadedTable(spark, tmp_path, COUNTS_SCHEMA, add_up, "id", buckets=2)
    table.apply("first", create_counts_df(spark, 2))
    invalid_commit = loads.Commit((0, 1), "lost", buckets=2)
    filesystem.create_marker(
        spark, tmp_path / "commits" / "0000000" / invalid_commit.marker
    )
    with pytest.raises(FileNotFoundError, match="parts are missing"):
        table.read()


def test_unbucketed_table_remains_readable(spark, tmp_path):
    create_counts_df(spark, 10).write.parquet(
        str(tmp_path / "data" / "0000000000" / "rows")
    )
    filesystem.create_marker(
        spark, tmp_path / "commits" / "0000000" / "0000000000..old"
    )
    table = LoadedTable(spark, tmp_path, COUNTS_SCHEMA, add_up, "id")
    assert table.apply("new", create_counts_df(spark, 4)) and not table.apply(
        "old", create_counts_df(spark, 10)
    )
    assert table.read().groupBy("n").count().orderBy("n").collect() == [(1, 6), (2, 4)]


def test_large_update_load_shuffles_only_incoming_rows(
    spark, awkward, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def replicate_rows(rows, count, id_column):
        replicated_df = rows.withColumn(
            id_column, F.explode(F.sequence(F.lit(1), F.lit(count)))
        )
        return replicated_df.withColumn("code", F.col(id_column).cast("string"))

    summary = ClusterSummary(spark, tmp_path, inputs.current_model(spark, awkward))
    export_df = made_up.frame(
        spark, "food_products", made_up.make_products(NUTRIENT_PROFILES[:1])
    )
    summary.add_export(replicate_rows(export_df, 100_000, "row_id"))
    delete_df = made_up.frame(
        spark, "product_updates", [update(1, "", 1, NUTRIENT_PROFILES[0], deleted=True)]
    )
    with support.measured(spark) as metrics:
        summary.add_updates("edits", replicate_rows(delete_df, 5000, "update_id"))
    assert metrics["shuffleWriteRecords"] < 1.1 * 5000
    assert [row.cluster_count for row in summary.read().collect()] == [95_000]


def test_summary_is_correct_across_compactions(spark, awkward, tmp_path):
    summary = ClusterSummary(spark, tmp_path, inputs.current_model(spark, awkward))
    summary._table.max_increments = 1
    summary.add_export(inputs.read_raw_products(spark, awkward))
    for load_id, load_df in split_into_monthly_loads(
        inputs.read_updates(spark, awkward)
    ):
        summary.add_updates(load_id, load_df)
    support.assert_matches_sql(
        summary.read(), awkward, catalog_sql.CURRENT_CLUSTER_SUMMARY
    )


def test_append_only_table_has_bounded_active_directory_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(loads, "COMMITS_PER_FOLDER", 4)
    table = LoadedTable(spark, tmp_path, COUNTS_SCHEMA, max_increments=2)
    for i in range(10):
        assert table.apply(str(i), create_counts_df(spark, 2))
        assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 3
    assert not any(table.apply(str(i), create_counts_df(spark, 2)) for i in range(10))
    assert (table.read().count(), table.load_count()) == (20, 10)
    assert (
        max(
            len(list(commit_dir.glob("0*")))
            for commit_dir in (tmp_path / "commits").iterdir()
        )
        == 4
    )


def test_summary_excludes_overflowing_and_non_finite_values(spark, awkward, tmp_path):
    invalid_profiles = [
        (1, value, 1, 1, 1, 1) for value in ("1e30", "-1e25", "Infinity", "NaN")
    ]
    export_df = made_up.frame(
        spark,
        "food_products",
        made_up.make_products([*NUTRIENT_PROFILES, *invalid_profiles]),
    )
    updates = [
        update(n, f"{n:05d}", 1, values, deleted=n % 2 == 0)
        for n, values in enumerate(invalid_profiles)
    ]
    summary = ClusterSummary(spark, tmp_path, inputs.current_model(spark, awkward))
    summary.add_export(export_df)
    summary.add_updates("edits", made_up.frame(spark, "product_updates", updates))
    assert [row[1:] for row in summary.read().collect()] == [
        pytest.approx((1, *NUTRIENT_PROFILES[4]))
    ]


def test_step_deletes_materialized_files_on_exit(spark):
    with scratch.step(spark):
        [file] = scratch.materialize(create_counts_df(spark, 1)).inputFiles()
        assert filesystem.exists(spark, file)
    assert not filesystem.exists(spark, file)


def test_word_count_loads_are_idempotent(spark, tmp_path):
    def create_load_df(day_offset, value):
        line = {"received_at": MONDAY + timedelta(day_offset), "value": value}
        return made_up.frame(spark, "text_lines", [line])

    table = WordCountTable(spark, tmp_path)
    input_loads = [
        ("b", 5, "Tea tea milk"),
        ("a", 0, "tea"),
        ("b", 5, "Tea tea milk"),
        ("c", 9, None),
    ]
    assert [
        table.add(load_id, create_load_df(*line)) for load_id, *line in input_loads
    ] == [True, True, False, True]
    first_day = date(2025, 3, 3)
    last_day = date(2025, 3, 8)
    assert sorted(table.read().collect()) == [
        ("milk", 1, last_day, last_day),
        ("tea", 3, first_day, last_day),
    ]


def test_catalog_and_summary_handle_out_of_order_and_duplicate_loads(
    spark, awkward, tmp_path
):
    updates_df = inputs.read_updates(spark, awkward)
    products = ProductCatalog(spark, tmp_path / "catalog")
    summary = ClusterSummary(
        spark, tmp_path / "summary", inputs.current_model(spark, awkward)
    )
    for table in (products, summary):
        assert table.add_updates(
            "late", updates_df.filter("received_at >= '2025-04-20'")
        )
        assert table.add_export(inputs.read_raw_products(spark, awkward))
        assert table.add_updates(
            "overlapping", updates_df.filter("received_at < '2025-05-10'")
        )
        assert not table.add_updates("late", updates_df)
    support.assert_matches_sql(products.read(), awkward, catalog_sql.CURRENT_PRODUCTS)
    support.assert_matches_sql(
        summary.read(), awkward, catalog_sql.CURRENT_CLUSTER_SUMMARY
    )


def test_existing_summary_rejects_different_model(spark, awkward, tmp_path):
    model = inputs.current_model(spark, awkward)
    ClusterSummary(spark, tmp_path, model)
    with pytest.raises(ValueError, match="new folder"):
        ClusterSummary(spark, tmp_path, replace(model, run_id="other"))


def test_monthly_loads_cover_each_update_once_in_chronological_order(spark, awkward):
    loads_by_month = dict(split_into_monthly_loads(inputs.read_updates(spark, awkward)))
    assert list(loads_by_month) == ["2025-03", "2025-04", "2025-05", "2025-06"]
    assert sum(load_df.count() for load_df in loads_by_month.values()) == 550


@pytest.mark.parametrize("tables", ["sample", "awkward", "copies"], indirect=True)
def test_refresh_labels_all_valid_catalog_products(spark, tables):
    cleaned_sql = inputs_sql.clean(f"({catalog_sql.CURRENT_PRODUCTS})")
    labels = catalog.model_refresh_job(spark, tables).toArrow()
    expected_codes = support.run_sql(tables, f"SELECT code FROM {cleaned_sql}")["code"]
    assert sorted(labels["code"].to_pylist()) == sorted(expected_codes.to_pylist())
    assert len(labels["run_id"].unique()) == 1


def test_refresh_publishes_only_improved_model_after_drift(spark, awkward, tmp_path):
    def make_job(**policy_kwargs):
        registry_df = inputs.read_saved_models(spark, awkward)
        return ModelRefresh(
            spark, tmp_path, registry_df, RefreshPolicy(**policy_kwargs)
        )

    drifted_profiles = [
        [1.1 * value for value in profile] for profile in NUTRIENT_PROFILES[:4]
    ]
    updates = [update(n, str(n), 0, drifted_profiles[n % 4]) for n in range(200)]
    input_loads = [("a", made_up.frame(spark, "product_updates", updates))]
    old_model = make_job().current_model()

    rejected_result = make_job(min_improvement=1.0).run(input_loads)
    assert (
        rejected_result.candidate_cost < rejected_result.previous_cost
        and not rejected_result.published
    )
    old_assignments = {
        row.code: row.cluster_id for row in make_job().labels().collect()
    }

    assert make_job().run(input_loads).published
    new_model = make_job().current_model()
    labels = make_job().labels().collect()
    assert new_model.run_id > old_model.run_id and {row.run_id for row in labels} == {
        new_model.run_id
    }
    assert {row.code: row.cluster_id for row in labels} == old_assignments
    assert max(row.distance for row in labels) < 1e-9

    rerun_result = make_job().run(input_loads)
    assert (
        rerun_result.drift < 1e-9
        and rerun_result.candidate_cost is None
        and not rerun_result.published
    )
    assert make_job().last_decision().first().run_id == new_model.run_id


def test_stashed_deletes_only_its_own_files_on_exit(spark):
    materialized_df = scratch.materialize(create_small_df(spark, [(1,)], "n int"))
    with scratch.stashed(materialized_df) as temp_df:
        [file] = temp_df.inputFiles()[:1]
        assert temp_df.collect() == [(1,)]
    assert not filesystem.exists(spark, file) and materialized_df.collect() == [(1,)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_master_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
