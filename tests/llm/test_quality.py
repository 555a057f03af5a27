import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from larder.llm import quality, quantiles, queries, queries_sql
from larder.sources.tables import create_small_df
from tests import support
from tests.llm.support import (
    assert_matches_sql,
    collect_by_id,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

SMALL_GROUP_POLICY = quality.Policy(min_group_size=20)


def make_text_with_symbols(seed, n_symbols):
    return generate_text(seed, 2000).replace(" ", "% ", n_symbols)


def test_sample_matches_sql_and_labels(spark, sample, sample_documents):
    result = queries.quality_assessments(spark, sample)
    assert_matches_sql(result, queries_sql.QUALITY_COUNTS, sample_documents)
    labelled = result.join(spark.read.parquet(f"{sample}/labels.parquet"), "doc_id")
    grouped_by_label = labelled.where("NOT base_failed").groupBy("quality")
    pass_rates = dict(grouped_by_label.agg(F.expr("avg(int(kept))")).collect())
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


def test_counts_match_hand_computed_values(spark):
    ngram = generate_text(1, 8)
    texts = [
        f"{ngram} x {ngram} y",
        "a " * 9,
        "a b\n \n \na b\na b \n#1 <é>|",
        "a b\x0bc",
        None,
    ]
    rows = list(enumerate(texts))
    result = quality.assess_quality(create_documents_df(spark, rows))
    actual = collect_by_id(result)
    assert [actual[n].n_repeat_words for n in range(5)] == [16, 9, 0, 0, 0]
    assert [actual[2][name] for name in quality.COUNT_COLUMNS] == [8, 12, 4, 1, 0]
    assert (actual[3].n_words, actual[4].n_words, actual[4].kept) == (2, 0, False)
    assert_matches_sql(
        result,
        queries_sql.QUALITY_COUNTS,
        pa.table({"doc_id": range(5), "text": texts}),
    )


def test_thresholds_are_per_source_with_fallback_for_small_groups(spark):
    def make_tabular_text(seed):
        return generate_text(seed, 40).replace(" ", " | ")

    rows = [(n, generate_text(n, 80), "en", "news") for n in range(60)]
    rows += [(100 + n, make_tabular_text(n), "en", None) for n in range(30)]
    rows += [
        (200, make_tabular_text(200), "en", "news"),
        (201, make_tabular_text(201), "en", "tiny"),
    ]
    rows += [
        (202, generate_text(202, 80).upper(), "en", "news"),
        (203, generate_text(203, 80) + " R&D", "en", "news"),
    ]
    docs = create_documents_df(spark, rows)
    rejected = collect_by_id(
        quality.assess_quality(docs, SMALL_GROUP_POLICY).where("NOT kept")
    )
    assert set(rejected) == {200, 201, 202}
    assert "symbols" in rejected[200].reasons and rejected[202].reasons == ["capitals"]
    assert (
        len(collect_by_id(quality.drop_low_quality(docs, SMALL_GROUP_POLICY)))
        == len(rows) - 3
    )


def test_thresholds_depend_on_spread_when_group_medians_are_equal(spark):
    counts_by_source = {"narrow": [38, 39, 40, 41, 42], "wide": [10, 20, 40, 80, 160]}
    rows = [
        (n, make_text_with_symbols(n, count), "en", source)
        for source, baseline_counts in counts_by_source.items()
        for n, count in enumerate([*baseline_counts * 5, 200])
    ]
    filtered = quality.drop_low_quality(
        create_documents_df(spark, rows), SMALL_GROUP_POLICY
    ).select("doc_id", "source")
    assert {(row[0], row[3]) for row in rows} - set(filtered.collect()) == {
        (25, "narrow")
    }


def test_assessments_match_exact_quantiles_within_sketch_error(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    policy = quality.Policy(2.0, 1.0, 28)
    assessments = (
        quality.assess_quality(docs, policy)
        .where("NOT base_failed")
        .select("doc_id", "kept")
    )
    unique_docs = docs.dropDuplicates(["text", *quality.GROUP_COLUMNS])
    rows = (
        quality.compute_text_metrics(unique_docs).join(assessments, "doc_id").toPandas()
    )

    def compute_exact_quantile(values, q):
        result = np.quantile(values, q, method="inverted_cdf")
        for group in (
            values.groupby(rows.lang),
            values.groupby([rows.lang, rows.source]),
        ):
            group_quantile = group.transform(np.quantile, q, method="inverted_cdf")
            result = np.where(
                group.transform("size") >= policy.min_group_size, group_quantile, result
            )
        return result

    def passes_thresholds(tolerance):
        in_bounds = True
        for signal in quality.SIGNALS.values():
            count, size = rows[signal.numerator], rows[signal.denominator]
            lower, median, upper = (
                compute_exact_quantile((count + 1) / size, q) for q in (0.1, 0.5, 0.9)
            )
            margin = (
                tolerance * np.minimum(median / lower, upper / median) ** policy.reach
            )
            in_bounds &= (count - count**0.5) / size <= median * margin
            in_bounds &= ((count + count**0.5) / size >= median / margin) | (
                not signal.two_sided
            )
        return in_bounds

    error = (1 + quantiles.RELATIVE_ACCURACY) ** (1 + 2 * policy.reach)
    assert (passes_thresholds(1 / error) <= rows.kept).all() and (
        rows.kept <= passes_thresholds(error)
    ).all()
    assert (
        passes_thresholds(1) == rows.kept
    ).mean() > 0.99 and 0.05 < 1 - rows.kept.mean() < 0.3


def test_small_groups_fall_back_to_language_corpus_and_historical_sketches(spark):
    groups = [("en", "big")] * 20 + [("en", "thin"), (None, "thin")]
    rows = [
        (n, make_text_with_symbols(n, 40), *group) for n, group in enumerate(groups)
    ]
    history = quality.sketch_signals(create_documents_df(spark, rows))
    thresholds = (
        quality.compute_thresholds(history, SMALL_GROUP_POLICY)
        .where("signal = 'symbols'")
        .orderBy("count")
    )
    assert [(row.basis, row["count"], row.high) for row in thresholds.collect()] == [
        (basis, count, pytest.approx(41 / 2000, rel=quantiles.RELATIVE_ACCURACY))
        for count, basis in enumerate(["source", "language", "corpus"], 20)
    ]
    new_batch = create_documents_df(
        spark, [(99, make_text_with_symbols(99, 400), "en", "big")]
    )
    assert quality.assess_quality(new_batch, SMALL_GROUP_POLICY).first().kept
    assert (
        not quality.assess_quality(new_batch, SMALL_GROUP_POLICY, history).first().kept
    )


def test_long_repetitive_text_fails_base_checks(spark):
    text = "\n".join(generate_text(n % 14_000, 10) for n in range(20_000))
    row = quality.assess_quality(create_documents_df(spark, [(1, text)])).first()
    assert (row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
        6000,
        120_000,
        True,
    )


def test_merged_sketches_give_accurate_quantiles(spark):
    values = np.random.default_rng(1).lognormal(size=3001)
    df = create_small_df(
        spark, [(n % 7, x) for n, x in enumerate(values)], "part long, x double"
    )
    merged = quantiles.merge(
        quantiles.build_sketches(df, ["part"], {"x": F.col("x")}), []
    )
    estimates = quantiles.estimate_quantiles(merged, [], low=0.1, median=0.5).first()
    np.testing.assert_allclose(
        [estimates.low, estimates.median], np.quantile(values, [0.1, 0.5]), rtol=0.011
    )
    assert estimates["count"] == len(values)


def test_filtering_does_not_shuffle_text(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [(n, generate_text(n, 5000)) for n in range(40)]
    with support.measured(spark) as metrics:
        assert (
            len(quality.drop_low_quality(create_documents_df(spark, rows)).collect())
            == 40
        )
    assert metrics["shuffleWriteBytes"] < 0.05 * sum(len(text) for _, text in rows)


def test_text_metrics_use_no_python_udfs(spark, sample):
    text_metrics = quality.compute_text_metrics(
        spark.read.parquet(f"{sample}/documents.parquet")
    )
    plan = text_metrics._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_handles_edge_case_rows(odd, no_documents):
    assert quality.assess_quality(odd).count() == len(make_edge_case_rows())
    filtered = quality.drop_low_quality(odd)
    assert filtered.columns == odd.columns
    assert (
        sorted(str(row.doc_id) for row in filtered.collect())
        == "-1 1 5 6 6 7 7 None".split()
    )
    assert quality.drop_low_quality(no_documents).count() == 0
