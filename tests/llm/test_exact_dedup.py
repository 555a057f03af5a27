import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from larder.llm import exact_dedup, queries, queries_sql
from tests.llm.support import (
    assert_matches_sql,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)


def make_skewed_rows():
    """Return skewed rows: a third are duplicates, a third share a prefix longer than a split key."""
    rng = random.Random(3)
    prefix = generate_text(1, 60)
    generators = [
        lambda: rng.choice([str.upper, str.lower, str.title])(generate_text(2, 30)),
        lambda: f"{prefix} {rng.randrange(90)}",
        lambda: rng.choice(
            ["é", "É", "e", "E ", "", None, generate_text(rng.randrange(200), 3)]
        ),
    ]
    return [
        (doc_id, generators[doc_id % 3]())
        for doc_id in rng.sample(range(-300, 600), 900)
    ]


def brute_force_dedup(rows, choose):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower().decode()].append(doc_id)
    return sorted(
        (doc_id, choose(ids), len(ids), doc_id == choose(ids), text)
        for text, ids in groups.items()
        for doc_id in ids
    )


@pytest.fixture
def many_cuts(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", 13)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 25)


def test_sample_matches_sql(spark, sample, sample_documents):
    result = queries.exact_duplicates(spark, sample)
    assert_matches_sql(result, queries_sql.EXACT_DUPLICATES, sample_documents)


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_groups_spanning_partitions_match_brute_force(spark, many_cuts, keep, choose):
    actual = exact_dedup.exact_duplicate_groups(
        create_documents_df(spark, make_skewed_rows()), keep
    ).collect()
    assert sorted(actual) == brute_force_dedup(make_skewed_rows(), choose)


def test_hash_collisions_do_not_affect_result(spark, many_cuts, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_spread", lambda content: F.xxhash64(content) % 2)
    actual = exact_dedup.exact_duplicate_groups(
        create_documents_df(spark, make_skewed_rows())
    ).collect()
    assert sorted(actual) == brute_force_dedup(make_skewed_rows(), min)


def test_skewed_group_is_split_across_partitions(spark, many_cuts):
    sorted_df = exact_dedup._sort_by_content(
        create_documents_df(spark, make_skewed_rows()), "smallest", True
    )
    sizes = Counter(
        partition for (partition,) in sorted_df.select(F.spark_partition_id()).collect()
    )
    assert max(sizes.values()) < 2 * 900 / 13


def test_case_sensitive_dedup_and_keep_validation(spark):
    docs = create_documents_df(spark, [(1, "Tea"), (2, "tea"), (3, "tea")])
    deduped_df = exact_dedup.drop_exact_duplicates(docs, ignore_case=False)
    assert sorted(row[:2] for row in deduped_df.collect()) == [(1, "Tea"), (2, "tea")]
    with pytest.raises(ValueError, match="smallest"):
        exact_dedup.exact_duplicate_groups(docs, "first")


@pytest.mark.parametrize(
    ("keep", "keep_id"), [("smallest", -(1 << 63)), ("largest", 5)]
)
def test_prefers_rows_with_non_null_ids(spark, keep, keep_id):
    docs = create_documents_df(
        spark, [(None, "a"), (5, "a"), (-(1 << 63), "a"), (None, "b"), (None, "b")]
    )
    result = (
        exact_dedup.exact_duplicate_groups(docs, keep)
        .filter("kept")
        .orderBy("normalised")
    )
    assert result.collect() == [
        (keep_id, keep_id, 3, True, "a"),
        (None, None, 2, True, "b"),
    ]


def test_edge_case_rows(spark, odd, no_documents):
    long_text = generate_text(5, 200_000)
    extra_docs = create_documents_df(
        spark, [(20, long_text.upper()), (21, f"{long_text}!")]
    )
    docs = odd.unionByName(extra_docs, allowMissingColumns=True)
    rows = exact_dedup.exact_duplicate_groups(docs).drop("normalised").collect()
    assert len(rows) == len(make_edge_case_rows()) + 2
    assert sorted(row[:3] for row in rows if not row.kept) == [
        (3, 2, 2),
        (6, 6, 2),
        (20, 5, 2),
    ]
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.columns == odd.columns
    assert (
        sorted(str(row.doc_id) for row in deduped_df.collect())
        == "-1 1 2 21 4 5 6 7 7 None".split()
    )
    assert exact_dedup.drop_exact_duplicates(no_documents).count() == 0
