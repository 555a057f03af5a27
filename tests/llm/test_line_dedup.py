import random
from collections import defaultdict

import numpy as np
import pytest
from pyarrow import fs

from larder.llm import array_files, line_dedup, queries, queries_sql
from larder.llm.perfect_hash import PerfectHash
from tests.llm.support import (
    assert_matches_sql,
    collect_by_id,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)


@pytest.mark.parametrize("n_keys", [1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = np.arange(n_keys, dtype=np.uint64) << np.uint64(40)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys, perfect_hash.ranks())) == list(range(n_keys))
    assert 8 * perfect_hash.bitmap.nbytes <= 4 * n_keys + 512


def test_sample_matches_sql(spark, sample, sample_documents):
    result = queries.deduplicated_lines(spark, sample)
    assert_matches_sql(result, queries_sql.DEDUPLICATED_LINES, sample_documents)


@pytest.mark.parametrize("keys_per_shard", [1, line_dedup.KEYS_PER_SHARD])
def test_deduplicates_by_normalized_line_keeping_lowest_doc_id(spark, keys_per_shard):
    hot_key_rows = [
        (100 + n, f"a line in every page\n{generate_text(n, 5)}") for n in range(60)
    ]
    rows = [
        (
            2,
            "\t Shared Line Here \r\nshort one\nÉÉÉÉÉÉÉÉÉÉ\nééééééééé\nshared line here",
        ),
        (1, "shared line here\nshared line here\nshort one\néééééééééé\nééééééééé"),
        (3, "only repeated here\nonly repeated here\n"),
        (None, "shared line here\nown"),
        *hot_key_rows,
    ]
    docs = create_documents_df(spark, rows)
    actual = collect_by_id(
        line_dedup.drop_repeated_lines(docs, keys_per_shard=keys_per_shard)
    )
    assert actual[1].text == rows[1][1]
    assert (actual[2].text, actual[2].n_lines, actual[2].n_dropped) == (
        "short one\nÉÉÉÉÉÉÉÉÉÉ\nééééééééé",
        5,
        2,
    )
    assert (actual[3].text, actual[3].n_lines) == (rows[2][1], 3)
    assert actual[None].text == "own"
    assert [actual[doc_id].n_dropped for doc_id, _ in hot_key_rows] == [0] + [1] * 59


def test_respects_min_documents_threshold(spark):
    rows = [(n, "seen three times\n" + "seen just twice" * (n < 2)) for n in range(3)]
    actual = collect_by_id(
        line_dedup.drop_repeated_lines(
            create_documents_df(spark, rows), min_documents=3
        )
    )
    assert [actual[n].n_dropped for n in range(3)] == [0, 1, 1]
    assert actual[1].text == "seen just twice"


def test_edge_case_rows_pass_through_unchanged(odd, no_documents):
    result = line_dedup.drop_repeated_lines(odd.selectExpr("*", "7 AS N_Lines"))
    assert result.columns == [*odd.columns, "n_lines", "n_dropped"]
    rows = result.collect()
    assert sorted(row.text for row in rows) == sorted(
        row[1] or "" for row in make_edge_case_rows()
    )
    assert {(row["count"], row["a.b"], row.n_dropped) for row in rows} == {
        ("own", "own", 0)
    }
    assert line_dedup.drop_repeated_lines(no_documents).count() == 0


@pytest.mark.parametrize("keys_per_shard", [20, line_dedup.KEYS_PER_SHARD])
def test_any_shard_count_matches_brute_force_without_shuffle(spark, keys_per_shard):
    rng = random.Random(2)
    pool = [
        f"{' ' * (n % 2)}{generate_text(n // 2, 1 + n // 2 % 4)}" for n in range(3000)
    ]
    lines_by_doc = {
        doc_id: rng.choices(pool, k=rng.randint(1, 30)) for doc_id in range(200)
    }
    lines_by_doc[100] = rng.choices(pool, k=100_000)
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[line.strip()].add(doc_id)

    def should_keep(line, doc_id):
        return len(line.strip()) < 10 or doc_id == min(doc_ids_by_line[line.strip()])

    docs = create_documents_df(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in lines_by_doc.items()]
    )
    result = line_dedup.drop_repeated_lines(docs, keys_per_shard=keys_per_shard)
    assert {doc_id: row.text for doc_id, row in collect_by_id(result).items()} == {
        doc_id: "\n".join(line for line in lines if should_keep(line, doc_id))
        for doc_id, lines in lines_by_doc.items()
    }
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_store_without_mmap_support_uses_bounded_cache(monkeypatch):
    monkeypatch.setattr(array_files, "CACHE_BYTES", 20_000)
    remote_fs = fs._MockFileSystem()
    store = array_files.ArrayStore("remote://index")
    remote_fs.create_dir("index")
    monkeypatch.setattr(store, "_open", lambda: (remote_fs, "index"))
    names = [
        store.write({"values": np.full(1000, n), "none": np.arange(0)})
        for n in range(5)
    ]
    assert [store.read(name)["values"].sum() for name in names * 2] == [
        *range(0, 5000, 1000)
    ] * 2
    assert len(store._kept) == 2
