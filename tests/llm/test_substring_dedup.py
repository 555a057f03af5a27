import random
import re

import numpy as np
import pytest

from larder.llm import queries, queries_sql, substring_dedup
from larder.llm.hashing import HashedWords
from larder.llm.substring_dedup import drop_repeated_passages
from tests import support
from tests.llm.support import (
    assert_matches_sql,
    collect_by_id,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)


def compute_expected_words(rows, window):
    seen, words_by_doc = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_positions = text.split(), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        words_by_doc[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return words_by_doc


def make_branching_rows():
    """Generate rows whose tiny vocabularies yield graph branches, cycles and overlapping repeats."""
    rng = random.Random(3)
    rows = [
        (n, generate_text(n, rng.randrange(40), vocabulary=rng.choice([1, 2, 2, 3])))
        for n in range(80)
    ]
    return rows + [
        (
            100 + n,
            f"{generate_text(n, 3)} {generate_text(999, 30)} {generate_text(n % 3, 9)}",
        )
        for n in range(30)
    ]


def test_sample_matches_sql(spark, sample, sample_documents):
    result = queries.deduplicated_passages(spark, sample)
    assert_matches_sql(result, queries_sql.DEDUPLICATED_PASSAGES, sample_documents)


@pytest.mark.parametrize(
    "collide", [False, True], ids=["true hashes", "colliding hashes"]
)
def test_branching_graph_matches_brute_force(spark, monkeypatch, collide):
    rows = make_branching_rows()
    if collide:
        original_windows = HashedWords.windows
        monkeypatch.setattr(
            HashedWords,
            "windows",
            lambda self, offsets: original_windows(self, offsets) >> np.uint64(55),
        )
    actual = collect_by_id(
        drop_repeated_passages(create_documents_df(spark, rows), window=9)
    )
    assert {
        doc_id: row.text.split() for doc_id, row in actual.items()
    } == compute_expected_words(rows, 9)


def test_deduplicates_long_repetitive_text(spark):
    rng = random.Random(4)
    rows = [(1, " ".join(generate_text(rng.randrange(2000), 25) for _ in range(6000)))]
    actual = collect_by_id(drop_repeated_passages(create_documents_df(spark, rows)))
    assert (
        actual[1].text.split() == compute_expected_words(rows, 20)[1]
        and actual[1].n_removed > 100_000
    )


def test_joins_on_hot_passages_use_skew_join_optimization(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    rows = [(n, f"start{n} {generate_text(1, 20)}") for n in range(3000)]
    rows += [(n, generate_text(2, 20)) for n in range(3000, 23_000)]
    with support.final_plans(spark) as plans:
        actual = collect_by_id(drop_repeated_passages(create_documents_df(spark, rows)))
    assert {
        doc_id: row.text.split() for doc_id, row in actual.items()
    } == compute_expected_words(rows, 20)
    skew_join_keys = re.findall(
        r"SortMergeJoin\(skew=true\).*\nLeft keys \[1\]: \[(\w+)", "".join(plans)
    )
    assert set(skew_join_keys) == {"anchor", "edge", "wording", "digest"}


def test_duplicates_increase_edge_weights_without_adding_edges(spark, monkeypatch):
    original_path_ends = substring_dedup._path_ends
    edge_counts = []

    def spy_path_ends(edges):
        edge_counts.append(edges.count())
        return original_path_ends(edges)

    monkeypatch.setattr(substring_dedup, "_path_ends", spy_path_ends)
    full_text = generate_text(1, 100)
    excerpt = " ".join(full_text.split()[30:70])
    rows = [
        (0, excerpt),
        *((n, full_text.replace(" ", "\n", n % 7)) for n in range(1, 500)),
    ]
    actual = collect_by_id(drop_repeated_passages(create_documents_df(spark, rows)))
    assert {
        doc_id: row.text.split() for doc_id, row in actual.items()
    } == compute_expected_words(rows, 20)
    assert actual[1].removed_spans == [(30, 40)] and edge_counts == [81 + 21]


def test_preserves_whitespace_and_reports_removed_spans(spark):
    passage = generate_text(1, 20)
    short_passage = generate_text(2, 19)
    rows = [
        (1, f"{passage} x {short_passage}"),
        (2, f"  Head\n{passage.replace(' ', chr(9))}\n\ntail  {short_passage}"),
        (3, passage.upper()),
        (None, passage),
    ]
    actual = collect_by_id(drop_repeated_passages(create_documents_df(spark, rows)))
    assert (actual[1].text, actual[3].text, actual[None].text) == (
        rows[0][1],
        rows[2][1],
        "",
    )
    assert actual[2].text == f"  Head\ntail  {short_passage}"
    assert (actual[2].n_words, actual[2].n_removed, actual[2].removed_spans) == (
        41,
        20,
        [(1, 20)],
    )


def test_edge_case_rows_pass_through_unchanged(odd, no_documents):
    result = drop_repeated_passages(odd)
    assert result.columns == [*odd.columns, "n_words", "n_removed", "removed_spans"]
    assert sorted(row.text for row in result.collect()) == sorted(
        row[1] or "" for row in make_edge_case_rows()
    )
    assert drop_repeated_passages(no_documents).count() == 0
