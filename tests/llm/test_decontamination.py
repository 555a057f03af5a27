import random
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from larder.llm import decontamination, queries
from larder.sources.tables import create_small_df
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)


def create_benchmark_df(spark, rows):
    return create_small_df(spark, rows, "item_id long, text string")


def count_overlapping_words(text, items):
    words, covered = text.split(), set()
    for item in map(str.split, items):
        n = min(len(item), 13)
        for start in range(len(words) - n + 1):
            for item_start in range(len(item) - n + 1):
                pairs = zip(words[start : start + n], item[item_start:])
                if sum(a != b for a, b in pairs) <= 2 * n / 13:
                    covered.update(range(start, start + n))
    return len(covered)


@pytest.mark.parametrize(
    ("window", "substitutions"), [(13, 2), (13, 0), (20, 3), (5, 3)]
)
def test_spaced_seed_masks_tolerate_substitutions_at_any_position(
    window, substitutions
):
    masks = decontamination.build_spaced_seed_masks(window, substitutions)
    for positions in combinations(range(window), substitutions):
        assert any(
            mask.offsets and set(positions).isdisjoint(mask.offsets) for mask in masks
        )


def test_edited_passages_match_brute_force(spark):
    rng = random.Random(5)
    items = [generate_text(1000 + n, 30) for n in range(5)]
    rows = []
    for doc_id in range(80):
        passage = rng.choice(items).split()[rng.randrange(15) :][
            : rng.randrange(10, 25)
        ]
        for pos in rng.sample(range(len(passage)), rng.randrange(7)):
            passage[pos] = "swapped"
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(doc_id, doc_id % 7),
                        *passage,
                        generate_text(-doc_id, doc_id % 3),
                    ]
                ),
            )
        )
    result = decontamination.find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, enumerate(items))
    )
    expected = {doc_id: count_overlapping_words(text, items) for doc_id, text in rows}
    assert {
        doc_id: row.n_overlap_words for doc_id, row in collect_by_id(result).items()
    } == expected
    assert 20 < sum(map(bool, expected.values())) < 70


def test_items_of_any_length_are_matched_or_reported_as_skipped(spark, caplog):
    rng, rows = random.Random(6), []
    items = [generate_text(2000 + n, n) for n in range(15)]
    for doc_id in range(300):
        passage = items[1 + doc_id % 14].split()
        for pos in rng.choices(range(len(passage)), k=doc_id // 14 % 4):
            passage[pos] = "swapped"
        rows.append((doc_id, " ".join([generate_text(doc_id, doc_id % 3), *passage])))
    benchmark = create_benchmark_df(spark, [*enumerate(items), (99, None)])
    actual = collect_by_id(
        decontamination.find_contamination(create_documents_df(spark, rows), benchmark)
    )
    assert {doc_id: row.n_overlap_words for doc_id, row in actual.items()} == {
        doc_id: count_overlapping_words(text, items[5:]) for doc_id, text in rows
    }
    assert {row.item_id for row in actual.values()} == {None, *range(5, 15)}
    assert set(
        collect_by_id(decontamination.find_skipped_items(benchmark), "item_id")
    ) == {0, 1, 2, 3, 4, 99}
    assert "6 benchmark items are too short" in caplog.text
    with_short_items = decontamination.find_contamination(
        create_documents_df(spark, rows), benchmark, min_item_words=1
    )
    assert with_short_items.filter("doc_id < 14 AND contaminated").count() == 14


def test_case_punctuation_and_short_items(spark):
    long = "été " + generate_text(1, 14)
    short = generate_text(2, 9)
    too_short = generate_text(3, 4)
    benchmark = create_benchmark_df(
        spark, [(7, long), (3, long), (4, short), (5, too_short), (6, None), (None, "")]
    )
    rows = [
        (1, "“" + long.upper().replace(" ", ", \n") + "”"),
        (2, f"so {short}."),
        (3, short.rsplit(" ", 2)[0] + " two others"),
        (4, too_short),
        (5, " ".join(long.split()[:7])),
        (6, " ".join(long.split()[7:])),
    ]
    docs = create_documents_df(spark, rows).coalesce(1)
    actual = collect_by_id(
        decontamination.find_contamination(docs, benchmark).filter("contaminated")
    )
    assert {doc_id: row.item_id for doc_id, row in actual.items()} == {1: 3, 2: 4}
    assert set(collect_by_id(decontamination.drop_contaminated(docs, benchmark))) == {
        3,
        4,
        5,
        6,
    }


def test_sample_flags_all_exact_matches_and_few_others(spark, sample, sample_documents):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text)
        for text in pq.read_table(f"{sample}/benchmark.parquet")["text"].to_pylist()
    ]
    docs = [
        (doc["doc_id"], normalize(doc["text"])) for doc in sample_documents.to_pylist()
    ]
    exact_matches = {
        doc_id for doc_id, text in docs if any(item in text for item in items)
    }
    flagged = set(
        collect_by_id(
            queries.benchmark_contamination(spark, sample).filter("contaminated")
        )
    )
    assert (
        exact_matches
        and exact_matches <= flagged
        and len(flagged) <= 1.2 * len(exact_matches)
    )


def test_edge_case_rows(spark, odd, no_documents):
    benchmark = create_benchmark_df(
        spark,
        [
            (1, generate_text(6, 40)),
            (2, " ".join(generate_text(5, 200_000).split()[-13:])),
        ],
    )
    rows = decontamination.find_contamination(odd, benchmark).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert sorted(row.doc_id for row in rows if row.contaminated) == [5, 6, 6]
    unchanged = decontamination.drop_contaminated(odd, create_benchmark_df(spark, []))
    assert (unchanged.columns, unchanged.count()) == (
        odd.columns,
        len(make_edge_case_rows()),
    )
    assert decontamination.find_contamination(no_documents, benchmark).count() == 0
