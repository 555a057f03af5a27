import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm import queries
from larder.llm.periodic_runs import collapse_periodic_runs, find_runs
from tests.llm.support import (
    all_runs,
    collect_by_id,
    create_documents_df,
    first_periods,
    make_edge_case_rows,
    generate_text,
)

PERIODIC_WORDS_STRATEGY = st.recursive(
    st.lists(st.sampled_from("abc"), min_size=1, max_size=12),
    lambda children: st.builds(
        lambda units, repeat_spec: (unit := sum(units, [])) * (repeat_spec // 10)
        + unit[: repeat_spec % 10],
        st.lists(children, min_size=1, max_size=3),
        st.integers(10, 45),
    ),
    max_leaves=6,
).map(lambda words: words[:700])


def find_runs_in_texts(texts, min_words=24, min_repeats=3):
    return find_runs(
        pa.array([" ".join(words) for words in texts]), min_words, min_repeats
    )[1]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(PERIODIC_WORDS_STRATEGY, min_size=1, max_size=3),
    st.sampled_from([1, 24, 60]),
    st.integers(3, 4),
)
def test_nested_runs_match_brute_force(texts, min_words, min_repeats):
    expected = [all_runs(words, min_words, min_repeats) for words in texts]
    assert find_runs_in_texts(texts, min_words, min_repeats) == expected


def test_every_period_is_found_at_exactly_three_repeats():
    rng = random.Random(1)
    for period in range(8, 400):
        unit = [*rng.choices("abc", k=period - 1), "d"]
        prefix = generate_text(period, period % 5).split()
        complete = [*prefix, *unit * 3]
        truncated = [*prefix, *(unit * 3)[1:]]
        assert find_runs_in_texts([truncated, complete, truncated]) == [
            [],
            [(len(prefix), 3 * period, period)],
            [],
        ]


def test_self_similar_texts_match_brute_force():
    fibonacci, previous = ["a"], ["b"]
    while len(fibonacci) < 2000:
        fibonacci, previous = fibonacci + previous, fibonacci
    thue_morse = ["ab"[n.bit_count() % 2] for n in range(1024)]
    texts = [fibonacci, thue_morse * 3, thue_morse]
    assert find_runs_in_texts(texts) == list(map(all_runs, texts))


def test_collapse_preserves_whitespace_and_avoids_shuffle(spark):
    periodic_text = "  Intro\tline\n" + "to be\x0cor  not\n" * 7 + "to end \n"
    rows = [
        (1, periodic_text),
        (2, " keeps \n its  spaces "),
        (3, "no No " * 11),
        (4, "a " * 99),
    ]
    result = collapse_periodic_runs(create_documents_df(spark, rows))
    actual = collect_by_id(result)
    assert actual[1].text == "  Intro\tline\nto be\x0cor  not end \n"
    assert (actual[1].n_words, actual[1].n_dropped, actual[1].runs) == (
        32,
        25,
        [(2, 29, 4)],
    )
    assert all(actual[doc_id].text == text for doc_id, text in rows[1:])
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(ValueError, match="at least 3"):
        collapse_periodic_runs(result, min_repeats=2)


def test_summary_reports_first_run_with_most_repeats(spark):
    words = [*"abcdefg" * 4, *"xy" * 12, *"uvw" * 12]
    actual = collect_by_id(
        queries.summarize_periodic_runs(
            create_documents_df(spark, [(1, "\n".join(words)), (2, None)])
        )
    )
    texts = [
        "0,28,7\n28,24,2\n52,36,3\n",
        " ".join(first_periods(words, all_runs(words))),
        "",
    ]
    runs_hash, collapsed_hash, empty_hash = (
        sha256(text.encode()).hexdigest() for text in texts
    )
    assert actual[1] == (1, 3, 28, 24, 2, 12_000, runs_hash, collapsed_hash)
    assert actual[2] == (2, 0, None, None, None, None, empty_hash, empty_hash)


def test_collapses_very_long_runs(spark):
    chapter = generate_text(1, 60_000)
    rows = [
        (1, f"{chapter} " * 4),
        (2, "again " * 500_000),
        (3, ("a b " * 20 + "c ") * 5000),
    ]
    actual = collect_by_id(collapse_periodic_runs(create_documents_df(spark, rows)))
    assert (actual[1].text, actual[1].runs) == (f"{chapter} ", [(0, 240_000, 60_000)])
    assert (actual[2].text, actual[2].runs) == ("again ", [(0, 500_000, 1)])
    assert (actual[3].text, len(actual[3].runs)) == ("a b c ", 5001)


def test_edge_case_rows_pass_through_unchanged(odd, no_documents):
    result = collapse_periodic_runs(odd.selectExpr("*", "7 AS Runs"))
    assert result.columns == [*odd.columns, "n_words", "n_dropped", "runs"]
    rows = result.collect()
    assert sorted(row.text for row in rows) == sorted(
        row[1] or "" for row in make_edge_case_rows()
    )
    assert {(row.start, row["a.b"], row.n_dropped) for row in rows} == {
        ("own", "own", 0)
    }
    assert collapse_periodic_runs(no_documents).count() == 0
    assert find_runs_in_texts([[]]) == [[]]
