import random
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm import queries_sql, spelling
from larder.llm.count_trie import CountTrie, WordBatch, search
from larder.sources.tables import read_table, create_small_df
from tests.llm.support import (
    assert_matches_sql,
    collect_by_id,
    create_documents_df,
    with_conflicting_columns,
    word,
)

SCHEMA = "word string, n long"


def is_one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force_near_pairs(words):
    return [
        list(pair)
        for pair in combinations(sorted(words), 2)
        if is_one_edit_apart(*pair)
    ]


# "a" and "n" map to the same character group, and the prefixes make counts and lengths wrap around.
@settings(deadline=None)
@given(
    st.sampled_from(["", "a" * 14, "b" * 2045]),
    st.sets(st.text("anbé漢\U0001f600", max_size=4), min_size=1, max_size=25),
)
def test_trie_finds_each_single_edit_pair_once(prefix, suffixes):
    words = WordBatch([prefix + suffix for suffix in suffixes])
    pairs = zip(*CountTrie(words).near(words))
    actual = [sorted((words.words[a], words.words[b])) for a, b in pairs]
    assert sorted(actual) == [
        [prefix + a, prefix + b] for a, b in brute_force_near_pairs(suffixes)
    ]


def test_edit_budget_prunes_nearly_all_candidates():
    words = WordBatch([word(n) for n in range(1000, 21_000)])
    leaves, leaf_sizes = np.unique(words.paths, return_counts=True)
    has_node = CountTrie(words).has_node
    matched_paths = [
        paths
        for length_diff in (0, 1)
        for _, paths in search(words, length_diff, has_node)
    ]
    n_candidates = leaf_sizes[
        np.searchsorted(leaves, np.concatenate(matched_paths))
    ].sum()
    assert n_candidates < 0.01 * 20_000**2


@pytest.mark.parametrize("page_words", [60, spelling.WORDS_PER_PAGE])
def test_finds_all_pairs_across_pages_and_in_oversized_leaf(
    spark, configure, page_words
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(7)
    anagrams = rng.sample(["".join(letters) for letters in permutations("abcden")], 200)
    random_words = [
        "".join(rng.choices("abcdé", k=rng.randint(4, 6))) for _ in range(400)
    ]
    words = {*anagrams, *random_words}
    pairs = spelling.find_single_edit_pairs(
        create_small_df(spark, [(w, 1) for w in words], SCHEMA), page_words
    )
    assert sorted(
        sorted((row.word, row.other)) for row in pairs.collect()
    ) == brute_force_near_pairs(words)


def test_group_variants_selects_forms_breaks_ties_and_resolves_roots(spark):
    chain = [("x" * (9 - step), 10**step) for step in range(7)]
    counts = [
        ("colour", 20),
        ("colouz", 20),
        ("colou", 2),
        ("color", 3),
        ("alone", 1),
        *chain,
    ]
    actual = collect_by_id(
        spelling.group_variants(create_small_df(spark, counts, SCHEMA)), "word"
    )
    assert actual["colou"] == ("colou", "colour", "colour", 2, 3, 20)
    assert actual["color"] == ("color", None, "color", 3, 2, None)
    assert actual["alone"] == ("alone", None, "alone", 1, 0, None)
    assert {actual[variant].root for variant, _ in chain} == {"xxx"}
    with pytest.raises(ValueError, match="circle"):
        spelling.group_variants(create_small_df(spark, counts, SCHEMA), min_ratio=1)


def test_sample_matches_sql(spark, sample, sample_documents):
    words = spelling.extract_words(read_table(spark, sample, "documents"))
    result = spelling.group_variants(spelling.count_spellings(words), page_words=3000)
    sql = queries_sql.SPELLING_VARIANTS.format(words=queries_sql.EXTRACTED_WORDS)
    assert_matches_sql(result, sql, sample_documents)


def test_extract_words_lowercases_only_ascii(spark):
    words = spelling.extract_words(
        create_documents_df(spark, [(1, "1ÉtÉ's Œuf×Y"), (2, None)])
    )
    assert [row.word for row in words.collect()] == ["ÉtÉ", "s", "uf×y"]


def test_handles_edge_case_rows(spark, odd, no_documents):
    long_word = "ab" * 300_000
    rows = [(None, 5), ("gone", None), ("none", 0), ("", 1), ("a", 4), ("a", 6)]
    rows += [(long_word, 50), (long_word[1:], 5)]
    vocabulary = with_conflicting_columns(
        create_small_df(spark, rows, SCHEMA), "form", "page"
    )
    actual = collect_by_id(spelling.group_variants(vocabulary), "word")
    roots = {variant: row.root for variant, row in actual.items()}
    assert roots == {"": "a", "a": "a", long_word: long_word, long_word[1:]: long_word}
    assert spelling.count_spellings(spelling.extract_words(odd)).count() > 1000
    empty_vocabulary = spelling.count_spellings(spelling.extract_words(no_documents))
    assert spelling.group_variants(empty_vocabulary).count() == 0
