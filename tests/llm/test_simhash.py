import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.llm import components, gray_index, hashing, queries, simhash
from larder.sources.tables import create_small_df
from tests import support
from tests.llm.support import create_documents_df, make_edge_case_rows, generate_text


def partition(nodes, edges):
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {node: find(node) for node in nodes}


def brute_force_near_pairs(codes, max_distance):
    values = np.array(codes).astype(np.uint64)
    return np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    ).tolist()


def test_fingerprints_are_consistent_with_spark_xxhash64(spark):
    texts = [
        "One TWO\tthree four  five four five",
        "fewer Wörds É",
        "a b c d a b c d a b",
    ]
    for text, words in zip(
        texts, ["one two three four five four five", "fewer wörds É", texts[2]]
    ):
        words = words.split()
        shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        hashes = (
            spark.range(1).select(*(F.xxhash64(F.lit(s)) for s in shingles)).first()
        )
        votes = [
            2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)
        ]
        [actual] = simhash.compute_fingerprints([text.encode()], 4)
        assert actual == sum(v << bit for bit, v in enumerate(votes))


def test_span_hashes_match_xxhash_library_for_all_lengths():
    rng = np.random.default_rng(0)
    data = rng.bytes(1000)
    lengths = rng.permutation(np.repeat(np.arange(300), 160))
    starts = rng.integers(0, 1001 - lengths)
    expected = [
        xxhash.xxh64_intdigest(data[i : i + n], 42) for i, n in zip(starts, lengths)
    ]
    assert hashing.xxh64_spans(data, starts, lengths, 42).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(st.text("aB É\t\n\x0b\x1c\xa0", max_size=30), min_size=1),
    st.integers(1, 5),
)
def test_fingerprints_match_brute_force(texts, size):
    def compute_expected_fingerprint(text):
        words = text.lower().split()
        shingles = [
            words[i : i + size] for i in range(max(len(words) - size + 1, bool(words)))
        ]
        hashes = [
            xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles
        ]
        return sum(
            1 << b
            for b in range(64)
            if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
        )

    texts = [text.encode() for text in [*texts, texts[0] * 200]]
    assert simhash.compute_fingerprints(texts, size).tolist() == list(
        map(compute_expected_fingerprint, texts)
    )


def test_sample_matches_brute_force(spark, sample):
    rows = queries.simhash_groups(spark, sample).orderBy("doc_id").collect()
    roots = partition(
        range(len(rows)),
        brute_force_near_pairs([np.uint64(int(r.fingerprint, 16)) for r in rows], 4),
    )
    assert [row.component_id for row in rows] == [
        rows[roots[n]].doc_id for n in range(len(rows))
    ]


def test_adjacent_gray_codes_differ_in_one_bit():
    codes = np.arange(1024, dtype=np.uint64)
    sorted_codes = codes[np.argsort(gray_index.gray_rank(codes))]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


@pytest.mark.parametrize("n_orders", [1, 2, 3, 5])
def test_every_four_bit_difference_is_within_budget_for_some_order(n_orders):
    xor_masks = np.array(
        [*map(sum, combinations([1 << n for n in range(64)], 4))], np.uint64
    )
    orders = gray_index.build_rotated_orders(n_orders, 4)
    assert np.any([order.within_budget(xor_masks) for order in orders], axis=0).all()
    assert not any(order.within_budget(np.uint64(0b11111 << 30)) for order in orders)


def test_cumulative_distance_budget_prunes_nearly_all_pairs(monkeypatch):
    codes = np.random.default_rng(0).integers(0, 1 << 64, 50_000, np.uint64)
    comparison_counts = []
    original_within_budget = gray_index.GrayOrder.within_budget

    def spy_within_budget(order, xor_masks):
        comparison_counts.append(len(xor_masks))
        return original_within_budget(order, xor_masks)

    monkeypatch.setattr(gray_index.GrayOrder, "within_budget", spy_within_budget)
    for order in gray_index.build_rotated_orders(gray_index.NUM_ORDERS, 4):
        assert min(max_distance for _, max_distance in order.budget) > 0
        assert not list(
            gray_index.find_candidate_pairs(
                order, [codes[np.argsort(order.ranks(codes))]]
            )
        )
    assert sum(comparison_counts) < 0.005 * len(codes) ** 2 / 2


@pytest.mark.parametrize(
    ("page_size", "n_orders"), [(6, 3), (20, 1), (gray_index.PAGE_SIZE, 3)]
)
def test_dense_clusters_stay_connected_across_pages(
    spark, configure, page_size, n_orders
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", page_size > 6)
    rng = random.Random(1)

    def flip_random_bits(code, n_bits, positions):
        return code ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    centres = [rng.getrandbits(64) for _ in range(60)]
    codes = {
        flip_random_bits(centres[0], rng.randrange(12), range(20, 64))
        for _ in range(300)
    }
    codes |= {
        flip_random_bits(centre, n_bits, range(64))
        for centre in centres
        for n_bits in (0, 4, 5)
    }
    codes = np.array(sorted(codes), np.uint64).view(np.int64).tolist()
    df = create_small_df(spark, [(code,) for code in codes], "code long")
    edges = gray_index.find_hamming_edges(df, 4, page_size, n_orders).collect()
    expected = [(codes[a], codes[b]) for a, b in brute_force_near_pairs(codes, 4)]
    assert partition(codes, edges) == partition(codes, expected)


def test_connected_components_of_chain_and_star_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = random.Random(2).sample(range(1000), 200)
    edges = [*zip(chain, chain[1:]), *((5000, 5001 + n) for n in range(100)), (-1, -2)]
    roots = dict(
        components.connected_components(
            create_small_df(spark, edges, "a long, b long")
        ).collect()
    )
    assert len(set(roots.values())) == 3
    assert partition(roots, roots.items()) == partition(roots, edges)


def test_deduplication_keeps_one_row_per_group(spark, odd):
    near_duplicates = create_documents_df(
        spark,
        [(20, generate_text(6, 40).upper()), (21, generate_text(5, 200_000) + " more")],
    )
    docs = odd.unionByName(near_duplicates, allowMissingColumns=True)
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == odd.columns
    assert (
        sorted(str(row.doc_id) for row in deduplicated.collect())
        == "-1 1 2 5 6 7 7 None".split()
    )


def test_deduplication_does_not_shuffle_text(spark):
    rows = [(n, generate_text(n % 30, 5000)) for n in range(40)]
    with support.measured(spark) as metrics:
        assert (
            len(
                simhash.drop_near_duplicates(create_documents_df(spark, rows)).collect()
            )
            == 30
        )
    assert metrics["shuffleWriteBytes"] < 0.02 * sum(len(text) for _, text in rows)


def test_handles_edge_case_rows(odd, no_documents):
    rows = simhash.near_duplicate_groups(odd).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert {(r.fingerprint, r.component_id) for r in rows if r.doc_id in (2, 3, 4)} == {
        ("0" * 16, 2)
    }
    assert simhash.near_duplicate_groups(no_documents).count() == 0
