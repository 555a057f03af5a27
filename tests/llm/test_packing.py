import random
from collections import Counter, defaultdict

import pytest

from larder.llm import packing, queries, simhash
from larder.sources.tables import create_small_df
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    unpack_sequences,
)

SCHEMA = "doc_id long, n_tokens long, source string, cluster_id long"


def make_synthetic_sizes(count):
    """Generate token-count rows where a third share a source and a tenth share a cluster."""
    rng = random.Random(4)
    return [
        (
            n,
            rng.randrange(1, 260),
            "hot" if n % 3 == 0 else f"s{n % 11}",
            0 if n % 10 == 0 else n,
        )
        for n in range(count)
    ]


@pytest.mark.parametrize("max_per_source", [1, 2])
def test_best_fit_assigns_each_piece_to_fullest_compatible_bin(max_per_source):
    pieces = [
        (n % 100 + 1, source, cluster)
        for _, n, source, cluster in make_synthetic_sizes(400)
    ]
    bins, expected = [], []
    for length, source, cluster in pieces:
        open_bins = [
            (100 - sum(p[0] for p in bin_pieces), bin_index)
            for bin_index, bin_pieces in enumerate(bins)
            if sum(p[1] == source for p in bin_pieces) < max_per_source
            and all(p[2] != cluster for p in bin_pieces)
        ]
        _, bin_index = min(
            (b for b in open_bins if b[0] >= length), default=(0, len(bins))
        )
        bins += [[]] * (bin_index == len(bins))
        bins[bin_index] = [*bins[bin_index], (length, source, cluster)]
        expected.append(bin_index)
    assert packing.best_fit(*zip(*pieces), 100, max_per_source)[0] == expected


def test_packs_every_token_exactly_once_within_constraints(spark):
    rows = make_synthetic_sizes(2000)
    sizes = create_small_df(spark, rows, SCHEMA)
    pieces = packing.pack_best_fit(sizes, capacity=100, pieces_per_shard=1000).collect()
    sequences = defaultdict(list)
    positions_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
        positions_by_doc[piece.doc_id] += range(
            piece.token_start, piece.token_start + piece.n_tokens
        )
    assert all(
        sorted(positions_by_doc[doc_id]) == list(range(n_tokens))
        for doc_id, n_tokens, _, _ in rows
    )
    for sequence_pieces in sequences.values():
        ends = [piece.offset + piece.n_tokens for piece in sequence_pieces]
        assert [piece.offset for piece in sequence_pieces] == [0, *ends[:-1]] and ends[
            -1
        ] <= 100
        assert max(Counter(piece.source for piece in sequence_pieces).values()) <= 2
        assert len({piece.cluster_id for piece in sequence_pieces}) == len(
            sequence_pieces
        )
    assert sum(row[1] for row in rows) / (100 * len(sequences)) > 0.96
    repacked = packing.pack_best_fit(
        sizes.repartition(5), capacity=100, pieces_per_shard=1000
    )
    assert sorted(repacked.collect()) == sorted(pieces)


def test_nulls_do_not_trigger_packing_constraints(spark):
    rows = [
        *[(None, 10, None, None)] * 4,
        (1, None, "a", 1),
        (2, 0, "a", 1),
        (3, -5, "a", 1),
    ]
    pieces = packing.pack_best_fit(create_small_df(spark, rows, SCHEMA)).collect()
    assert sorted((p.sequence_id, p.offset) for p in pieces) == [
        (0, n) for n in (0, 10, 20, 30)
    ]


def test_pack_best_fit_handles_edge_case_rows(odd, no_documents):
    sizes = packing.count_tokens(odd).collect()
    pieces = packing.pack_best_fit(packing.count_tokens(odd)).collect()
    assert len(sizes) == len(make_edge_case_rows())
    assert {size.n_tokens for size in sizes if size.doc_id in (2, 3)} == {1}
    assert sum(piece.n_tokens for piece in pieces) == sum(
        size.n_tokens for size in sizes
    )
    assert len({piece.sequence_id for piece in pieces if piece.doc_id == 6}) == 2
    assert packing.pack_best_fit(packing.count_tokens(no_documents)).count() == 0


def test_sample_round_trips_through_packed_sequences(spark, sample, sample_documents):
    sequences = queries.packed_sequences(spark, sample).collect()
    texts = {doc["doc_id"]: doc["text"] for doc in sample_documents.to_pylist()}
    assert unpack_sequences(sequences, queries.EOS_TOKEN_ID) == texts
    groups = dict(
        queries.simhash_groups(spark, sample).select("doc_id", "component_id").collect()
    )
    for sequence in sequences:
        assert len({groups[doc_id] for doc_id in sequence.doc_ids}) == len(
            sequence.pieces
        )
        assert len(sequence.token_ids) == sequence.n_tokens <= 2048

    bins = []
    pieces = [piece for sequence in sequences for piece in sequence.pieces]
    for piece in sorted(
        pieces, key=lambda piece: (-piece.n_tokens, piece.doc_id, piece.piece)
    ):
        candidate_bins = [
            bin_pieces
            for bin_pieces in bins
            if sum(p.n_tokens for p in bin_pieces) + piece.n_tokens <= 2048
            and sum(p.source == piece.source for p in bin_pieces) < 2
            and all(groups[p.doc_id] != groups[piece.doc_id] for p in bin_pieces)
        ]
        best_bin = max(
            candidate_bins,
            key=lambda bin_pieces: sum(p.n_tokens for p in bin_pieces),
            default=[],
        )
        bins += [] if best_bin else [best_bin]
        best_bin.append(piece)
    assert sorted(sequence.pieces for sequence in sequences) == sorted(bins)


def test_near_duplicates_never_share_a_sequence(spark):
    docs = create_documents_df(
        spark,
        [(n, f"{generate_text(1, 3000)} end{n}", "en", f"s{n}") for n in range(4)],
    )
    assert (
        simhash.near_duplicate_groups(docs).select("component_id").distinct().count()
        == 1
    )
    assert packing.pack_sequences(docs, 2, capacity=100_000).count() == 4
    assert (
        packing.pack_sequences(docs, 2, capacity=100_000, near_copies=False).count()
        == 1
    )


def test_sharding_adds_minimal_packing_overhead(spark):
    sizes = create_small_df(
        spark, make_synthetic_sizes(3 * packing.PIECES_PER_SHARD), SCHEMA
    )
    sharded, unsharded = (
        packing.pack_best_fit(sizes, 500, pieces_per_shard=size)
        .select("sequence_id")
        .distinct()
        for size in (packing.PIECES_PER_SHARD, 10**9)
    )
    assert sharded.count() <= 1.005 * unsharded.count()


def test_heavily_duplicated_row_is_distributed_across_shards(spark):
    docs = create_documents_df(
        spark, [(None, "same")] * 200 + [(n, generate_text(n, 20)) for n in range(200)]
    )
    options = {"near_copies": False, "pieces_per_shard": 50}
    sequences = (
        packing.pack_sequences(docs, 2, **options).orderBy("sequence_id").collect()
    )
    shard_counts = Counter(s.sequence_id % 8 for s in sequences if None in s.doc_ids)
    assert shard_counts.total() == 200 and max(shard_counts.values()) < 50
    repacked = packing.pack_sequences(docs.repartition(5), 2, **options)
    assert repacked.orderBy("sequence_id").collect() == sequences


def test_edge_case_rows_are_packed_without_token_loss(odd, no_documents):
    sequences = packing.pack_sequences(odd, 2).collect()
    assert sum(sequence.token_ids.count(2) for sequence in sequences) == len(
        make_edge_case_rows()
    )
    sizes = packing.count_tokens(odd).collect()
    assert sum(s.n_tokens for s in sequences) == sum(size.n_tokens for size in sizes)
    assert sum(6 in sequence.doc_ids for sequence in sequences) == 2
    assert packing.pack_sequences(no_documents, 2).count() == 0
