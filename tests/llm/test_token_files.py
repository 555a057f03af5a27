import os
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from larder.llm import queries, token_files
from larder.llm.tokenizer import Encoder, RankEncoder, default_tokenizer_path
from tests.llm.support import create_documents_df, make_edge_case_rows, generate_text

WHITESPACE = [" ", "  ", "\n", "\t", "\u00a0", "\u2003", "\u3000", "\x1c", "\x85"]
TEXT_FRAGMENTS = [
    *WHITESPACE,
    "a",
    "Z",
    "é",
    "漢",
    "ก",
    "\U0001f600",
    "1",
    "'s",
    ".",
    ",",
    "<|endoftext|>",
    "x" * 70,
]


@cache
def encoders(path):
    return Encoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


def library_ids(text, path=None):
    _, tokenizer = encoders(path or default_tokenizer_path())
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    encoder = encoders(default_tokenizer_path())[0]
    encoded = encoder.encode([text.encode() for text in texts])
    assert encoder.by_word and [ids.tolist() for ids in encoded] == list(
        map(library_ids, texts)
    )


@pytest.mark.parametrize("kind", [Encoder, RankEncoder])
def test_encoders_match_reference_tokenizer_when_cache_is_full(
    sample_documents, monkeypatch, kind
):
    monkeypatch.setattr("larder.llm.tokenizer.CACHED_PIECES", 5000)
    base_encoder, tokenizer = encoders(default_tokenizer_path())
    tokens = tokenizer.decode_batch(
        [[n] for n in range(base_encoder.largest_id() + 1)], False
    )
    shuffled_ids = np.random.default_rng(0).permutation(len(tokens))
    texts = [
        "".join(tokens),
        "".join(tokens[n] for n in shuffled_ids),
        " 漢字 Привет\nété <|endoftext|>",
    ]
    texts += sample_documents["text"].to_pylist()[:300]
    encoder = kind(base_encoder.definition)
    for batch in (texts[:100], texts[100:], [""], texts[:3]):
        assert [
            ids.tolist() for ids in encoder.encode([text.encode() for text in batch])
        ] == [
            encoding.ids
            for encoding in tokenizer.encode_batch(batch, add_special_tokens=False)
        ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = encoders(path)[0]
    assert not encoder.by_word
    assert encoder.encode([b"Two  Words"])[0].tolist() == library_ids(
        "Two  Words", path
    )


@pytest.mark.parametrize(("id_bits", "plane_bits"), [(24, 8), (17, 1)])
@pytest.mark.parametrize("n_ids", [1, 64, 1003])
def test_bit_plane_compression_round_trip(n_ids, id_bits, plane_bits):
    ids = np.random.default_rng(1).integers(1 << 17, size=n_ids, dtype=np.uint32)
    frames = token_files.compress(ids, id_bits, plane_bits, block_ids=64)
    assert len(frames) == -(-n_ids // 64) * id_bits // plane_bits
    assert (
        token_files.decompress(frames, n_ids, id_bits, plane_bits).tolist()
        == ids.tolist()
    )


def test_sample_round_trip_across_multiple_shards(
    spark, sample, sample_documents, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected, offset = [], 0
    for doc in sample_documents.sort_by("doc_id").to_pylist():
        ids = np.array([*library_ids(doc["text"]), 2], "<u4")
        expected.append((doc["doc_id"], offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert (
        sorted(map(tuple, queries.stored_token_ids(spark, sample).collect()))
        == expected
    )


def test_reads_document_range_from_bit_planes(spark, tmp_path):
    docs = create_documents_df(
        spark, [(n, generate_text(n, 50)) for n in reversed(range(40))]
    )
    token_files.write_token_files(
        docs, str(tmp_path), end_id=70_000, plane_bits=1, block_ids=256
    )
    rows = sorted(
        token_files.read_token_files(spark, str(tmp_path), doc_range=(7, 9)).collect()
    )
    assert [row.ids for row in rows] == [
        [*library_ids(generate_text(n, 50)), 70_000] for n in (7, 8, 9)
    ]
    assert rows[0].start == sum(
        len(library_ids(generate_text(n, 50))) + 1 for n in range(7)
    )
    with pytest.raises(AnalysisException):
        token_files.write_token_files(docs, str(tmp_path), end_id=2)


def test_handles_edge_case_rows_and_empty_input(spark, odd, no_documents, tmp_path):
    token_files.write_token_files(odd, f"{tmp_path}/odd", end_id=2)
    rows = (
        token_files.read_token_files(spark, f"{tmp_path}/odd")
        .orderBy("start")
        .collect()
    )
    assert [row.doc_id for row in rows] == [-1, 1, 2, 3, 4, 5, 6, 6, 7, 7, None]
    assert sorted(row.ids for row in rows) == sorted(
        [*library_ids(row[1]), 2] for row in make_edge_case_rows()
    )
    token_files.write_token_files(no_documents, f"{tmp_path}/none", end_id=2)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0
