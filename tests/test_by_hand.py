"""Test tie-breaking and null handling against hand-computed expected values."""

from datetime import datetime

import numpy as np
import pytest

from larder import Feature, FeatureSpec
from larder.operators import quality, sampling, versions, words
from larder.sources.tables import create_small_df


def test_vocabulary_ranking_breaks_ties_by_code_point_and_ignores_null_lines(spark):
    df = create_small_df(
        spark, [("b a B",), (None,), ("é z a\x0b",), ("c c c c",)], "value string"
    )
    assert words.rank_vocabulary(words.count_words(df)).collect() == [
        ("c", 4, 1, 0.4),
        ("a", 2, 2, 0.6),
        ("b", 2, 3, 0.8),
        ("z", 1, 4, 0.9),
        ("é", 1, 5, 1.0),
    ]


def test_count_word_pairs_handles_null_blank_duplicate_and_unicode_lines(spark):
    texts = [
        None,
        "",
        " \t",
        "alone",
        "a bc",
        "a bc",
        " AB\x0b\nc ",
        "a a a",
        "é\xa0x \u3000 \0",
    ]
    df = create_small_df(spark, [(text,) for text in texts], "value string")
    assert sorted(words.count_word_pairs(df).collect()) == [
        ("a", "a", 2, 0.5),
        ("a", "bc", 2, 0.5),
        ("ab", "c", 1, 1.0),
        ("é\xa0x", "\u3000", 1, 1.0),
        ("\u3000", "\0", 1, 1.0),
    ]


def test_latest_versions_handles_tied_and_null_timestamps(spark):
    noon = datetime(2025, 3, 3, 12)
    rows = [
        ("edit beats export", noon, None, 9),
        ("edit beats export", noon, 1, None),
        ("undated is oldest", None, 7, None),
        ("undated is oldest", noon, None, 2),
        ("greater id wins", noon, 4, None),
        ("greater id wins", noon, 3, None),
    ]
    schema = "code string, modified_at timestamp_ntz, update_id long, row_id long"
    latest_df = versions.latest_versions(create_small_df(spark, rows, schema))
    assert sorted(latest_df.collect()) == [rows[1], rows[4], rows[3]]


def test_counts_invalid_patterns_across_twenty_features(spark):
    spec = FeatureSpec(tuple(Feature(f"f{n}", 0, 1) for n in range(20)))
    invalid_patterns = [(), (), (0,), (19,), (0, 19), (0, 19), (7, 19)]
    rows = [
        ["x" if n in pattern else "1" for n in range(20)]
        for pattern in invalid_patterns
    ]
    df = create_small_df(
        spark, rows, ", ".join(f"{name} string" for name in spec.names)
    )
    assert sorted(quality.count_invalid_patterns(df, spec).collect()) == [
        ("", 2, 2 / 7, 2),
        ("f0", 1, 1 / 7, 3),
        ("f0,f19", 2, 2 / 7, 6),
        ("f19", 1, 1 / 7, 3),
        ("f7,f19", 1, 1 / 7, 4),
    ]


def test_stratified_sample_is_deterministic_and_unbiased_by_distance(spark):
    df = spark.range(4000).selectExpr(
        "id", "id % 2 AS cluster_id", "id / 4000 AS distance"
    )
    sampled = sampling.stratified_sample(df, ["cluster_id"], "id", 200).collect()
    resampled = sampling.stratified_sample(
        df.repartition(3), ["cluster_id"], "id", 200
    ).collect()
    assert sorted(sampled) == sorted(resampled) and {row.weight for row in sampled} == {
        10
    }
    bin_counts = np.histogram([row.distance for row in sampled], bins=4, range=(0, 1))[
        0
    ]
    assert bin_counts == pytest.approx([100] * 4, abs=30)
