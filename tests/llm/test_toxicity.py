"""Tests for the toxicity classifier. The insults used here are invented words."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import queries, string_kernel, toxicity
from larder.sources.tables import create_small_df
from tests.llm.support import create_documents_df, make_edge_case_rows, generate_text

INSULTS = ["dimwhistle", "gormclod", "fopdoodle"]


def compute_subsequence_weights(word):
    padded, weights = f"^{word}$", Counter()
    for indices in combinations(range(len(padded)), string_kernel.SUBSEQUENCE_LENGTH):
        skipped = indices[-1] - indices[0] + 1 - len(indices)
        if skipped <= string_kernel.MAX_SKIPPED_CHARS:
            weights["".join(padded[i] for i in indices)] += string_kernel.DECAY**skipped
    norm = np.linalg.norm(list(weights.values()))
    return {key: weight / norm for key, weight in weights.items()}


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    insults = [rng.choice(INSULTS) * (n % 4 == 0) for n in range(300)]
    texts = [
        f"{generate_text(n, 9)}. {generate_text(-n, 4)} {w} {generate_text(n + 999, 3)}"
        for n, w in enumerate(insults)
    ]
    return toxicity.fit(texts, np.arange(300) % 4 == 0, n_landmarks=90)


def test_kernel_and_nystrom_features_match_brute_force():
    words = ["a", "banana", "bandana", "nanab", "äöü"]
    vectors = [compute_subsequence_weights(word) for word in words]
    expected = np.array(
        [[sum(w * b.get(k, 0) for k, w in a.items()) for b in vectors] for a in vectors]
    )
    landmarks = string_kernel.Landmarks(words)
    [kernel] = landmarks.kernel(words)
    np.testing.assert_allclose(kernel, expected**string_kernel.DEGREE, atol=1e-6)
    features = kernel @ landmarks.whitening()
    np.testing.assert_allclose(features @ features.T, kernel, atol=1e-4)


@pytest.mark.parametrize(
    "insult",
    ["GORMCLOD", "g o r m c l o d", "fop.doo*dle", "dimwhixstle", "fopdooodle"],
)
def test_detects_obfuscated_insults_at_end_of_long_text(model, insult):
    clean_text = generate_text(5000, 3000)
    assert list(
        model.scores([clean_text, f"{clean_text} you {insult}!"]) >= toxicity.THRESHOLD
    ) == [False, True]


def test_scores_match_brute_force(model):
    landmarks = [compute_subsequence_weights(word) for word in model.landmarks.words]

    def score_word(word):
        vector = compute_subsequence_weights(word)
        kernel = [
            sum(w * landmark.get(k, 0) for k, w in vector.items())
            for landmark in landmarks
        ]
        return np.array(kernel) ** string_kernel.DEGREE @ model.weights

    words = ["gormclod", "fopdodle", "ba"]
    texts = [
        [generate_text(7000, 9), f"{generate_text(7001, 4)} {word}"] for word in words
    ]
    margins = [
        max(sum(map(score_word, s.split())) for s in text) + model.bias
        for text in texts
    ]
    odds = np.exp(toxicity.SLOPE * np.array(margins)) * 0.7 / 0.3
    scores = model.scores([". ".join(text) for text in texts])
    np.testing.assert_allclose(scores, odds / (1 + odds), atol=1e-3)


def test_training_sentence_limits_are_configurable(monkeypatch):
    sizes, original_fit = [], toxicity._fit_sentences

    def fit_spy(landmarks, toxic, clean):
        sizes.append((len(toxic), len(clean)))
        return original_fit(landmarks, toxic, clean)

    monkeypatch.setattr(toxicity, "_fit_sentences", fit_spy)
    texts = [f"{generate_text(n, 6)} {INSULTS[0] * (n % 2)}" for n in range(160)]
    toxicity.fit(
        texts, np.arange(160) % 2 == 1, 30, max_toxic_sentences=8, negatives_per_round=5
    )
    assert (
        sizes[0] == (8 + 8 // toxicity.OBFUSCATION_INTERVAL, 5) and sizes[-1][1] <= 15
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    is_held_out = "crc32(string(doc_id)) % 3 = 1"
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    flipped_df = labels_df.withColumn(
        "toxic", F.expr(f"if({is_held_out}, 1 - toxic, toxic)")
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    scores = [
        queries.toxicity_scores(spark, tables).collect()
        for tables in (sample, tmp_path)
    ]
    assert sorted(scores[0]) == sorted(scores[1])


def test_held_out_accuracy(spark, sample):
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    held_out_df = (
        queries.toxicity_scores(spark, sample)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(
        held_out_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[1] >= 0.75 and positive_rates[0] <= 0.02


def test_handles_edge_case_rows_and_empty_input(spark, model, odd, no_documents):
    rows = toxicity.score_toxicity(odd, model).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in rows)
    assert toxicity.score_toxicity(no_documents, model).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [(1, 1)], [(1, 0), (1, 1), (2, 1), (3, 0), (None, 1), (6, None)]]
)
def test_predicts_non_toxic_when_training_data_is_insufficient(
    spark, odd, labels, caplog
):
    model = toxicity.train(
        odd, create_small_df(spark, labels, "doc_id long, toxic int")
    )
    assert "finds nothing toxic" in caplog.text
    assert (
        toxicity.score_toxicity(
            create_documents_df(spark, [(1, generate_text(1, 40))]), model
        )
        .first()
        .predicted
        == 0
    )
