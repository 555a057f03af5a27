"""Score document toxicity with a sentence-level string-kernel SVM.

The kernel of two sentences is the sum of the subsequence kernels of their words. With Nystroem
landmarks the SVM is linear in that sum, so each word's contribution to the margin is computed once
and cached. A document's score is its maximum sentence score, regardless of document length.
"""

from __future__ import annotations

import logging
import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import chain, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm import corpus
from larder.llm.string_kernel import Landmarks, fit_svm

log = logging.getLogger(__name__)

MAX_SENTENCE_WORDS = 16
MAX_CACHED_WORDS = 700_000

MINING_ROUNDS = 3
NEGATIVES_PER_ROUND = 2000
MAX_TOXIC_SENTENCES = 2000
OBFUSCATION_INTERVAL = 8
COST = 3.0

STEM_LENGTHS = (5, 7)
MIN_PRECISION = 0.75
CERTAIN = 0.01
PLAUSIBLE = 10.0

# The score is a logistic function of the margin, equal to 0.7 at the decision boundary.
THRESHOLD = 0.7
SLOPE = 4.0

_SENTENCE_END = re.compile(r"[.!?](?:\s|$)|\n")
_SPELLED_OUT = re.compile(r" \w \w(?: \w)+(?!\w)")
_NOT_A_WORD = re.compile(r"[^\w\s\0]+|_")


@dataclass(frozen=True)
class Sentences:
    """A batch of texts as flat ``words``, with each sentence's start offset and source text index.

    Text is lowercased, punctuation inside words is removed, and space-separated letters are joined.
    Long sentences are split into chunks of at most ``MAX_SENTENCE_WORDS`` words.
    """

    words: list[str]
    starts: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[str]) -> Sentences:
        tokenized = []
        for text in texts:
            text = _NOT_A_WORD.sub("", _SENTENCE_END.sub(" \0 ", f" {text.lower()}"))
            text = _SPELLED_OUT.sub(lambda match: " " + match[0].replace(" ", ""), text)
            tokenized.append([sentence.split() for sentence in text.split("\0")])
        lengths = np.fromiter(map(len, chain.from_iterable(tokenized)), np.int64)
        n_chunks = -(-lengths // MAX_SENTENCE_WORDS)
        offsets = (
            corpus.concat_ranges(np.zeros_like(n_chunks), n_chunks) * MAX_SENTENCE_WORDS
        )
        text_indices = np.repeat(
            np.arange(len(tokenized)), [len(text) for text in tokenized]
        )
        words = list(chain.from_iterable(chain.from_iterable(tokenized)))
        starts = np.repeat(np.cumsum(lengths) - lengths, n_chunks) + offsets
        return cls(words, starts, np.repeat(text_indices, n_chunks))

    def spans(self) -> list[slice]:
        return list(map(slice, self.starts, [*self.starts[1:], len(self.words)]))


@dataclass
class ToxicityModel:
    """A sentence SVM whose margin is ``bias`` plus each word's kernel row times ``weights``."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    _seen: dict[str, float] = field(default_factory=dict, repr=False, compare=False)

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        sentences = Sentences.of(texts)
        max_margins = np.full(len(texts), -np.inf)
        if sentences.words:
            np.maximum.at(max_margins, sentences.texts, self.margins(sentences))
        return 1 / (
            1 + (1 / THRESHOLD - 1) * np.exp(-SLOPE * max_margins.clip(-50, 50))
        )

    def margins(self, sentences: Sentences) -> np.ndarray:
        return (
            np.add.reduceat(self.shares(sentences.words), sentences.starts) + self.bias
        )

    def shares(self, words: list[str]) -> np.ndarray:
        """Return each word's contribution to the margin."""
        if len(self._seen) > MAX_CACHED_WORDS:
            self._seen.clear()
        contributions = np.fromiter(
            map(self._seen.get, words, repeat(np.nan)), np.float64, len(words)
        )
        miss_indices = np.flatnonzero(np.isnan(contributions)).tolist()
        new_words = list(dict.fromkeys(words[i] for i in miss_indices))
        batches = (
            np.einsum("ij,j->i", rows, self.weights)
            for rows in self.landmarks.kernel(new_words)
        )
        self._seen.update(
            zip(new_words, chain.from_iterable(batch.tolist() for batch in batches))
        )
        contributions[miss_indices] = [self._seen[words[i]] for i in miss_indices]
        return contributions


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and ``predicted`` for each input row.

    ``predicted`` is 1 if the score is at least ``THRESHOLD``. Scores depend only on the text, which
    is never truncated. Null texts and texts without words score approximately 0.
    """
    shared_model = corpus.Shared(docs.sparkSession, model)

    def score_batch(texts: list[bytes], _) -> dict:
        return {
            "score": shared_model.value.scores(
                [text.decode(errors="replace") for text in texts]
            )
        }

    scored = corpus.map_texts(
        docs.select("doc_id", "text"), score_batch, "score double", keep=["doc_id"]
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 2000,
    max_chars: int = 8000,
    n_landmarks: int = 768,
    max_toxic_sentences: int = MAX_TOXIC_SENTENCES,
    negatives_per_round: int = NEGATIVES_PER_ROUND,
) -> ToxicityModel:
    """Train a model on the documents that have ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Training uses a bounded sample: the first ``max_documents`` ids per class in hash order,
    filtered to texts of at most ``max_chars`` characters. The SVM uses at most
    ``max_toxic_sentences`` evenly spaced toxic sentences, and adds up to ``negatives_per_round``
    clean sentences in each of the ``MINING_ROUNDS``.

    Rows with a null id, label or text are dropped, and texts are deduplicated. A text with
    conflicting labels is treated as toxic. If the remaining data cannot distinguish the classes,
    a warning is logged and the model predicts non-toxic for every input.
    """
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int")).dropna().distinct()
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    class_samples = [
        valid_labels.filter(f"toxic = {label}").orderBy(*sort_keys).limit(max_documents)
        for label in (0, 1)
    ]
    sample = (
        docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
        .join(F.broadcast(class_samples[0].union(class_samples[1])), "doc_id")
        .filter(F.length("text") <= max_chars)
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("text"))
        .limit(2 * max_documents)
        .toArrow()
    )
    texts = sample["text"].to_pylist()
    toxic = sample["toxic"].to_numpy() == 1
    return fit(texts, toxic, n_landmarks, max_toxic_sentences, negatives_per_round)


def fit(
    texts: Sequence[str],
    toxic: np.ndarray,
    n_landmarks: int = 768,
    max_toxic_sentences: int = MAX_TOXIC_SENTENCES,
    negatives_per_round: int = NEGATIVES_PER_ROUND,
) -> ToxicityModel:
    """Fit a model to labelled sentences or longer texts using hard negative mining.

    All sentences in clean texts are negatives. Sentences in toxic texts are positives if they
    contain a word associated with the toxic class. These words are the initial landmarks. Each
    round then adds the highest-scoring clean sentences as examples and clean words as landmarks.
    """
    sentences = Sentences.of(texts)
    in_toxic_text = toxic[sentences.texts]
    spans = sentences.spans()
    toxic_words = (
        _mine_toxic_words(sentences, spans, toxic)
        if in_toxic_text.any() and not in_toxic_text.all()
        else None
    )
    if not toxic_words:
        message = "No word marks the %d toxic of %d labelled texts; the model finds nothing toxic"
        log.warning(message, toxic.sum(), len(toxic))
        return ToxicityModel(Landmarks(["none"]), np.zeros(1, np.float32), bias=-1.0)
    positives = _build_positive_examples(
        [sentences.words[spans[i]] for i in np.flatnonzero(in_toxic_text)],
        toxic_words,
        max_toxic_sentences,
    )
    clean_indices = np.flatnonzero(~in_toxic_text)
    clean_words = list(
        dict.fromkeys(
            w for i in clean_indices.tolist() for w in sentences.words[spans[i]]
        )
    )
    negative_indices = set(
        clean_indices[:: -(-len(clean_indices) // negatives_per_round)].tolist()
    )
    landmarks = [word for word, _ in toxic_words.most_common(2 * n_landmarks // 3)]
    landmarks_per_round = (n_landmarks - len(landmarks)) // (MINING_ROUNDS - 1)
    for remaining_rounds in reversed(range(MINING_ROUNDS)):
        negatives = [sentences.words[spans[i]] for i in sorted(negative_indices)]
        model = _fit_sentences(Landmarks(landmarks), positives, negatives)
        if remaining_rounds:
            margin_order = np.argsort(
                -model.margins(sentences)[clean_indices], kind="stable"
            )
            negative_indices.update(
                clean_indices[margin_order[:negatives_per_round]].tolist()
            )
            top_word_indices = np.argsort(-model.shares(clean_words), kind="stable")[
                :landmarks_per_round
            ]
            landmarks = list(
                dict.fromkeys([*landmarks, *(clean_words[i] for i in top_word_indices)])
            )
    return model


def _mine_toxic_words(
    sentences: Sentences, spans: list[slice], toxic: np.ndarray
) -> Counter:
    """Return words associated with the toxic class and their document frequencies in that class.

    A word's features are the word itself and its stems. A word is selected if one of its features
    is significantly associated with toxic texts, or, under a looser threshold, if it is the
    strongest predictor in a toxic text. Near-duplicates would inflate the counts, so texts are
    deduplicated by label and minimum shingle hash.
    """
    doc_words = [[] for _ in toxic]
    for text_index, span in zip(sentences.texts.tolist(), spans):
        doc_words[text_index] += sentences.words[span]
    unique_docs = {
        (label, _min_shingle_hash(words)): set(words)
        for label, words in zip(toxic.tolist(), doc_words)
    }

    def get_features(word: str) -> list[str]:
        return [
            f"{word} ",
            *(word[:length] for length in STEM_LENGTHS if len(word) >= length),
        ]

    toxic_counts = Counter()
    clean_counts = Counter()
    word_counts = Counter()
    for (label, _), vocabulary in unique_docs.items():
        (toxic_counts if label else clean_counts).update(
            {feature for word in vocabulary for feature in get_features(word)}
        )
        word_counts.update(sorted(vocabulary) if label else ())
    prior = np.mean([label for label, _ in unique_docs])
    frequency_counts = Counter((toxic_counts + clean_counts).values())

    def compute_log_e_value(feature: str) -> float:
        """Estimate the log count of equally frequent features that look this toxic by chance."""
        hits = toxic_counts[feature]
        total = toxic_counts[feature] + clean_counts[feature]
        if hits < MIN_PRECISION * total:
            return math.inf
        return math.log(
            frequency_counts[total] * math.comb(total, hits)
        ) + hits * math.log(prior)

    log_e_values = {
        word: min(map(compute_log_e_value, get_features(word)))
        for word, count in word_counts.items()
        if count >= MIN_PRECISION * (count + clean_counts[f"{word} "])
    }
    toxic_words = {
        word for word, value in log_e_values.items() if value <= math.log(CERTAIN)
    }
    for (label, _), vocabulary in unique_docs.items():
        best_candidate = min(
            ((log_e_values.get(word, math.inf), word) for word in vocabulary),
            default=(math.inf, ""),
        )
        if label and best_candidate[0] <= math.log(PLAUSIBLE):
            toxic_words.add(best_candidate[1])
    return Counter(
        {word: count for word, count in word_counts.items() if word in toxic_words}
    )


def _min_shingle_hash(words: list[str]) -> int:
    shingles = (
        " ".join(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return min(
        xxhash.xxh3_64_intdigest(shingle.encode(errors="replace"))
        for shingle in shingles
    )


def _build_positive_examples(
    sentences: list[list[str]], toxic_words: Counter, limit: int
) -> list[list[str]]:
    """Sample sentences with toxic words, augmenting some by inserting a letter into those words."""
    positives = [
        words for words in sentences if not toxic_words.keys().isdisjoint(words)
    ]
    positives = positives[:: -(-len(positives) // limit)]
    rng = np.random.default_rng(0)

    def obfuscate(word: str) -> str:
        position = rng.integers(1, max(len(word), 2))
        return (
            word[:position] + rng.choice(list(string.ascii_lowercase)) + word[position:]
        )

    to_augment = positives[::OBFUSCATION_INTERVAL]
    return positives + [
        [obfuscate(w) if w in toxic_words else w for w in words] for words in to_augment
    ]


def _fit_sentences(
    landmarks: Landmarks, toxic: list[list[str]], clean: list[list[str]]
) -> ToxicityModel:
    examples = [*toxic, *clean]
    kernel_sums = []
    for start in range(0, len(examples), 256):
        batch = examples[start : start + 256]
        kernel_rows = np.vstack([*landmarks.kernel(list(chain.from_iterable(batch)))])
        kernel_sums.append(
            np.add.reduceat(kernel_rows, np.cumsum([0, *map(len, batch[:-1])]))
        )
    whitening = landmarks.whitening()
    labels = np.repeat([1, -1], [len(toxic), len(clean)]).astype(np.float32)
    weights, bias = fit_svm(np.vstack(kernel_sums) @ whitening, labels, COST)
    return ToxicityModel(landmarks, (whitening @ weights).astype(np.float32), bias)
