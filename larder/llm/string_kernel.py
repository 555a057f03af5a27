"""A gap-weighted subsequence kernel on words (Lodhi et al., JMLR 2002), and an SVM for it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

from larder.llm.corpus import concat_ranges

SUBSEQUENCE_LENGTH = 3
MAX_SKIPPED_CHARS = 2
DECAY = 0.5
DEGREE = 3
WORDS_PER_BATCH = 1024

_SUBSEQUENCE_OFFSETS = [
    (0, *rest)
    for rest in combinations(
        range(1, SUBSEQUENCE_LENGTH + MAX_SKIPPED_CHARS), SUBSEQUENCE_LENGTH - 1
    )
]
_CODE_BITS = 16


class Landmarks:
    """The landmark words against which the Nyström method evaluates the kernel.

    Word similarity is based on shared subsequences, each weighted by ``DECAY`` per skipped
    character, so an inserted character lowers the similarity without zeroing it. The kernel is that
    similarity, normalized and raised to the power ``DEGREE`` to suppress coincidental matches.
    """

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        word_indices, features, weights = _subsequence_vectors(self.words)
        order = np.argsort(features, kind="stable")
        self._owners = word_indices[order]
        self._weights = weights[order]
        self._features, self._starts, self._counts = np.unique(
            features[order], return_index=True, return_counts=True
        )

    def kernel(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the words-by-landmarks kernel matrix in batches of rows."""
        for start in range(0, len(words), WORDS_PER_BATCH):
            batch = words[start : start + WORDS_PER_BATCH]
            word_indices, features, weights = _subsequence_vectors(batch)
            positions = np.searchsorted(self._features, features).clip(
                max=len(self._features) - 1
            )
            counts = self._counts[positions] * (self._features[positions] == features)
            matches = concat_ranges(self._starts[positions], counts)
            flat_indices = (
                np.repeat(word_indices * len(self.words), counts)
                + self._owners[matches]
            )
            products = np.repeat(weights, counts) * self._weights[matches]
            similarities = np.bincount(
                flat_indices, products, len(batch) * len(self.words)
            ).astype(np.float32)
            kernel_values = similarities.copy()
            for _ in range(DEGREE - 1):
                kernel_values *= similarities
            yield kernel_values.reshape(len(batch), -1)

    def whitening(self) -> np.ndarray:
        """Return the matrix that maps kernel rows to features whose dot products are the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.vstack([*self.kernel(self.words)]).astype(np.float64)
        )
        above_tolerance = eigenvalues > 1e-4
        return (
            eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
        ).astype(np.float32)


def _subsequence_vectors(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode words with boundary markers as sparse unit vectors: (word index, subsequence, weight)."""
    encoded = "".join(f"^{word}$" for word in words).encode(
        "utf-32-le", errors="replace"
    )
    codes = np.frombuffer(encoded, "<u4").astype(np.int64) & ((1 << _CODE_BITS) - 1)
    word_indices = np.repeat(np.arange(len(words)), [len(word) + 2 for word in words])
    keys, decays = [], []
    for offsets in _SUBSEQUENCE_OFFSETS:
        starts = np.flatnonzero(
            word_indices[: -offsets[-1]] == word_indices[offsets[-1] :]
        )
        key = word_indices[starts]
        for offset in offsets:
            key = (key << _CODE_BITS) | codes[starts + offset]
        keys.append(key)
        decays.append(
            np.full(len(key), DECAY ** (offsets[-1] + 1 - SUBSEQUENCE_LENGTH))
        )
    keys, inverse_indices = np.unique(np.concatenate(keys), return_inverse=True)
    weights = np.bincount(inverse_indices, np.concatenate(decays))
    word_indices, features = np.divmod(keys, 1 << _CODE_BITS * SUBSEQUENCE_LENGTH)
    return (
        word_indices,
        features,
        weights / np.sqrt(np.bincount(word_indices, weights**2))[word_indices],
    )


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss by Newton's method and return (weights, bias)."""
    design = np.hstack([features, np.ones((len(features), 1), features.dtype)])
    ridge = np.diag([*np.full(features.shape[1], 1 / cost), 1e-6])
    weights = np.zeros(design.shape[1])
    active = np.ones(len(design), bool)
    for _ in range(30):
        support = design[active]
        weights = np.linalg.solve(support.T @ support + ridge, labels[active] @ support)
        violates_margin = labels * (design @ weights.astype(design.dtype)) < 1
        if (violates_margin == active).all() or not violates_margin.any():
            break
        active = violates_margin
    return weights[:-1], float(weights[-1])
