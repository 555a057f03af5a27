"""A trie keyed on letter counts, for finding words at edit distance 1.

Letters are bucketed into ``NUM_LETTER_GROUPS`` groups. A word's path is its length followed by its
letter count in each group. A single edit decrements at most one count and increments at most one,
so a search visits few branches. Each level stores its value modulo a power of two, which packs a
path into 63 bits and at worst causes more words to share a leaf.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np

from larder.llm.corpus import concat_ranges
from larder.llm.hashing import mix64

NUM_LETTER_GROUPS = 13
COUNT_BITS = 4
LENGTH_BITS = 63 - NUM_LETTER_GROUPS * COUNT_BITS

# Batch size, in letters, for verifying candidate pairs.
LETTERS_PER_BATCH = 1 << 20

NodePredicate = Callable[[int, np.ndarray], np.ndarray]


class WordBatch:
    """A batch of words as a flat code point array, with each word's ``counts`` per letter group."""

    def __init__(self, words: list[str]):
        self.words = words
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        bins = self.letters % NUM_LETTER_GROUPS + NUM_LETTER_GROUPS * np.repeat(
            np.arange(len(words)), self.lengths
        )
        self.counts = (
            np.bincount(bins, minlength=NUM_LETTER_GROUPS * len(words))
            .reshape(-1, NUM_LETTER_GROUPS)
            .T.copy()
        )

    @cached_property
    def paths(self) -> np.ndarray:
        """The bit-packed leaf path of each word. Sorting by path gives trie traversal order."""
        paths = _root_child_path(self.lengths)
        for counts in self.counts:
            paths = _child_path(paths, counts)
        return paths

    def halves(self, n_deletions: int) -> list[np.ndarray]:
        """Hash each word's prefix and suffix of length ``(len(word) - n_deletions) // 2``."""
        half_lengths = ((self.lengths - n_deletions) // 2).tolist()
        prefixes = (word[:size] for word, size in zip(self.words, half_lengths))
        suffixes = (
            word[len(word) - size :] for word, size in zip(self.words, half_lengths)
        )
        return [
            np.fromiter(map(hash, affixes), np.int64, len(half_lengths))
            for affixes in (prefixes, suffixes)
        ]


def search(
    words: WordBatch, n_deletions: int, has_node: NodePredicate | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search depth-first for the (word indices, leaf paths) reachable by a single edit.

    The edit is a deletion if ``n_deletions`` is 1, or a substitution if it is 0. Traversal is
    vectorized across words, which are pruned where ``has_node(level, paths)`` is false. A count is
    only incremented after one is decremented, since the pair's other word covers the reverse order.
    """

    def descend(
        level: int,
        indices: np.ndarray,
        paths: np.ndarray,
        decrements_left: int,
        increments_left: int,
    ):
        if has_node:
            found = has_node(level, paths)
            indices, paths = indices[found], paths[found]
        if not len(indices):
            return
        if level == NUM_LETTER_GROUPS:
            if decrements_left == increments_left:
                yield indices, paths
            return
        counts = words.counts[level][indices]
        yield from descend(
            level + 1,
            indices,
            _child_path(paths, counts),
            decrements_left,
            increments_left,
        )
        if decrements_left:
            nonzero = counts > 0
            yield from descend(
                level + 1,
                indices[nonzero],
                _child_path(paths, counts - 1)[nonzero],
                0,
                increments_left,
            )
        elif increments_left:
            yield from descend(level + 1, indices, _child_path(paths, counts + 1), 0, 0)

    order = np.argsort(words.paths)
    return descend(
        0,
        order,
        _root_child_path(words.lengths[order] - n_deletions),
        1,
        1 - n_deletions,
    )


class CountTrie:
    """A trie over one or more distinct words. Each level is a sorted array of node paths.

    A single edit leaves one half of a word unchanged, so leaves are indexed by prefix and suffix
    hash. This avoids an all-pairs comparison of the anagrams in a large leaf.
    """

    def __init__(self, words: WordBatch):
        self.words = words
        self._levels = [
            np.unique(words.paths >> COUNT_BITS * height)
            for height in range(NUM_LETTER_GROUPS, -1, -1)
        ]
        keys = np.concatenate(
            [_leaf_sort_key(words.paths, hashes) for hashes in words.halves(0)]
        )
        order = np.argsort(keys)
        self._members = order % len(words.paths)
        self._places, self._firsts, self._sizes = np.unique(
            keys[order], return_index=True, return_counts=True
        )

    def has_node(self, level: int, paths: np.ndarray) -> np.ndarray:
        nodes = self._levels[level]
        return nodes.take(np.searchsorted(nodes, paths), mode="clip") == paths

    def near(self, queries: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return (query indices, trie word indices) for the pairs at edit distance 1.

        Each pair matches in exactly one direction: only one of its words finds the other.
        """
        trie_words = self.words
        pairs = [np.empty(0, np.int64)]
        for n_deletions in (0, 1):
            affix_hashes = queries.halves(n_deletions)
            for indices, leaves in search(queries, n_deletions, self.has_node):
                for hashes in affix_hashes:
                    for a, b in self._candidates(
                        queries, indices, _leaf_sort_key(leaves, hashes[indices])
                    ):
                        length_matches = (
                            queries.lengths[a] == trie_words.lengths[b] + n_deletions
                        )
                        a, b = a[length_matches], b[length_matches]
                        verify = (
                            _is_single_deletion
                            if n_deletions
                            else _is_single_substitution
                        )
                        pairs.append(
                            (a * len(trie_words.paths) + b)[
                                verify(queries, a, trie_words, b)
                            ]
                        )
        return np.divmod(np.unique(np.concatenate(pairs)), len(trie_words.paths))

    def _candidates(
        self, queries: WordBatch, indices: np.ndarray, keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        buckets = np.searchsorted(self._places, keys).clip(max=len(self._places) - 1)
        found = self._places[buckets] == keys
        indices = indices[found]
        starts = self._firsts[buckets[found]]
        sizes = self._sizes[buckets[found]]
        batch_ids = np.cumsum(sizes * queries.lengths[indices]) // LETTERS_PER_BATCH
        for batch in np.split(
            np.arange(len(indices)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            candidate_indices = self._members[
                concat_ranges(starts[batch], sizes[batch])
            ]
            yield np.repeat(indices[batch], sizes[batch]), candidate_indices


def _root_child_path(lengths: np.ndarray) -> np.ndarray:
    return lengths & ((1 << LENGTH_BITS) - 1)


def _child_path(paths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return (paths << COUNT_BITS) | (counts & ((1 << COUNT_BITS) - 1))


def _leaf_sort_key(leaves: np.ndarray, affix_hashes: np.ndarray) -> np.ndarray:
    return mix64(leaves.view(np.uint64)) ^ affix_hashes.view(np.uint64)


def _is_single_substitution(
    left: WordBatch, a: np.ndarray, right: WordBatch, b: np.ndarray
) -> np.ndarray:
    """Check which pairs of equal-length words differ in exactly one letter.

    To avoid duplicate pairs, words in the same leaf match only if the left word sorts first.
    """
    lengths = right.lengths[b]
    left_letters = left.letters[concat_ranges(left.starts[a], lengths)]
    right_letters = right.letters[concat_ranges(right.starts[b], lengths)]
    is_canonical = (left.paths[a] != right.paths[b]) | (
        _segment_sums(left_letters < right_letters, lengths) > 0
    )
    return is_canonical & (_segment_sums(left_letters != right_letters, lengths) == 1)


def _is_single_deletion(
    left: WordBatch, a: np.ndarray, right: WordBatch, b: np.ndarray
) -> np.ndarray:
    """Check which pairs are equal after deleting the left word's letter at the first mismatch."""
    lengths = right.lengths[b]
    left_positions = concat_ranges(left.starts[a], lengths)
    right_letters = right.letters[concat_ranges(right.starts[b], lengths)]
    cum_mismatches = np.append(
        0, np.cumsum(left.letters[left_positions] != right_letters)
    )
    has_diverged = cum_mismatches[1:] > np.repeat(
        cum_mismatches[np.cumsum(lengths) - lengths], lengths
    )
    return (
        _segment_sums(
            has_diverged & (left.letters[left_positions + 1] != right_letters), lengths
        )
        == 0
    )


def _segment_sums(flags: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count the true flags in each consecutive segment of the given lengths."""
    return np.diff(np.append(0, np.cumsum(flags))[np.append(0, np.cumsum(lengths))])
