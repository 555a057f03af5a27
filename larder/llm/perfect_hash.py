"""Minimal perfect hashing of 64-bit keys, based on Limasset et al. (SEA 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from larder.llm.hashing import mix64

BITS_PER_KEY = 2
_ONE = np.uint64(1)


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1 using about 3.3 bits per key, without storing them.

    Each level is a bitmap. A key with no collision sets its bit, and colliding keys move on to the
    next, smaller level. A key's slot is the rank of its bit: the number of set bits before it.
    """

    level_words: np.ndarray
    bitmap: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash from a non-empty array of unsigned keys. Duplicate keys share a slot."""
        keys, levels = np.unique(keys), []
        while len(keys):
            n_bits = 64 * -(-BITS_PER_KEY * len(keys) // 64)
            positions = _bit_position(keys, len(levels), n_bits)
            is_unique = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        return cls(np.array([len(level) for level in levels]), np.concatenate(levels))

    def ranks(self) -> np.ndarray:
        """Return the number of set bits before each word of the bitmap."""
        counts = np.bitwise_count(self.bitmap)
        return np.cumsum(counts, dtype=np.int64) - counts

    def slots(self, keys: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Look up each key's slot. Unknown keys map to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending, level_offset = np.arange(len(keys)), 0
        for level, n_words in enumerate(self.level_words.tolist()):
            positions = _bit_position(keys[pending], level, 64 * n_words)
            word_idx = level_offset + positions // 64
            bit_mask = _ONE << (positions % 64).astype(np.uint64)
            found = (self.bitmap[word_idx] & bit_mask) != 0
            rank_in_word = np.bitwise_count(self.bitmap[word_idx] & (bit_mask - _ONE))
            slots[pending[found]] = (ranks[word_idx] + rank_in_word)[found]
            pending = pending[~found]
            level_offset = level_offset + n_words
            if not len(pending):
                break
        return slots


def _bit_position(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (mix64(mix64(keys) + np.uint64(level)) % np.uint64(n_bits)).astype(np.int64)
