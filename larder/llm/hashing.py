"""Hash words and sliding windows of words, one batch of texts at a time."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# The five primes of the XXH64 specification.
_P1 = np.uint64(0x9E3779B185EBCA87)
_P2 = np.uint64(0xC2B2AE3D27D4EB4F)
_P3 = np.uint64(0x165667B19E3779F9)
_P4 = np.uint64(0x85EBCA77C2B2AE63)
_P5 = np.uint64(0x27D4EB2F165667C5)

# Below this many equal-length spans, hashing them individually is faster.
_MIN_SPANS_TO_VECTORIZE = 150


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def xxh64_spans(
    data: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Compute the XXH64 of each span of ``data``, vectorizing over spans of equal length."""
    hashes = np.empty(len(starts), np.uint64)
    buckets = lengths.clip(max=255).astype(np.uint8)
    groups = np.split(
        np.argsort(buckets, kind="stable"), np.cumsum(np.bincount(buckets))
    )
    for length, group in enumerate(groups):
        if len(group) >= _MIN_SPANS_TO_VECTORIZE and length < 255:
            hashes[group] = _xxh64_fixed_length(data, starts[group], length, seed)
        elif len(group):
            spans = zip(starts[group].tolist(), lengths[group].tolist())
            hashes[group] = [
                xxhash.xxh64_intdigest(data[pos : pos + n], seed) for pos, n in spans
            ]
    return hashes


def _xxh64_fixed_length(
    data: bytes, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    def read_uint(offset: int, width: int) -> np.ndarray:
        byte_strided = np.ndarray(
            len(data) - offset - width + 1, f"<u{width}", data, offset, (1,)
        )
        return byte_strided[starts]

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return (values << bits) | (values >> 64 - bits)

    def apply_round(lane: np.ndarray, acc: np.ndarray | int = 0) -> np.ndarray:
        return rotate_left(acc + lane * _P2, 31) * _P1

    seeds = np.full(len(starts), seed, np.uint64)
    hashes = seeds + _P5
    if length >= 32:
        accs = [seeds + _P1 + _P2, seeds + _P2, seeds, seeds - _P1]
        for stripe in range(0, length - 31, 32):
            accs = [
                apply_round(read_uint(stripe + 8 * i, 8), acc)
                for i, acc in enumerate(accs)
            ]
        hashes = sum(map(rotate_left, accs, (1, 7, 12, 18)))
        for acc in accs:
            hashes = (hashes ^ apply_round(acc)) * _P1 + _P4
    hashes += length
    for offset in range(length & ~31, length & ~7, 8):
        hashes = rotate_left(hashes ^ apply_round(read_uint(offset, 8)), 27) * _P1 + _P4
    if length & 4:
        hashes = rotate_left(hashes ^ read_uint(length & ~7, 4) * _P1, 23) * _P2 + _P3
    for offset in range(length & ~3, length):
        hashes = rotate_left(hashes ^ read_uint(offset, 1) * _P5, 11) * _P1
    hashes = (hashes ^ hashes >> 33) * _P2
    hashes = (hashes ^ hashes >> 29) * _P3
    return hashes ^ hashes >> 32


@dataclass(frozen=True)
class HashedWords:
    """A flat array of word hashes for a batch of texts, with the text offsets in ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[bytes]) -> HashedWords:
        """Split each text on ASCII whitespace and hash the words."""
        parts = [
            np.fromiter(map(xxhash.xxh3_64_intdigest, t.split()), np.uint64)
            for t in texts
        ]
        return cls(np.concatenate(parts), np.cumsum([0, *map(len, parts)]))

    def windows(self, offsets: Sequence[int]) -> np.ndarray:
        """Return a combined hash of the words at the ascending ``offsets`` from each position.

        Windows that cross a text boundary are included; use ``fits`` to filter them out.
        """
        n_windows = max(len(self.hashes) - offsets[-1], 0)
        combined = np.zeros(n_windows, np.uint64)
        for offset in offsets:
            combined += self.hashes[offset : offset + n_windows]
            combined *= _GOLDEN_GAMMA
        return combined

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def fits(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Check whether the window of ``length`` words at each position stays within one text."""
        return positions + length <= self.bounds[self.text_of(positions) + 1]
