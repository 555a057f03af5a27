"""Deterministic pseudorandom values derived by hashing a row's key.

Unlike ``rand``, they are stable across repartitioning and executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(key: Column | str, seed: Column | int) -> Column:
    """Return a uniform value in [0, 1) using a fast hash."""
    key_hash = F.xxhash64(F.lit(seed).cast("long"), key)
    return F.shiftrightunsigned(key_hash, 11) / float(2**53)


def portable_uniform(key: Column, seed: int) -> Column:
    """Return a uniform value in [0, 1) reproducible on any system with MD5; null for a null key.

    The value is the first 32 bits of the digest of ``<seed>:<key>``, divided by 2^32.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / float(2**32)
