"""Word tokenization shared by all text jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java this class is ASCII only: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = r"\s+"


def lowercase(text: Column | str) -> Column:
    return F.lower(text)


def split_whitespace(text: Column | str) -> Column:
    """Split on runs of whitespace. Leading or trailing whitespace produces an empty token."""
    return F.split(text, WHITESPACE)


def words(text: Column | str) -> Column:
    """Tokenize text into non-empty lowercase words, in order. Null input returns null.

    Punctuation and non-ASCII spaces are not delimiters, so ``end`` and ``end.`` are distinct.
    """
    return F.array_remove(split_whitespace(lowercase(text)), "")


def list_entries(text: Column | str) -> Column:
    """Split a comma-separated list into distinct, trimmed, lowercase entries."""
    entries = F.split(F.trim(lowercase(text)), " *, *")
    return F.array_distinct(F.array_remove(entries, ""))
