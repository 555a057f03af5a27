"""Test helpers and small corpora. All text is synthetic."""

import random
from collections import defaultdict
from itertools import groupby
from operator import eq, itemgetter

import duckdb
import pyarrow as pa
from tokenizers import Tokenizer

from larder.llm.tokenizer import default_tokenizer_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "doc",
    "version",
    "row",
    "count",
    "key",
    "code",
    "start",
    "index",
    "host",
    "a.b",
]


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a deterministic sequence of pronounceable words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(n_words))


def word(word_id: int) -> str:
    syllables = ["ba", "ken", "lu", "mer", "no", "pa", "ri", "sev", "ta", "vu"]
    return "".join(syllables[int(digit)] for digit in str(word_id))


def create_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text) tuples, optionally followed by lang and source."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    names = ["doc_id", "text", "lang", "source"]
    schema = pa.schema(zip(names, [pa.int64(), pa.string(), pa.string(), pa.string()]))
    table = pa.Table.from_pylist([dict(zip(names, row)) for row in padded_rows], schema)
    return spark.createDataFrame(table, DOCUMENT_SCHEMA).coalesce(3)


def with_conflicting_columns(docs, *extra_cols):
    for name in [*CONFLICTING_COLUMNS, *extra_cols]:
        docs = docs.selectExpr("*", f"'own' AS `{name}`")
    return docs


def make_edge_case_rows():
    """Return rows with nulls in each column, empty and long texts, and duplicate rows and ids."""
    return [
        (1, generate_text(1, 40), None, None),
        (2, None),
        (3, ""),
        (4, " \t\n\x0b"),
        (5, generate_text(5, 200_000)),
        (6, generate_text(6, 40)),
        (6, generate_text(6, 40)),
        (7, generate_text(7, 40)),
        (7, generate_text(8, 40)),
        (None, generate_text(9, 40)),
        (-1, "Ünï ✓ 漢字 \U0001f600 " + generate_text(10, 30)),
    ]


def collect_by_id(df, id_col="doc_id"):
    return {row[id_col]: row for row in df.collect()}


def assert_matches_sql(result, sql, docs: pa.Table):
    connection = duckdb.connect()
    connection.register("documents", docs)
    expected = connection.execute(sql).fetchall()
    names = [column[0] for column in connection.description]
    assert sorted(map(tuple, result.select(*names).collect())) == sorted(expected)


def all_runs(words, min_words=24, min_repeats=3):
    """Find all periodic runs by brute force and return them as (start, length, period)."""
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(map(eq, words, words[period:])):
            length = len(list(group)) + period
            if is_match and length >= max(min_words, min_repeats * period):
                periods.setdefault((start, length), period)
            start += length - period
    return sorted(
        ((*span, period) for span, period in periods.items()), key=itemgetter(0, 2)
    )


def first_periods(words, runs):
    """Return the words with everything after the first period of each run removed."""
    dropped = {
        pos for start, n, period in runs for pos in range(start + period, start + n)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped]


def unpack_sequences(sequences, end_id):
    """Reassemble and decode each document's text from packed training sequences."""
    chunks = defaultdict(dict)
    for sequence in sequences:
        for chunk in sequence.pieces:
            ids = sequence.token_ids[chunk.offset : chunk.offset + chunk.n_tokens]
            chunks[chunk.doc_id][chunk.token_start] = ids
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    texts = {}
    for doc_id, by_start in chunks.items():
        *ids, last_id = (
            token for start in sorted(by_start) for token in by_start[start]
        )
        assert last_id == end_id
        texts[doc_id] = tokenizer.decode(ids, skip_special_tokens=False)
    return texts
