import hashlib
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from larder.functions import delimited, numbers, randomness, text
from larder.sources.tables import create_small_df


def apply(spark, column_fn, values):
    df = create_small_df(spark, [(value,) for value in values], "value string")
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def test_words_split_on_ascii_whitespace_only(spark):
    cases = {
        " Tea  tea. TEA ": ["tea", "tea.", "tea"],
        "a\x0bb\fc\rd\ne\tf": list("abcdef"),
        "a\u00a0b c\u2003d": ["a\u00a0b", "c\u2003d"],
        "ЧАЙ ΟΔΟΣ İ": ["чай", "οδος", "i\u0307"],
        "": [],
        None: None,
    }
    assert apply(spark, text.words, cases) == list(cases.values())


def test_list_entries_are_trimmed_lowercased_and_deduplicated(spark):
    cases = {
        " Acme , ACME,,Bolt ": ["acme", "bolt"],
        ", ,": [],
        "\u00a0a": ["\u00a0a"],
        None: None,
    }
    assert apply(spark, text.list_entries, cases) == list(cases.values())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsing_is_independent_of_ansi_mode(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {
        "1,5": 1.5,
        "1,234": 1.234,
        " 2.5 ": 2.5,
        "1e2": 100,
        ".5": 0.5,
        "-Infinity": -math.inf,
    }
    invalid = ["1,234.5", "n/a", "", " ", "12 g", "5f", "0x1p3", "inf", None]
    assert apply(spark, numbers.parse_double, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_strict_parsing_error_includes_malformed_value(spark):
    def parse_strict(value):
        return numbers.parse_double_strictly(value, "salt")

    assert apply(spark, parse_strict, ["1,5", None]) == [1.5, None]
    with pytest.raises(PySparkException, match="salt: '12 g'"):
        apply(spark, parse_strict, ["1", "12 g"])


def split_lines_into_fields(spark, lines, sep):
    def parse_line(line):
        return F.transform(
            delimited.split_fields(line, F.lit(sep)), delimited.field_value
        )

    return apply(spark, parse_line, lines)


def test_quotes_escape_separators_only_when_opening_a_field(spark):
    cases = {
        'a,"b,c",,d': ["a", "b,c", None, "d"],
        'a"b,c"': ['a"b', 'c"'],
        r'"say \"hi\", twice",x': ['say "hi", twice', "x"],
        'x,"never closed,y': ["x", "never closed,y"],
        ' "a,b" ,""': [' "a', 'b" ', None],
        ",": [None, None],
    }
    assert split_lines_into_fields(spark, cases, ",") == list(cases.values())


def test_long_fields_are_not_truncated(spark):
    long_field = "x,y " * 50_000
    assert split_lines_into_fields(spark, [f'"{long_field}"\t{long_field}'], "\t") == [
        [long_field, long_field]
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(
    sep=st.sampled_from(",;\t|.^]*🍵"),
    rows=st.lists(
        st.lists(st.text('ab ,;\t|."é🍵'), min_size=1, max_size=5),
        min_size=1,
        max_size=30,
    ),
)
def test_quoted_fields_round_trip_with_any_separator(spark, sep, rows):
    lines = [
        sep.join('"' + value.replace('"', '\\"') + '"' for value in row) for row in rows
    ]
    assert split_lines_into_fields(spark, lines, sep) == [
        [value or None for value in row] for row in rows
    ]


def test_portable_uniform_is_reproducible_outside_spark(spark):
    keys = ["7", "007", " é"]
    expected = [
        int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) / 2**32
        for key in keys
    ]
    actual = apply(
        spark, lambda key: randomness.portable_uniform(key, 42), [*keys, None]
    )
    assert actual == [*expected, None]
