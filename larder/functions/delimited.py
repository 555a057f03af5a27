"""Parse delimited lines whose separator varies by row.

Spark's CSV reader assumes a single separator and column order for all its input, which does not
hold for files from many different sources.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches from an opening quote to the first quote not preceded by a backslash, or to end of line.
_QUOTED_PATTERN = r'"(.*?)(?:(?<!\\)"|\z)'

# Matches a separator and the following field. Using a backreference for the separator keeps the
# pattern constant, so it is compiled once rather than per row.
_FIELD_PATTERN = rf"(?s)\G(.)((?:{_QUOTED_PATTERN})?+.*?)(?=\1|\z)"

# These need no regex escaping, so unquoted lines can use a plain split, several times faster.
_LITERAL_SEPARATORS = ["\t", ",", ";"]


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return line.rlike(r"\A[ \t]*+\z")


def split_fields(line: Column, separator: Column) -> Column:
    """Split a line into fields, keeping quotes. Only a field's leading quote escapes separators."""
    use_fast_path = separator.isin(_LITERAL_SEPARATORS) & ~line.contains('"')
    regex_fields = F.regexp_extract_all(
        F.concat(separator, line), F.lit(_FIELD_PATTERN), 2
    )
    return F.when(use_fast_path, F.split(line, separator)).otherwise(regex_fields)


def field_value(field: Column) -> Column:
    """Unquote a field, returning null if it is empty. Whitespace is not trimmed."""
    inner = F.regexp_replace(field, rf"(?s)\A{_QUOTED_PATTERN}", "$1")
    unquoted = F.when(field.startswith('"'), F.replace(inner, F.lit('\\"'), F.lit('"')))
    return F.nullif(unquoted.otherwise(field), F.lit(""))
