"""Parse and validate manually entered numeric strings, independent of the session's ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.features import Feature
from larder.functions.geometry import double
from larder.functions.names import quote

# A plain cast also accepts Java literals, parsing "5f" as 5 and "0x1p3" as 8. Restricting the
# allowed characters rejects those and is much cheaper than matching the full numeric grammar.
NUMERIC_CHARS_PATTERN = r"\A(?:[0-9.,eE+\-\s]++|\s*(?:[+-]?Infinity|NaN)\s*)\z"

MISSING = "missing"
MALFORMED = "malformed"
BELOW_BOUND = "below_bound"
ABOVE_BOUND = "above_bound"
VALID = "valid"


def normalize_decimal_comma(text: Column) -> Column:
    """Replace every comma with a decimal point, so ``1,234`` means 1.234, never 1234."""
    return F.replace(text, F.lit(","), F.lit("."))


def parse_double(text: Column) -> Column:
    """Parse a string in decimal or scientific notation, returning null if it is malformed."""
    return F.when(
        text.rlike(NUMERIC_CHARS_PATTERN),
        normalize_decimal_comma(text).try_cast("double"),
    )


def parse_double_strictly(text: Column, column_name: str) -> Column:
    """Like ``parse_double``, but fail the job on malformed text, reporting the column and value."""
    error_message = F.concat(
        F.lit(f"Malformed number in {column_name}: '"), text, F.lit("'")
    )
    return F.coalesce(
        parse_double(text), F.when(text.isNotNull(), F.raise_error(error_message))
    )


def is_within_bounds(*features: Feature) -> Column:
    """Check whether all the given parsed features are within bounds, treating null as unknown.

    NaN sorts above every number in Spark, so it is never within bounds.
    """
    predicates = (
        f"{quote(f.name)} BETWEEN {double(f.low)} AND {double(f.high)}"
        for f in features
    )
    return F.expr(" AND ".join(predicates))


def classify_value(text: Column, value: Column, feature: Feature) -> Column:
    """Classify a raw string and its parsed value as one of the five validation statuses above."""
    return (
        F.when(text.isNull() | F.isnan(value), MISSING)
        .when(value.isNull(), MALFORMED)
        .when(value < float(feature.low), BELOW_BOUND)
        .when(value > float(feature.high), ABOVE_BOUND)
        .otherwise(VALID)
    )
