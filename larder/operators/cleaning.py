"""Parse, validate and filter raw input rows for clustering."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from larder.features import NUTRIENTS, FeatureSpec
from larder.functions.names import column, columns, quote
from larder.functions.numbers import (
    is_within_bounds,
    parse_double,
    parse_double_strictly,
)
from larder.operators.rowwise import with_columns_no_pushdown


class MissingColumnsError(ValueError):
    def __init__(self, missing: Sequence[str], where: str = ""):
        message = f"The input is missing columns: {', '.join(missing)}"
        super().__init__(f"{message} ({where})" if where else message)
        self.missing = list(missing)


class TooFewRowsError(ValueError):
    def __init__(self, min_rows: int, row_count: int):
        super().__init__(
            f"Clustering needs at least {min_rows} rows, but only {row_count} remain"
        )


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise an error listing all missing columns.

    Names are case-sensitive, and extra columns are allowed.
    """
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise MissingColumnsError(missing)
    return df


def require_min_rows(df: DataFrame, min_rows: int) -> DataFrame:
    """Return ``df`` unchanged, or raise if it has too few rows. Stops reading at ``min_rows``."""
    row_count = len(df.select(F.lit(1)).take(min_rows))
    if row_count < min_rows:
        raise TooFewRowsError(min_rows, row_count)
    return df


def project_columns(
    df: DataFrame, spec: FeatureSpec = NUTRIENTS, keys: Sequence[str] = ()
) -> DataFrame:
    """Select the key, descriptive and feature columns, in that order."""
    selected_columns = [*keys, *spec.columns]
    return require_columns(df, selected_columns).select(*columns(selected_columns))


def parse_features(
    df: DataFrame, spec: FeatureSpec = NUTRIENTS, *, strict: bool = False
) -> DataFrame:
    """Convert features to doubles. Malformed strings become null, or raise if ``strict``.

    Columns that are already numeric are only cast, which allows predicate pushdown.
    """
    require_columns(df, spec.names)
    string_columns = [
        name for name in spec.names if isinstance(df.schema[name].dataType, StringType)
    ]
    cast_exprs = {
        name: column(name).cast("double")
        for name in spec.names
        if name not in string_columns
    }
    parse_exprs = {
        name: (
            parse_double_strictly(column(name), name)
            if strict
            else parse_double(column(name))
        )
        for name in string_columns
    }
    df = df.withColumns(cast_exprs) if cast_exprs else df
    return with_columns_no_pushdown(df, parse_exprs) if parse_exprs else df


def is_complete(spec: FeatureSpec = NUTRIENTS) -> Column:
    """Return a predicate checking that no parsed feature is null or NaN. Infinity is allowed."""
    return _all_of(
        f"{name} IS NOT NULL AND NOT isnan({name})" for name in map(quote, spec.names)
    )


def is_clean(spec: FeatureSpec = NUTRIENTS) -> Column:
    """Return a predicate checking that all parsed features are within bounds. It is never null."""
    return is_within_bounds(*spec.features).eqNullSafe(True)


def drop_incomplete(parsed_df: DataFrame, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    return parsed_df.filter(is_complete(spec))


def drop_out_of_range(parsed_df: DataFrame, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    return parsed_df.filter(is_within_bounds(*spec.features))


def clean(
    df: DataFrame, spec: FeatureSpec = NUTRIENTS, *, strict: bool = False
) -> DataFrame:
    """Parse the features and keep rows where all of them are within bounds.

    Other columns and duplicate rows are preserved. The operation is idempotent.
    """
    require_columns(df, spec.names)
    if not strict:
        # This filter is pushed down to the scan and avoids parsing the many rows without nutrients.
        df = df.filter(_all_of(f"{quote(name)} IS NOT NULL" for name in spec.names))
    return drop_out_of_range(parse_features(df, spec, strict=strict), spec)


def nullify_invalid_features(
    parsed_df: DataFrame, spec: FeatureSpec = NUTRIENTS
) -> DataFrame:
    """Replace NaN and out-of-bounds feature values with null, keeping all rows."""
    return parsed_df.withColumns(
        {f.name: F.when(is_within_bounds(f), column(f.name)) for f in spec.features}
    )


def _all_of(conditions: Iterable[str]) -> Column:
    return F.expr(" AND ".join(conditions))
