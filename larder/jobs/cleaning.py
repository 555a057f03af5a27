"""Write cleaned rows, quarantine rejected rows and validate numeric columns."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from larder.features import NUTRIENTS, FeatureSpec
from larder.functions.names import columns
from larder.operators import cleaning, quality
from larder.sources.tables import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NumericValidationResult:
    """Result of strict parsing. ``failure`` is the error message, or None on success."""

    failure: str | None
    malformed: DataFrame


def write_clean_rows(
    raw_df: DataFrame,
    path: str,
    keys: Sequence[str] = (),
    spec: FeatureSpec = NUTRIENTS,
) -> DataFrame:
    """Write the typed rows that are valid for clustering, overwriting any existing table."""
    return write_table(
        cleaning.clean(cleaning.project_columns(raw_df, spec, keys), spec), path
    )


def quarantine_rejected_rows(
    raw_df: DataFrame, path: str, keys: Sequence[str], spec: FeatureSpec = NUTRIENTS
) -> DataFrame:
    """Write each rejected row with its offending value, overwriting any existing table."""
    return write_table(quality.rejected_rows(raw_df, keys, spec), path)


def validate_numeric_columns(
    raw_df: DataFrame, key: str, spec: FeatureSpec = NUTRIENTS
) -> NumericValidationResult:
    """Run strict, fail-fast parsing and report all malformed values if it fails."""
    malformed_df = quality.find_malformed_values(raw_df, key, spec)
    parsed_df = cleaning.parse_features(
        raw_df.select(*columns(spec.names)), spec, strict=True
    )
    try:
        parsed_df.write.format("noop").mode("overwrite").save()
    except PySparkException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        error_message = error.getMessageParameters()["errorMessage"]
        log.warning("Strict parsing fails. %s", error_message)
        return NumericValidationResult(error_message, malformed_df)
    return NumericValidationResult(None, malformed_df.limit(0))
