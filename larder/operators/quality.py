"""Data quality reports on what cleaning rejects and why. Each scans the raw table once."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.features import NUTRIENTS, Feature, FeatureSpec
from larder.functions import numbers
from larder.functions.names import column, columns
from larder.operators.cleaning import is_clean, is_complete, parse_features
from larder.sources.scratch import materialize

# Energy per gram of each macronutrient, in kcal.
KCAL_PER_GRAM_OF_FAT = 9
KCAL_PER_GRAM_OF_CARBOHYDRATE_OR_PROTEIN = 4

# Stated energy is flagged when its deviation from the expected value exceeds both tolerances.
ENERGY_TOLERANCE_KCAL = 20
ENERGY_TOLERANCE_RATIO = 0.25

# A pattern of invalid features is encoded as an array of bitmasks, each covering this many features.
FEATURES_PER_MASK = 6


def row_funnel(
    df: DataFrame, spec: FeatureSpec = NUTRIENTS, by: Sequence[str] = ()
) -> DataFrame:
    """Count total rows, complete rows (all features numeric) and clean rows (also within bounds)."""
    counts_df = (
        parse_features(df, spec)
        .groupBy(*columns(by))
        .agg(
            F.count("*").alias("rows_before_cleaning"),
            F.count_if(is_complete(spec)).alias("rows_complete"),
            F.count_if(is_clean(spec)).alias("rows_after_cleaning"),
        )
    )
    clean_share = F.try_divide("rows_after_cleaning", "rows_before_cleaning")
    return counts_df.withColumn("clean_share", clean_share)


def rejected_rows(
    df: DataFrame, keys: Sequence[str], spec: FeatureSpec = NUTRIENTS
) -> DataFrame:
    """Return the rows rejected by cleaning, with their first validation error and error count."""
    errors = []
    for feature in spec.features:
        status = _classify_value(feature)
        is_out_of_range = status.isin(numbers.BELOW_BOUND, numbers.ABOVE_BOUND)
        error = F.struct(
            F.lit(feature.name).alias("feature"),
            F.when(is_out_of_range, "out_of_range").otherwise(status).alias("reason"),
            _text(feature).alias("raw_value"),
        )
        errors.append(F.when(status != numbers.VALID, error))
    rejected_df = _parse_with_raw_values(df, spec).filter(~is_clean(spec))
    return rejected_df.select(
        *columns(keys),
        F.coalesce(*errors).alias("first_fault"),
        sum(_is_invalid(feature).cast("int") for feature in spec.features).alias(
            "bad_features"
        ),
    ).select(*columns(keys), "first_fault.*", "bad_features")


def profile_features(df: DataFrame, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Count the missing, malformed, out-of-bounds and valid values of each feature."""
    profiles = []
    for feature in spec.features:
        status = _classify_value(feature)
        is_valid = numbers.is_within_bounds(feature)
        valid_value = F.when(is_valid, column(feature.name))
        profiles.append(
            F.struct(
                F.lit(feature.name).alias("feature"),
                F.count_if(status == numbers.MISSING).alias("missing_values"),
                F.count_if(status == numbers.MALFORMED).alias("malformed_values"),
                F.count_if(status == numbers.BELOW_BOUND).alias("below_bound"),
                F.count_if(status == numbers.ABOVE_BOUND).alias("above_bound"),
                F.count(valid_value).alias("valid_values"),
                F.count_if(is_valid & _text(feature).contains(",")).alias(
                    "comma_values"
                ),
                F.min(valid_value).alias("min_value"),
                F.max(valid_value).alias("max_value"),
                F.avg(valid_value).alias("mean_value"),
            )
        )
    return (
        _parse_with_raw_values(df, spec)
        .agg(F.array(*profiles).alias("all"))
        .select(F.inline("all"))
    )


def count_invalid_patterns(df: DataFrame, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Count the rows for each combination of invalid features.

    ``rows_if_ignored`` is the number of rows that would be clean if those features were ignored:
    the sum over all subsets of the pattern. Subsets are enumerated one bitmask at a time, keeping
    only prefixes that occur in the data, to avoid building a table of all possible patterns.
    """
    invalid_flags = [_is_invalid(feature).cast("int") for feature in spec.features]
    masks = [
        sum(flag * (1 << bit) for bit, flag in enumerate(flags))
        for flags in batched(invalid_flags, FEATURES_PER_MASK)
    ]
    counts_df = (
        parse_features(df, spec).groupBy(F.array(*masks).alias("pattern")).count()
    )
    counts_df = materialize(counts_df)

    subsets_df = counts_df.select("pattern", F.array().cast("array<int>").alias("part"))
    for mask_index in range(len(masks)):
        mask_sql = f"pattern[{mask_index}]"
        submasks_sql = f"explode(filter(sequence(0, {mask_sql}), mask -> mask & {mask_sql} = mask)) AS mask"
        prefix = F.slice("pattern", 1, mask_index + 1).alias("part")
        subsets_df = (
            subsets_df.selectExpr("pattern", "part", submasks_sql)
            .selectExpr("pattern", "array_append(part, mask) AS part")
            .join(counts_df.groupBy(prefix).agg(F.sum("count").alias("rows")), "part")
        )

    def name_if_invalid(feature_index: int, name: str) -> Column:
        mask_index, bit = divmod(feature_index, FEATURES_PER_MASK)
        return F.when(F.getbit(F.col("pattern")[mask_index], F.lit(bit)) == 1, name)

    row_count = F.sum(F.when(F.col("part") == F.col("pattern"), F.col("rows")))
    invalid_names = F.concat_ws(",", *starmap(name_if_invalid, enumerate(spec.names)))
    total_rows = counts_df.agg(F.sum("count")).first()[0]
    return (
        subsets_df.groupBy("pattern")
        .agg(row_count.alias("row_count"), F.sum("rows").alias("rows_if_ignored"))
        .select(
            invalid_names.alias("unusable_features"),
            "row_count",
            (F.col("row_count") / F.lit(total_rows)).alias("share"),
            "rows_if_ignored",
        )
    )


def find_malformed_values(
    df: DataFrame, key: str, spec: FeatureSpec = NUTRIENTS
) -> DataFrame:
    """Return each distinct raw value that would fail strict parsing, with its count and lowest key."""
    malformed_conditions = {
        f: _text(f).isNotNull() & column(f.name).isNull() for f in spec.features
    }
    value_structs = [
        F.struct(
            F.lit(f.name).alias("feature"),
            F.when(condition, _text(f)).alias("raw_value"),
        )
        for f, condition in malformed_conditions.items()
    ]
    return (
        _parse_with_raw_values(df, spec)
        .filter(F.greatest(F.lit(False), *malformed_conditions.values()))
        .select(column(key), F.inline(F.array(*value_structs)))
        .filter(F.col("raw_value").isNotNull())
        .groupBy("feature", "raw_value")
        .agg(
            F.count("*").alias("occurrences"), F.min(column(key)).alias(f"first_{key}")
        )
    )


def find_inconsistent_nutrients(
    products_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the clean products that fail nutrient consistency checks, with one flag per check.

    Values are compared at six decimal places, so that 0.1 + 0.2 does not exceed 0.3.
    """
    energy, fat, carbohydrates, sugars, proteins, salt = columns(NUTRIENTS.names)
    expected_kcal = (
        KCAL_PER_GRAM_OF_FAT * fat
        + KCAL_PER_GRAM_OF_CARBOHYDRATE_OR_PROTEIN * (carbohydrates + proteins)
    )
    energy_diff = F.abs(energy - expected_kcal)
    flags = {
        "sugars_over_carbohydrates": _exceeds(sugars, carbohydrates),
        "mass_over_100": _exceeds(fat + carbohydrates + proteins + salt, F.lit(100.0)),
        "energy_mismatch": _exceeds(energy_diff, F.lit(float(ENERGY_TOLERANCE_KCAL)))
        & _exceeds(energy_diff, ENERGY_TOLERANCE_RATIO * expected_kcal),
    }
    flagged_df = products_df.withColumns({"expected_kcal": expected_kcal, **flags})
    return flagged_df.filter(" OR ".join(flags)).select(
        *columns(keys), "expected_kcal", *flags
    )


def _exceeds(value: Column, limit: Column) -> Column:
    """Compare at six decimal places. The unrounded check short-circuits slow decimal rounding."""
    return (value > limit) & (F.round(value, 6) > F.round(limit, 6))


def _parse_with_raw_values(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Parse the features, keeping each raw string in ``_text_<feature>``."""
    raw_cols = {f"_text_{name}": column(name).cast("string") for name in spec.names}
    return parse_features(df.withColumns(raw_cols), spec)


def _text(feature: Feature) -> Column:
    return column(f"_text_{feature.name}")


def _classify_value(feature: Feature) -> Column:
    return numbers.classify_value(_text(feature), column(feature.name), feature)


def _is_invalid(feature: Feature) -> Column:
    return ~numbers.is_within_bounds(feature).eqNullSafe(True)
