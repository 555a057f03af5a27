"""DuckDB reference queries that independently verify cleaning and data quality reports."""

from larder.features import NUTRIENTS
from larder.plans.inputs_sql import (
    FEATURES,
    IS_CLEAN,
    PRODUCTS,
    format_per_feature,
    parse_number,
    parse_features,
)

RAW_PRODUCTS = "SELECT * FROM food_products"

PROJECTED_PRODUCTS = (
    f"SELECT row_id, product_name, brands, {FEATURES} FROM food_products"
)

DOTTED_PRODUCTS = f"""
    SELECT * REPLACE ({format_per_feature("replace({name}, ',', '.') AS {name}")}) FROM ({PROJECTED_PRODUCTS})
"""

PARSED_PRODUCTS = f"SELECT * FROM {parse_features(f'({PROJECTED_PRODUCTS})')}"

_IS_COMPLETE = format_per_feature("NOT isnan({name})", " AND ")

COMPLETE_PRODUCTS = f"{PARSED_PRODUCTS} WHERE {_IS_COMPLETE}"

CLEAN_PRODUCTS = f"{PARSED_PRODUCTS} WHERE {IS_CLEAN}"

_ENTRY_TEMPLATE = "struct_pack(feature := '{name}', n := {n}, raw_value := {name}, low := {low}, high := {high})"

# One row per product and feature.
_VALUES = f"""(
    SELECT *, {parse_number("raw_value")} AS value,
        CASE
            WHEN raw_value IS NULL OR isnan(value) THEN 'missing'
            WHEN value IS NULL THEN 'malformed'
            WHEN value NOT BETWEEN low AND high THEN 'out_of_range'
            ELSE 'valid'
        END AS reason
    FROM (SELECT row_id, unnest([{format_per_feature(_ENTRY_TEMPLATE)}], recursive := true) FROM food_products)
)"""

REJECTED_PRODUCTS = f"""
    SELECT row_id, feature, reason, raw_value,
        (count(*) OVER (PARTITION BY row_id))::INT AS bad_features
    FROM {_VALUES} WHERE reason <> 'valid'
    QUALIFY n = min(n) OVER (PARTITION BY row_id)
"""

_FUNNEL = f"""
    count(*) AS rows_before_cleaning,
    count(*) FILTER ({_IS_COMPLETE}) AS rows_complete,
    count(*) FILTER ({IS_CLEAN}) AS rows_after_cleaning,
    rows_after_cleaning / nullif(rows_before_cleaning, 0) AS clean_share
"""

ROW_FUNNEL = f"SELECT {_FUNNEL} FROM ({PARSED_PRODUCTS})"

BRAND_ROW_FUNNEL = f"SELECT brands, {_FUNNEL} FROM ({PARSED_PRODUCTS}) GROUP BY brands"

FEATURE_PROFILE = f"""
    SELECT feature,
        count(*) FILTER (reason = 'missing') AS missing_values,
        count(*) FILTER (reason = 'malformed') AS malformed_values,
        count(*) FILTER (reason = 'out_of_range' AND value < low) AS below_bound,
        count(*) FILTER (reason = 'out_of_range' AND value > high) AS above_bound,
        count(*) FILTER (reason = 'valid') AS valid_values,
        count(*) FILTER (reason = 'valid' AND raw_value LIKE '%,%') AS comma_values,
        min(value) FILTER (reason = 'valid') AS min_value,
        max(value) FILTER (reason = 'valid') AS max_value,
        avg(value) FILTER (reason = 'valid') AS mean_value
    FROM (VALUES {format_per_feature("('{name}')")}) features (feature)
    LEFT JOIN {_VALUES} USING (feature)
    GROUP BY feature
"""

UNUSABLE_PATTERNS = f"""
    WITH patterns AS (
        SELECT unusable, count(*) AS row_count
        FROM (
            SELECT coalesce(list(feature ORDER BY n) FILTER (reason <> 'valid'), []) AS unusable
            FROM {_VALUES} GROUP BY row_id
        )
        GROUP BY unusable
    )
    SELECT coalesce(array_to_string(unusable, ','), '') AS unusable_features, row_count,
        row_count / sum(row_count) OVER () AS share,
        (
            SELECT sum(other.row_count) FROM patterns other
            WHERE list_has_all(patterns.unusable, other.unusable)
        )::BIGINT AS rows_if_ignored
    FROM patterns
"""

MALFORMED_VALUES = f"""
    SELECT feature, raw_value, count(*) AS occurrences, min(row_id) AS first_row_id
    FROM {_VALUES} WHERE reason = 'malformed'
    GROUP BY feature, raw_value
"""

INCONSISTENT_NUTRIENTS = f"""
    FROM (
        SELECT row_id,
            9 * fat_100g + 4 * (carbohydrates_100g + proteins_100g) AS expected_kcal,
            round(sugars_100g, 6) > round(carbohydrates_100g, 6) AS sugars_over_carbohydrates,
            round(fat_100g + carbohydrates_100g + proteins_100g + salt_100g, 6) > 100
                AS mass_over_100,
            round(abs(energy_kcal_100g - expected_kcal), 6)
                > greatest(20, round(expected_kcal / 4, 6)) AS energy_mismatch
        FROM {PRODUCTS}
    )
    WHERE sugars_over_carbohydrates OR mass_over_100 OR energy_mismatch
"""

KEYED_SAMPLE = f"""
    SELECT row_id, code, {FEATURES} FROM {PRODUCTS}
    WHERE ('0x' || substr(md5('42:' || code), 1, 8))::BIGINT < 0.2 * 2 ^ 32
"""


def split_fields(line: str, sep: str) -> str:
    """Build SQL to split a line into fields, each quoted or ending at the next separator.
    A separator is prepended so that every field, even an empty one, is preceded by one.
    """
    return rf"""list_transform(
        regexp_extract_all(
            {sep} || {line}, replace('@((?:"(?:\\"|[^"])*"?)?[^@]*)', '@', regexp_escape({sep})), 1
        ),
        lambda field: nullif(
            if(
                field LIKE '"%',
                replace(regexp_replace(field, '^"((?:\\"|[^"])*)"?', '\1'), '\"', '"'),
                field
            ),
            ''
        )
    )"""


_SPLIT_LINES = rf"""(
    SELECT line_id, file_id, line_no, {split_fields("line", "sep")} AS fields,
        line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header
    FROM export_lines JOIN export_files USING (file_id)
    WHERE NOT regexp_full_match(line, '[ \t]*')
)"""

_HEADERS = f"""(
    SELECT file_id, coalesce(fields, []) AS names,
        nullif(
            array_to_string(
                list_filter({sorted(NUTRIENTS.headers)}, lambda name: name NOT IN names), ', '
            ),
            ''
        ) AS missing_columns
    FROM export_files LEFT JOIN (FROM {_SPLIT_LINES} WHERE is_header) USING (file_id)
)"""

_FIELDS = ", ".join(
    f"fields[list_position(names, '{header}')] AS {name}"
    for name, header in zip(NUTRIENTS.columns, NUTRIENTS.headers)
)

NUMBERED_EXPORT_ROWS = f"""
    SELECT line_id, file_id, line_no, {_FIELDS}
    FROM {_SPLIT_LINES} JOIN {_HEADERS} USING (file_id)
    WHERE missing_columns IS NULL AND NOT is_header
"""

EXPORT_ROWS = f"SELECT * EXCLUDE (line_no) FROM ({NUMBERED_EXPORT_ROWS})"

EXPORT_PREFLIGHT = f"""
    SELECT file_id,
        CASE
            WHEN missing_columns IS NOT NULL THEN 'missing_columns'
            WHEN count(*) FILTER ({IS_CLEAN}) < 5 THEN 'too_few_rows'
            ELSE 'ok'
        END AS status,
        missing_columns,
        if(missing_columns IS NULL, count(line_id), NULL) AS rows_before_cleaning,
        if(missing_columns IS NULL, count(*) FILTER ({IS_CLEAN}), NULL) AS rows_after_cleaning
    FROM {_HEADERS} LEFT JOIN {parse_features(f"({EXPORT_ROWS})")} USING (file_id)
    GROUP BY file_id, missing_columns
"""
