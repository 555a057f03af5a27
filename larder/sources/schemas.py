"""Explicit schemas for streaming sources. Timestamps are UTC, stored without a time zone."""

from larder.features import NUTRIENTS


def build_feature_fields_ddl(data_type: str, prefix: str = "") -> str:
    """Build the DDL schema fragment for the six nutrient columns."""
    return ", ".join(f"{prefix}{name} {data_type}" for name in NUTRIENTS.names)


TEXT_LINES_SCHEMA = (
    "line_id bigint, file_name string, source string, written_at timestamp_ntz, "
    "received_at timestamp_ntz, value string"
)

PRODUCT_UPDATES_SCHEMA = (
    "update_id bigint, code string, deleted boolean, modified_at timestamp_ntz, "
    f"received_at timestamp_ntz, product_name string, brands string, {build_feature_fields_ddl('string')}"
)

EXPORT_FILES_SCHEMA = (
    "file_id bigint, file_name string, sep string, received_at timestamp_ntz"
)

EXPORT_LINES_SCHEMA = "line_id bigint, file_id bigint, line_no bigint, line string"
