"""Test that every exact query returns the same rows as its reference SQL in DuckDB."""

import pytest

from larder.plans import (
    catalog,
    catalog_sql,
    cleaning,
    cleaning_sql,
    clusters,
    clusters_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    words,
    words_sql,
)
from tests.support import assert_matches_sql

ORDERED_QUERIES = {
    words.sort_by_frequency: words_sql.WORD_COUNTS,
    words.top_words: words_sql.TOP_WORDS,
    words.word_frequencies: words_sql.RANKED_VOCABULARY,
    clusters.sort_by_cluster: clusters_sql.CLUSTER_SUMMARY,
    clusters.cluster_stats: clusters_sql.CLUSTER_SUMMARY,
    catalog.incremental_cluster_stats: catalog_sql.CURRENT_CLUSTER_SUMMARY,
}

UNORDERED_QUERIES = {
    words.lowercase: words_sql.LOWERCASE_LINES,
    words.split_whitespace: words_sql.LINE_PIECES,
    words.explode_tokens: words_sql.LINE_PIECE_ROWS,
    words.drop_empty_tokens: words_sql.LINE_WORDS,
    words.line_tokens: words_sql.POSITIONED_WORDS,
    words.top_words_per_source: words_sql.TOP_WORDS_PER_SOURCE,
    words.document_word_frequencies: words_sql.DOCUMENT_WORD_COUNTS,
    words.word_pair_frequencies: words_sql.WORD_PAIR_COUNTS,
    words.rising_words: words_sql.RISING_WORDS,
    cleaning.require_columns: cleaning_sql.RAW_PRODUCTS,
    cleaning.project_columns: cleaning_sql.PROJECTED_PRODUCTS,
    cleaning.normalize_decimal_comma: cleaning_sql.DOTTED_PRODUCTS,
    cleaning.parse_double: cleaning_sql.PARSED_PRODUCTS,
    cleaning.drop_incomplete: cleaning_sql.COMPLETE_PRODUCTS,
    cleaning.range_filter: cleaning_sql.CLEAN_PRODUCTS,
    cleaning.clean_products: cleaning_sql.CLEAN_PRODUCTS,
    cleaning.rejected_products: cleaning_sql.REJECTED_PRODUCTS,
    cleaning.row_funnel: cleaning_sql.ROW_FUNNEL,
    cleaning.funnel_record: cleaning_sql.ROW_FUNNEL,
    cleaning.brand_row_funnel: cleaning_sql.BRAND_ROW_FUNNEL,
    cleaning.feature_quality_profile: cleaning_sql.FEATURE_PROFILE,
    cleaning.quality_report: cleaning_sql.FEATURE_PROFILE,
    cleaning.missing_feature_patterns: cleaning_sql.UNUSABLE_PATTERNS,
    cleaning.strict_number_check: cleaning_sql.MALFORMED_VALUES,
    cleaning.inconsistent_nutrients: cleaning_sql.INCONSISTENT_NUTRIENTS,
    cleaning.keyed_sample: cleaning_sql.KEYED_SAMPLE,
    cleaning.delimited_scan: cleaning_sql.EXPORT_ROWS,
    cleaning.export_preflight: cleaning_sql.EXPORT_PREFLIGHT,
    features.assemble_features: features_sql.FEATURE_VECTORS,
    features.scaler_statistics: features_sql.FEATURE_STATISTICS,
    features.standardize: features_sql.STANDARD_SCORES,
    features.feature_correlations: features_sql.FEATURE_CORRELATIONS,
    features.feature_drift: features_sql.MONTHLY_DRIFT,
    clusters.assign_clusters: clusters_sql.ASSIGNMENTS,
    clusters.assign_incomplete_products: clusters_sql.FILLED_PRODUCTS,
    clusters.cluster_examples: clusters_sql.CLUSTER_EXAMPLES,
    clusters.cluster_representatives: clusters_sql.CLUSTER_REPRESENTATIVES,
    clusters.cluster_outliers: clusters_sql.CLUSTER_OUTLIERS,
    clusters.cluster_feature_quartiles: clusters_sql.CLUSTER_QUARTILES,
    clusters.cluster_name_words: clusters_sql.CLUSTER_NAME_WORDS,
    clusters.cluster_ingredient_keywords: clusters_sql.CLUSTER_KEYWORDS,
    clusters.brand_cluster_mix: clusters_sql.BRAND_MIX,
    evaluation.silhouette: evaluation_sql.MODEL_SILHOUETTES,
    evaluation.model_comparison: evaluation_sql.MODEL_QUALITY,
    evaluation.cluster_sizes: evaluation_sql.CLUSTER_SIZES,
    evaluation.cluster_category_agreement: evaluation_sql.CATEGORY_AGREEMENT,
    evaluation.cluster_migration: evaluation_sql.CLUSTER_MIGRATION,
    evaluation.product_silhouettes: evaluation_sql.PRODUCT_SILHOUETTES,
    evaluation.embedding_silhouette: evaluation_sql.EMBEDDING_SILHOUETTES,
    catalog.latest_product_versions: catalog_sql.LATEST_EXPORT_ROWS,
    catalog.product_catalog_merge: catalog_sql.CURRENT_PRODUCTS,
    catalog.product_cluster_history: catalog_sql.CLUSTER_HISTORY,
}

REFERENCE_SQL = ORDERED_QUERIES | UNORDERED_QUERIES


@pytest.mark.parametrize(
    "tables", ["sample", "awkward", "copies", "empty"], indirect=True
)
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query, tables):
    assert_matches_sql(
        query(spark, tables),
        tables,
        REFERENCE_SQL[query],
        ordered=query in ORDERED_QUERIES,
    )


def test_require_min_rows_returns_input_unchanged_when_minimum_is_met(spark, awkward):
    validated_df = cleaning.require_min_rows(spark, awkward)
    assert_matches_sql(validated_df, awkward, cleaning_sql.CLEAN_PRODUCTS)
