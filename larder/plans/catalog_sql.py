"""DuckDB SQL reference queries for the product catalogue, fully recomputed from all versions."""

from larder.plans.inputs_sql import (
    FEATURES,
    IS_CLEAN,
    MEANS,
    SCORED_UPDATES,
    clean,
    assign_clusters,
    parse_features,
)

LATEST_EXPORT_ROWS = f"""
    SELECT code, row_id, product_name, brands, last_modified_at,
        count(*) OVER (PARTITION BY code) AS versions, {IS_CLEAN} AS is_clean
    FROM {parse_features("food_products")} WHERE code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY code ORDER BY last_modified_at DESC NULLS LAST, row_id DESC
    ) = 1
"""

CURRENT_PRODUCTS = f"""
    SELECT code, product_name, brands, {FEATURES}, modified_at, update_id
    FROM (
        SELECT *, last_modified_at AS modified_at, false AS deleted
        FROM food_products WHERE code IS NOT NULL
        UNION ALL BY NAME
        FROM product_updates
    )
    QUALIFY NOT deleted AND row_number() OVER (
        PARTITION BY code
        ORDER BY modified_at DESC NULLS LAST, update_id DESC NULLS LAST, row_id DESC
    ) = 1
"""

CURRENT_CLUSTER_SUMMARY = f"""
    SELECT cluster_id, count(*) AS cluster_count, {MEANS}
    FROM {assign_clusters(clean(f"({CURRENT_PRODUCTS})"))} GROUP BY cluster_id ORDER BY cluster_id
"""

CLUSTER_HISTORY = f"""
    WITH changes AS (
        SELECT *,
            row_number() OVER edits = 1 OR cluster_id IS DISTINCT FROM lag(cluster_id) OVER edits
                AS starts_period
        FROM {SCORED_UPDATES}
        WINDOW edits AS (PARTITION BY code ORDER BY modified_at, update_id)
    ), numbered AS (
        SELECT *,
            (sum(starts_period::INT) OVER (PARTITION BY code ORDER BY modified_at, update_id))::INT
                AS period
        FROM changes
    )
    SELECT code, period, cluster_id, count(*) AS updates, min(modified_at) AS valid_from,
        lead(valid_from) OVER (PARTITION BY code ORDER BY period) AS valid_to
    FROM numbered GROUP BY code, period, cluster_id
"""
