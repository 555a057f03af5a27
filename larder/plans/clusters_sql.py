"""DuckDB reference queries that independently verify cluster assignments and reports."""

from larder.plans.inputs_sql import (
    FEATURES,
    LABELLED_PRODUCTS,
    MEANS,
    unpivot_features,
    format_per_feature,
    assign_clusters,
    parse_features,
    words,
)


def _position_in_cluster(order_by: str) -> str:
    return f"(row_number() OVER (PARTITION BY cluster_id ORDER BY {order_by}))::INT AS position"


ASSIGNMENTS = f"SELECT row_id, run_id, cluster_id, distance FROM {LABELLED_PRODUCTS}"

_VALID_VALUES = f"""(
    SELECT row_id, {format_per_feature("if({name} BETWEEN {low} AND {high}, {name}, NULL) AS {name}")}
    FROM {parse_features("food_products")}
)"""

_IMPUTE_TEMPLATE = (
    "coalesce({name}, feature_means[{n}] + feature_stds[{n}] * centres[cluster_id + 1][{n}]) "
    "AS {name}"
)

FILLED_PRODUCTS = f"""
    SELECT row_id, list_count(point)::INT AS known_features, cluster_id, {format_per_feature(_IMPUTE_TEMPLATE)}
    FROM {assign_clusters(_VALID_VALUES)}
    WHERE known_features BETWEEN 3 AND 5
"""

CLUSTER_SUMMARY = f"""
    SELECT cluster_id, count(*) AS cluster_count, {MEANS}
    FROM {LABELLED_PRODUCTS} GROUP BY cluster_id ORDER BY cluster_id
"""

CLUSTER_EXAMPLES = f"""
    SELECT cluster_id, {_position_in_cluster("product_name, row_id")}, row_id, product_name, brands, {FEATURES}
    FROM {LABELLED_PRODUCTS} WHERE product_name IS NOT NULL
    QUALIFY position <= 5
"""

CLUSTER_REPRESENTATIVES = f"""
    SELECT cluster_id, {_position_in_cluster("distance, row_id")}, row_id, product_name, brands, distance
    FROM (
        FROM {LABELLED_PRODUCTS} WHERE product_name IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY cluster_id, product_name ORDER BY distance, row_id
        ) = 1
    )
    QUALIFY position <= 10
"""

CLUSTER_OUTLIERS = f"""
    SELECT row_id, cluster_id, distance,
        avg(distance) OVER members + 3 * stddev_samp(distance) OVER members AS threshold,
        features[list_position(gaps, list_max(gaps))] AS feature
    FROM (
        SELECT *, list_transform(point, lambda x, i: abs(x - centres[cluster_id + 1][i])) AS gaps
        FROM {LABELLED_PRODUCTS}
    )
    WINDOW members AS (PARTITION BY cluster_id)
    QUALIFY distance > threshold AND distance > min(distance) OVER members
"""

CLUSTER_QUARTILES = f"""
    SELECT cluster_id, feature, count(*) AS cluster_count, min(value) AS min_value,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3, max(value) AS max_value
    FROM {unpivot_features(LABELLED_PRODUCTS)}
    GROUP BY cluster_id, feature
"""

CLUSTER_NAME_WORDS = f"""
    SELECT cluster_id, {_position_in_cluster("count(*) DESC, word")}, word, count(*) AS count
    FROM (SELECT cluster_id, unnest({words("product_name")}) AS word FROM {LABELLED_PRODUCTS})
    GROUP BY cluster_id, word
    QUALIFY position <= 20
"""

CLUSTER_KEYWORDS = f"""
    SELECT cluster_id, {_position_in_cluster("share DESC, products DESC, word")}, word, products, share
    FROM (
        SELECT cluster_id, word, count(DISTINCT row_id) AS products,
            products / sum(products) OVER (PARTITION BY word) AS share
        FROM (
            SELECT row_id, cluster_id, unnest({words("ingredients_text")}) AS word
            FROM {LABELLED_PRODUCTS}
        )
        GROUP BY cluster_id, word
    )
    WHERE products >= 5
    QUALIFY position <= 20
"""

BRAND_MIX = f"""
    SELECT brand, cluster_id, count(DISTINCT row_id) AS products,
        products / sum(products) OVER (PARTITION BY brand) AS share,
        row_number() OVER (PARTITION BY brand ORDER BY products DESC, cluster_id) = 1 AS is_main
    FROM (
        SELECT row_id, cluster_id, trim(unnest(split(lower(brands), ',')), ' ') AS brand
        FROM {LABELLED_PRODUCTS}
    )
    WHERE brand <> ''
    GROUP BY brand, cluster_id
"""
