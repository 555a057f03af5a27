"""DuckDB reference queries that independently verify the feature statistics."""

from itertools import combinations

from larder.features import NUTRIENTS
from larder.plans.inputs_sql import (
    CLEAN_UPDATES,
    FEATURES,
    LATEST_MODEL,
    PRODUCTS,
    unpivot_features,
    format_per_feature,
    feature_moments,
)

FEATURE_VECTORS = f"SELECT row_id, [{FEATURES}] AS features FROM {PRODUCTS}"

FEATURE_STATISTICS = f"SELECT * FROM {feature_moments(PRODUCTS)}"

_Z_SCORE_TEMPLATE = (
    "if(min({name}) OVER () = max({name}) OVER (), 0, "
    "({name} - avg({name}) OVER ()) / stddev_samp({name}) OVER ()) AS z_{name}"
)

STANDARD_SCORES = (
    f"SELECT row_id, {format_per_feature(_Z_SCORE_TEMPLATE)} FROM {PRODUCTS}"
)

FEATURE_CORRELATIONS = f"WITH products AS {PRODUCTS} " + " UNION ALL ".join(f"""
    SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS row_count,
        covar_samp({a}, {b}) AS covariance,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM products
    """ for a, b in combinations(NUTRIENTS.names, 2))

MONTHLY_DRIFT = f"""
    SELECT date_trunc('month', modified_at)::DATE AS month, feature, count(*) AS updates,
        avg(value) AS mean,
        (mean - any_value(feature_means[position + 1]))
            / nullif(any_value(feature_stds[position + 1]), 0) AS mean_shift,
        stddev_samp(value) / nullif(any_value(feature_stds[position + 1]), 0) AS spread_ratio
    FROM {unpivot_features(CLEAN_UPDATES)}, {LATEST_MODEL}
    GROUP BY month, feature
"""
