"""Shared DuckDB SQL fragments. Input tables are expected as views of the same name."""

from larder.features import NUTRIENTS


def format_per_feature(template: str, separator: str = ", ") -> str:
    """Render a template per feature with ``name``, ``low``, ``high`` and 1-based index ``n``."""
    return separator.join(
        template.format(name=feature.name, low=feature.low, high=feature.high, n=n)
        for n, feature in enumerate(NUTRIENTS.features, start=1)
    )


def pieces(text: str) -> str:
    return rf"regexp_split_to_array({text}, '[ \t\n\x0B\f\r]+')"


def words(text: str) -> str:
    return f"list_filter({pieces(f'lower({text})')}, lambda piece: piece <> '')"


def parse_number(text: str) -> str:
    pattern = r" *([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN) *"
    normalized = f"replace({text}, ',', '.')"
    return f"if(regexp_full_match({normalized}, '{pattern}'), try_cast({normalized} AS DOUBLE), NULL)"


def squared_distance(point: str, centroid: str) -> str:
    """Build SQL for the squared Euclidean distance between lists, skipping null coordinates."""
    return f"list_sum(list_transform({point}, lambda x, i: (x - {centroid}[i]) ^ 2))"


FEATURES = format_per_feature("{name}")
IS_CLEAN = (
    f"coalesce({format_per_feature('{name} BETWEEN {low} AND {high}', ' AND ')}, false)"
)
MEANS = format_per_feature("avg({name}) AS avg_{name}")

LATEST_MODEL = "(FROM saved_models ORDER BY run_id DESC LIMIT 1)"


def parse_features(relation: str) -> str:
    return f"(SELECT * REPLACE ({format_per_feature(parse_number('{name}') + ' AS {name}')}) FROM {relation})"


def clean(relation: str) -> str:
    return f"(FROM {parse_features(relation)} WHERE {IS_CLEAN})"


def assign_clusters(relation: str, models: str = LATEST_MODEL) -> str:
    """Build SQL to add each parsed row's scaled ``point`` and nearest centroid for each model."""
    z_score_template = "coalesce(({name} - feature_means[{n}]) / nullif(feature_stds[{n}], 0), 0 * {name})"
    return f"""(
        SELECT *, [{format_per_feature(z_score_template)}] AS point,
            list_transform(centres, lambda centre: {squared_distance("point", "centre")}) AS costs,
            list_min(costs) AS cost,
            sqrt(cost) AS distance,
            list_position(costs, cost) - 1 AS cluster_id
        FROM {relation}, {models}
    )"""


def unpivot_features(relation: str) -> str:
    """Build SQL to unpivot features into ``feature``, 0-based ``position`` and ``value`` rows."""
    struct_template = (
        "struct_pack(feature := '{name}', position := {n} - 1, value := {name})"
    )
    return f"(SELECT *, unnest([{format_per_feature(struct_template)}], recursive := true) FROM {relation})"


def feature_moments(relation: str) -> str:
    """Build SQL for each feature's count, mean, stddev and range, even if the input is empty."""
    union_sql = format_per_feature(
        "SELECT '{name}' AS feature, {n} - 1 AS position, count(*) AS row_count, "
        "avg({name}) AS mean, if(min({name}) = max({name}), 0, stddev_samp({name})) AS std, "
        "min({name}) AS min_value, max({name}) AS max_value FROM measured",
        " UNION ALL ",
    )
    return f"(WITH measured AS {relation} {union_sql})"


PRODUCTS = clean("food_products")
LABELLED_PRODUCTS = assign_clusters(PRODUCTS)
UPDATES = "(SELECT DISTINCT * FROM product_updates)"
CLEAN_UPDATES = clean(f"(FROM {UPDATES} WHERE NOT deleted)")

SCORED_UPDATES = f"""(
    SELECT update_id, code, modified_at,
        CASE WHEN deleted THEN 'deleted' WHEN {IS_CLEAN} THEN 'scored' ELSE 'rejected' END
            AS status,
        if(status = 'scored', cluster_id, NULL) AS cluster_id,
        if(status = 'scored', distance, NULL) AS distance
    FROM {assign_clusters(parse_features(UPDATES))}
)"""
