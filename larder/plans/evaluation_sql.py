"""DuckDB reference queries that independently verify the evaluation metrics."""

from larder.plans.inputs_sql import (
    LABELLED_PRODUCTS,
    PRODUCTS,
    assign_clusters,
    squared_distance,
)

_LABELLED_BY_ALL_MODELS = assign_clusters(PRODUCTS, "saved_models")

# Size, mean and variance per cluster. Requires ``points`` (run_id, row_id, cluster_id, point).
_CLUSTERS_CTE = """
    clusters AS (
        SELECT run_id, cluster_id, any_value(size) AS size,
            list(mean ORDER BY axis) AS mean, sum(variance) AS variance
        FROM (
            SELECT run_id, cluster_id, axis, count(*) AS size, var_pop(x) AS variance,
                if(min(x) = max(x), min(x), avg(x)) AS mean
            FROM (SELECT *, generate_subscripts(point, 1) AS axis, unnest(point) AS x FROM points)
            GROUP BY run_id, cluster_id, axis
        )
        GROUP BY run_id, cluster_id
    )
"""


def _silhouettes(relation: str) -> str:
    """Build SQL to compute per-row silhouette scores. A row's mean squared distance to a cluster
    equals its squared distance to the cluster mean plus the cluster variance."""
    return f"""(
        WITH points AS (SELECT run_id, row_id, cluster_id, point FROM {relation}), {_CLUSTERS_CTE}
        SELECT run_id, row_id, cluster_id,
            first(other ORDER BY gap, other) FILTER (other <> cluster_id) AS neighbour_cluster_id,
            max(gap * size / nullif(size - 1, 0)) FILTER (other = cluster_id) AS a,
            min(gap) FILTER (other <> cluster_id) AS b,
            CASE WHEN b IS NULL THEN NULL WHEN a <> b THEN (b - a) / greatest(a, b) ELSE 0 END
                AS silhouette
        FROM (
            SELECT run_id, row_id, points.cluster_id, clusters.cluster_id AS other, size,
                {squared_distance("point", "mean")} + variance AS gap
            FROM points JOIN clusters USING (run_id)
        )
        GROUP BY run_id, row_id, cluster_id
    )"""


MODEL_SILHOUETTES = f"""
    SELECT run_id, count(DISTINCT cluster_id)::INT AS clusters, count(row_id) AS row_count,
        avg(silhouette) AS silhouette
    FROM saved_models LEFT JOIN {_silhouettes(_LABELLED_BY_ALL_MODELS)} USING (run_id)
    GROUP BY run_id
"""

PRODUCT_SILHOUETTES = f"""
    SELECT row_id, cluster_id, neighbour_cluster_id, silhouette
    FROM {_silhouettes(LABELLED_PRODUCTS)}
"""


def valid_embeddings(condition: str) -> str:
    """Build SQL to filter by ``condition``, then keep finite vectors of the most common length."""
    return f"""(
        WITH usable AS (
            SELECT 0 AS run_id, vec_id AS row_id, label AS cluster_id, embedding::DOUBLE[] AS point
            FROM embeddings
            WHERE {condition} AND len(point) > 0
                AND len(list_filter(point, lambda x: isfinite(x))) = len(point)
        )
        FROM usable WHERE len(point) = (
            SELECT len(point) AS width FROM usable
            GROUP BY width ORDER BY count(*) DESC, width DESC LIMIT 1
        )
    )"""


_EMBEDDING_POINTS = valid_embeddings("label IS NOT NULL")

EMBEDDING_SILHOUETTES = f"""
    SELECT cluster_id AS label, count(*) AS row_count, avg(score) AS silhouette,
        sum(sum(score)) OVER () / sum(count(*)) OVER () AS overall_silhouette
    FROM (SELECT cluster_id, silhouette AS score FROM {_silhouettes(_EMBEDDING_POINTS)})
    GROUP BY cluster_id
"""

MODEL_QUALITY = f"""
    WITH points AS {_LABELLED_BY_ALL_MODELS}, {_CLUSTERS_CTE},
    described AS (
        SELECT run_id, cluster_id, size, mean, variance, sum(cost) AS cost,
            avg(sqrt({squared_distance("point", "mean")})) AS spread
        FROM points JOIN clusters USING (run_id, cluster_id)
        GROUP BY ALL
    ), compared AS (
        SELECT run_id, own.cluster_id, own.size, own.variance, own.cost,
            sum(own.size * other.size * gap) AS weighted_gaps,
            min(gap) FILTER (own.cluster_id <> other.cluster_id) AS least_gap,
            max((own.spread + other.spread) / nullif(sqrt(gap), 0)) AS likeness
        FROM described own JOIN described other USING (run_id),
            LATERAL (SELECT {squared_distance("own.mean", "other.mean")} AS gap)
        GROUP BY ALL
    )
    SELECT run_id, coalesce(sum(cost), 0) AS cost,
        (sum(weighted_gaps) / (2 * sum(size)) / nullif(count(*) - 1, 0))
            / nullif(sum(size * variance) / nullif(sum(size) - count(*), 0), 0)
            AS calinski_harabasz,
        if(min(least_gap) > 0, avg(likeness), NULL) AS davies_bouldin
    FROM saved_models LEFT JOIN compared USING (run_id)
    GROUP BY run_id
"""

CLUSTER_SIZES = f"""
    SELECT run_id, cluster_id, count(row_id) AS cluster_count,
        cluster_count / nullif(sum(cluster_count) OVER (PARTITION BY run_id), 0) AS share
    FROM (SELECT run_id, unnest(range(len(centres)))::INT AS cluster_id FROM saved_models)
    LEFT JOIN {_LABELLED_BY_ALL_MODELS} USING (run_id, cluster_id)
    GROUP BY run_id, cluster_id
"""

CATEGORY_AGREEMENT = f"""
    WITH cells AS (
        SELECT run_id, count(*) AS n,
            sum(n) OVER (PARTITION BY run_id, cluster_id) AS in_cluster,
            sum(n) OVER (PARTITION BY run_id, main_category) AS in_category,
            sum(n) OVER (PARTITION BY run_id) AS total,
            row_number() OVER (PARTITION BY run_id, cluster_id ORDER BY n DESC) = 1 AS is_largest
        FROM {_LABELLED_BY_ALL_MODELS} WHERE main_category IS NOT NULL
        GROUP BY run_id, cluster_id, main_category
    ), sums AS (
        SELECT run_id, sum(n) AS filed, sum(n) FILTER (is_largest) / filed AS purity,
            sum(n * (n - 1) / 2) AS together,
            sum(n * (in_cluster - 1) / 2) AS cluster_pairs,
            sum(n * (in_category - 1) / 2) AS category_pairs,
            cluster_pairs * category_pairs / nullif(filed * (filed - 1) / 2, 0) AS by_chance,
            sum(n / total * ln(n * total / (in_cluster * in_category))) AS information,
            -sum(n / total * (ln(in_cluster / total) + ln(in_category / total))) / 2 AS mean_entropy
        FROM cells GROUP BY run_id
    )
    SELECT run_id, coalesce(filed, 0)::BIGINT AS row_count, purity,
        (together - by_chance) / nullif((cluster_pairs + category_pairs) / 2 - by_chance, 0)
            AS adjusted_rand,
        information / nullif(mean_entropy, 0) AS normalized_mutual_information
    FROM saved_models LEFT JOIN sums USING (run_id)
"""

_PREVIOUS_MODEL = "(FROM saved_models ORDER BY run_id DESC LIMIT 1 OFFSET 1)"

CLUSTER_MIGRATION = f"""
    SELECT earlier.cluster_id AS old_cluster_id, later.cluster_id AS new_cluster_id,
        count(*) AS row_count,
        row_count / sum(row_count) OVER (PARTITION BY old_cluster_id) AS share_of_old,
        row_number() OVER (PARTITION BY old_cluster_id ORDER BY row_count DESC, new_cluster_id) = 1
            AS is_successor
    FROM {assign_clusters(PRODUCTS, _PREVIOUS_MODEL)} earlier JOIN {LABELLED_PRODUCTS} later USING (row_id)
    GROUP BY old_cluster_id, new_cluster_id
"""
