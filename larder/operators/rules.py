"""Interpretable threshold rules that approximate a clustering, extracted from a decision tree."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.geometry import double
from larder.functions.names import columns, quote
from larder.operators.kmeans import RAW_VECTOR, build_assembler
from larder.operators.sampling import DEFAULT_SEED
from larder.sources import filesystem
from larder.sources.scratch import cached, scratch_folder
from larder.sources.tables import create_small_df

MAX_RULES = 32

# The tree is grown past the rule limit, then pruned where that loses the least accuracy.
TREE_DEPTH = 7
CANDIDATE_THRESHOLDS = 64

# Each extra rule must improve accuracy by more than this fraction of all rows to be kept.
MIN_GAIN = 0.0005

RULES_SCHEMA = (
    "rule_id int, lower_bounds array<double>, upper_bounds array<double>, "
    "cluster_id int, row_count bigint, agreeing_rows bigint"
)


@dataclass
class _Node:
    """A tree node covering a box of the feature space: a binary split or a leaf with cluster counts."""

    lower: tuple
    upper: tuple
    axis: int = 0
    children: tuple[_Node, ...] = ()
    clusters: Counter = field(default_factory=Counter)

    def walk(self) -> Iterator[_Node]:
        yield self
        for child in self.children:
            yield from child.walk()

    def leaves(self) -> list[_Node]:
        return [node for node in self.walk() if not node.children]

    @property
    def agreeing_rows(self) -> int:
        return max(self.clusters.values(), default=0)


def fit_threshold_rules(
    assigned_df: DataFrame, features: Sequence[str], k: int, max_rules: int = MAX_RULES
) -> DataFrame:
    """Fit non-overlapping rules that cover the feature space, each with its majority cluster.

    A row matches a rule if ``lower < x <= upper`` for every feature; null means unbounded.
    """
    spark = assigned_df.sparkSession
    with cached(assigned_df.select("cluster_id", *columns(features))) as training_df:
        if training_df.isEmpty():
            return create_small_df(spark, [], RULES_SCHEMA)
        root = _grow_tree(training_df, features, k)
        leaves = root.leaves()
        leaf_expr = F.expr(_leaf_index_sql(root, features, iter(range(len(leaves)))))
        counts_df = (
            training_df.withColumn("_leaf", leaf_expr)
            .groupBy("_leaf", "cluster_id")
            .count()
        )
        for leaf_index, cluster_id, count in counts_df.collect():
            leaves[leaf_index].clusters[cluster_id] = count

    _prune_tree(root, max_rules)
    rules = []
    for rule_id, node in enumerate(root.leaves()):
        cluster_id = min(c for c, n in node.clusters.items() if n == node.agreeing_rows)
        rules.append(
            (
                rule_id,
                node.lower,
                node.upper,
                cluster_id,
                node.clusters.total(),
                node.agreeing_rows,
            )
        )
    return create_small_df(spark, rules, RULES_SCHEMA)


def _grow_tree(df: DataFrame, features: Sequence[str], k: int) -> _Node:
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": k}}
    label = F.col("cluster_id").cast("double").alias("label", metadata=label_metadata)
    classifier = DecisionTreeClassifier(
        featuresCol=RAW_VECTOR,
        maxDepth=TREE_DEPTH,
        maxBins=CANDIDATE_THRESHOLDS,
        seed=DEFAULT_SEED,
    )
    tree = classifier.fit(
        build_assembler(features).transform(df).select(RAW_VECTOR, label)
    )
    with scratch_folder(df.sparkSession, "tree") as model_dir:
        tree.write().session(df.sparkSession).save(model_dir)
        nodes_df = df.sparkSession.read.parquet(filesystem.join(model_dir, "data"))
        nodes_by_id = {node.id: node for node in nodes_df.collect()}

    def build_subtree(node_id: int, lower: tuple, upper: tuple) -> _Node:
        node = nodes_by_id[node_id]
        if node.leftChild < 0:
            return _Node(lower, upper)
        axis, [threshold] = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )

        def with_threshold(bounds: tuple) -> tuple:
            return (*bounds[:axis], threshold, *bounds[axis + 1 :])

        left = build_subtree(node.leftChild, lower, with_threshold(upper))
        right = build_subtree(node.rightChild, with_threshold(lower), upper)
        return _Node(lower, upper, axis, (left, right))

    unbounded = (None,) * len(features)
    return build_subtree(0, unbounded, unbounded)


def _leaf_index_sql(
    node: _Node, features: Sequence[str], leaf_indices: Iterator[int]
) -> str:
    """Build a SQL expression that maps a row to the index of its leaf."""
    if not node.children:
        return str(next(leaf_indices))
    condition = (
        f"{quote(features[node.axis])} <= {double(node.children[0].upper[node.axis])}"
    )
    left, right = (
        _leaf_index_sql(child, features, leaf_indices) for child in node.children
    )
    return f"if({condition}, {left}, {right})"


def _prune_tree(root: _Node, max_rules: int) -> None:
    """Collapse the subtree with the lowest gain per rule until ``max_rules`` and ``MIN_GAIN`` are met."""
    for node in root.walk():
        node.clusters = sum((leaf.clusters for leaf in node.leaves()), Counter())

    def gain_per_rule(node: _Node) -> float:
        leaves = node.leaves()
        return (sum(leaf.agreeing_rows for leaf in leaves) - node.agreeing_rows) / (
            len(leaves) - 1
        )

    while root.children:
        lowest_gain_node = min(
            (node for node in root.walk() if node.children), key=gain_per_rule
        )
        exceeds_min_gain = (
            gain_per_rule(lowest_gain_node) > MIN_GAIN * root.clusters.total()
        )
        if exceeds_min_gain and len(root.leaves()) <= max_rules:
            return
        lowest_gain_node.children = ()
