"""Connect 64-bit codes within a Hamming distance, using a hierarchical index in Gray order.

Neighbours in Gray order share most of their leading bits (Tang et al., EDBT 2015). Each index node
covers a range of codes and stores the ``mask`` of the bits they have in common and the ``pattern``
of those bits. Masks only grow towards the leaves, so the distance between two nodes is a lower
bound for their descendants, and the pair is pruned once it exceeds the distance budget. This is the
only pruning rule: two codes need no exactly matching block to be compared.

The budget is tight near the root. With the bits arranged in a ring, every matching pair has a
starting block from which no prefix exceeds its proportional share of the maximum distance (Qin and
Xiao, VLDB 2018). The index is built once per starting block, and each order allows only that share.

Spark sorts the codes, splits them into pages and traverses the levels above the pages with joins.
Tasks traverse the remaining levels, one page pair at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.components import coalesce_batches, merge_labels
from larder.llm.storage import materialize

NUM_ORDERS = 3
PAGE_SIZE = 1 << 17
FAN_OUT_BITS = 4
PAIRS_PER_BATCH = 1 << 15

_PAGE_SCHEMA = "order int, number int, mask long, pattern long, codes binary"


def find_hamming_edges(
    codes: DataFrame,
    max_distance: int,
    page_size: int = PAGE_SIZE,
    n_orders: int = NUM_ORDERS,
) -> DataFrame:
    """Return edges (``a``, ``b``) over the distinct ``code`` values. Two codes are connected if and
    only if there is a path between them in which each step changes at most ``max_distance`` bits.

    Each page pair yields a spanning forest of its matches, so dense clusters never emit all their
    pairs. ``page_size`` and ``n_orders`` affect performance but not the connected components.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must be between 0 and 16")
    orders = build_rotated_orders(n_orders, max_distance)
    pages = materialize(_partition_into_pages(codes, orders, page_size), "gray-pages")

    def search_page_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for order_id, *blobs in zip(*batch.columns):
                sides = [
                    np.frombuffer(blob.as_py(), "<u8")
                    for blob in blobs
                    if blob.is_valid
                ]
                a, b = _spanning_forest(orders[order_id.as_py()], sides)
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (
        _candidate_page_pairs(pages, orders)
        .mapInArrow(search_page_pairs, "a long, b long")
        .distinct()
    )


@dataclass(frozen=True)
class GrayOrder:
    """The Gray order of codes rotated left by ``turn`` bits.

    ``budget`` holds (prefix mask, maximum Hamming distance) pairs, by increasing prefix length.
    """

    turn: int
    budget: tuple[tuple[int, int], ...]

    def ranks(self, codes: np.ndarray) -> np.ndarray:
        return gray_rank(
            (codes << np.uint64(self.turn)) | (codes >> np.uint64(-self.turn % 64))
        )

    def within_budget(self, diff_bits: np.ndarray) -> np.ndarray:
        checks = (
            np.bitwise_count(diff_bits & np.uint64(mask)) <= n
            for mask, n in self.budget
        )
        return reduce(and_, checks)

    def within_budget_sql(self, diff_bits: Column) -> Column:
        signed = [(mask - (mask >> 63 << 64), n) for mask, n in self.budget]
        return reduce(
            and_, (F.bit_count(diff_bits.bitwiseAND(mask)) <= n for mask, n in signed)
        )


def build_rotated_orders(n_orders: int, max_distance: int) -> list[GrayOrder]:
    """Build orders such that every pair within ``max_distance`` fits the budget of at least one."""
    bounds = [64 * block // n_orders for block in range(n_orders + 1)]
    block_masks = [
        (1 << 64 - start) - (1 << 64 - end) for start, end in zip(bounds, bounds[1:])
    ] * 2

    def iter_prefix_limits(first: int) -> Iterator[tuple[int, int]]:
        for n_blocks in range(1, n_orders + 1):
            yield sum(
                block_masks[first : first + n_blocks]
            ), n_blocks * max_distance // n_orders

    return [
        GrayOrder(bounds[first], tuple(iter_prefix_limits(first)))
        for first in range(n_orders)
    ]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def find_candidate_pairs(
    order: GrayOrder, sides: list[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of pairs within budget, in one sorted code array or between two."""
    height = (max(map(len, sides)) - 1).bit_length()
    trees = [_levels(side, height) for side in sides]
    stack = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        (masks_a, patterns_a), (masks_b, patterns_b) = trees[0][level], trees[-1][level]
        diff_bits = patterns_a.take(a, mode="clip") ^ patterns_b.take(b, mode="clip")
        diff_bits &= masks_a.take(a, mode="clip") & masks_b.take(b, mode="clip")
        candidates = (
            order.within_budget(diff_bits) & (a < len(masks_a)) & (b < len(masks_b))
        )
        if len(sides) == 1:
            candidates &= a <= b if level else a < b
        candidates = np.flatnonzero(candidates)
        a, b = a[candidates], b[candidates]
        if level:
            a = np.concatenate([2 * a, 2 * a, 2 * a + 1, 2 * a + 1])
            b = np.concatenate([2 * b, 2 * b + 1] * 2)
            for start in range(0, len(a), PAIRS_PER_BATCH):
                batch_slice = slice(start, start + PAIRS_PER_BATCH)
                stack.append((level - 1, a[batch_slice], b[batch_slice]))
        elif len(a):
            yield a, b


def _levels(codes: np.ndarray, height: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build the masks and patterns of a binary tree over sorted codes, from leaves to root."""
    levels = [(~np.zeros_like(codes), codes)]
    for _ in range(height):
        masks, patterns = levels[-1]
        left = np.arange(0, len(masks), 2)
        right = np.minimum(left + 1, len(masks) - 1)
        parent_masks = masks[left] & masks[right] & ~(patterns[left] ^ patterns[right])
        levels.append((parent_masks, patterns[left] & parent_masks))
    return levels


def _spanning_forest(
    order: GrayOrder, sides: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    codes = np.concatenate(sides)
    labels = np.arange(len(codes))
    for a, b in find_candidate_pairs(order, sides):
        labels = merge_labels(labels, a, b + len(codes) - len(sides[-1]))
    has_parent = labels != np.arange(len(codes))
    return codes[has_parent], codes[labels[has_parent]]


def _partition_into_pages(
    codes: DataFrame, orders: list[GrayOrder], page_size: int
) -> DataFrame:
    """Split each ``order`` into pages, keyed by partition (``task``) and ``number`` within it."""

    def rank_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["code"].to_numpy().view(np.uint64)
            for order_id, order in enumerate(orders):
                order_ids = np.full(len(values), order_id)
                ranks = order.ranks(values).view(np.int64)
                yield pa.record_batch(
                    {"order": order_ids, "rank": ranks, "code": batch["code"]}
                )

    def iter_pages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in coalesce_batches(batches, 4 * page_size):
            order_ids, starts = np.unique(batch["order"].to_numpy(), return_index=True)
            for order_id, run in zip(
                order_ids, np.split(batch["code"].to_numpy(), starts[1:])
            ):
                for page in np.array_split(run, -(-len(run) // page_size)):
                    yield order_id, page

    def serialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page_number, (order_id, page) in enumerate(iter_pages(batches)):
            pattern = np.bitwise_and.reduce(page)
            yield pa.record_batch(
                {
                    "order": np.array([order_id], np.int32),
                    "number": np.array([page_number], np.int32),
                    "mask": [pattern | ~np.bitwise_or.reduce(page)],
                    "pattern": [pattern],
                    "codes": [page.astype("<i8").tobytes()],
                }
            )

    ranked = codes.select("code").mapInArrow(
        rank_codes, "order long, rank long, code long"
    )
    ordered = ranked.repartitionByRange("order", "rank").sortWithinPartitions(
        "order", "rank"
    )
    return ordered.mapInArrow(serialize_pages, _PAGE_SCHEMA).withColumn(
        "task", F.spark_partition_id()
    )


def _candidate_page_pairs(pages: DataFrame, orders: list[GrayOrder]) -> DataFrame:
    """Return the ``order`` and codes of each page pair not pruned by the upper index levels.

    ``codes_b`` is null when a page is paired with itself.
    """
    max_task, max_page = (
        n or 0 for n in pages.agg(F.max("task"), F.max("number")).first()
    )
    stride = max_page + 1
    pages = pages.withColumn(
        "place", F.col("task").cast("long") * stride + F.col("number")
    )

    def alias_for_join(nodes: DataFrame, side: str, *columns: str) -> DataFrame:
        renamed = (F.col(column).alias(f"{column}_{side}") for column in columns)
        return nodes.select("order", F.col("place").alias(side), *renamed)

    def explode_children(side: str) -> Column:
        first_child = F.shiftleft(side, FAN_OUT_BITS)
        return F.explode(F.sequence(first_child, first_child + (1 << FAN_OUT_BITS) - 1))

    diff_bits = F.expr("(pattern_a ^ pattern_b) & mask_a & mask_b")
    checks = (
        (F.col("order") == n) & o.within_budget_sql(diff_bits)
        for n, o in enumerate(orders)
    )
    is_candidate = (F.col("a") <= F.col("b")) & reduce(or_, checks)
    pairs = pages.sparkSession.range(len(orders)).selectExpr(
        "int(id) AS order", "0L a", "0L b"
    )
    for shift in reversed(
        range(0, (max_task * stride + max_page).bit_length(), FAN_OUT_BITS)
    ):
        nodes = pages.groupBy("order", F.shiftright("place", shift).alias("place")).agg(
            F.expr("bit_and(pattern) | bit_and(mask & ~pattern)").alias("mask"),
            F.bit_and("pattern").alias("pattern"),
        )
        pairs = (
            pairs.withColumn("a", explode_children("a"))
            .join(alias_for_join(nodes, "a", "mask", "pattern"), ["order", "a"])
            .withColumn("b", explode_children("b"))
            .join(alias_for_join(nodes, "b", "mask", "pattern"), ["order", "b"])
            .filter(is_candidate)
            .select("order", "a", "b")
        )
    # Force sort-merge joins so that pairs are shuffled by page, even when there are few rows.
    for side in ("a", "b"):
        pairs = pairs.join(
            alias_for_join(pages, side, "codes").hint("merge"), ["order", side]
        )
    return pairs.selectExpr("order", "codes_a", "if(a = b, NULL, codes_b) AS codes_b")
