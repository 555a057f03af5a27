"""A k-d tree with vectorized batch queries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class KDTree:
    """Partitions the entire space into boxes containing at most ``leaf_size`` of the given points.

    Leaves are numbered from 0. Identical points always share a leaf.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        inf_bounds = np.full(points.shape[1], np.inf)
        nodes = [(np.arange(len(points)), -inf_bounds, inf_bounds)]
        splits = []
        # The list grows during iteration: a node's children are appended at adjacent indices.
        for node_id, (indices, low, high) in enumerate(nodes):
            nodes[node_id] = (None, low, high)
            split = _choose_split(points[indices]) if len(indices) > leaf_size else None
            if split is None:
                splits.append((0, np.inf, -1))
                continue
            axis, threshold = split
            splits.append((axis, threshold, len(nodes)))
            left_mask = points[indices, axis] <= threshold
            axis_mask = np.arange(len(low)) == axis
            nodes.append(
                (indices[left_mask], low, np.where(axis_mask, threshold, high))
            )
            nodes.append(
                (indices[~left_mask], np.where(axis_mask, threshold, low), high)
            )

        self._axis, self._threshold, self._left = map(np.array, zip(*splits))
        self._low = np.array([low for _, low, _ in nodes])
        self._high = np.array([high for _, _, high in nodes])
        self._leaf = np.cumsum(self._left < 0, dtype=np.int32) - 1
        self.leaf_count = int(self._leaf[-1]) + 1

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        node_ids = np.zeros(len(points), dtype=np.int64)
        active_indices = np.flatnonzero(self._left[node_ids] >= 0)
        while len(active_indices):
            parent_ids = node_ids[active_indices]
            right_mask = (
                points[active_indices, self._axis[parent_ids]]
                > self._threshold[parent_ids]
            )
            node_ids[active_indices] = self._left[parent_ids] + right_mask
            active_indices = active_indices[self._left[node_ids[active_indices]] >= 0]
        return self._leaf[node_ids]

    def within(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the points within range of it.

        A point is in range if its squared distance to the leaf is below its entry in ``sq_radii``.
        The caller may shrink ``sq_radii`` in place while iterating to prune the remaining search.
        """
        stack = [(0, np.arange(len(points)))]
        while stack:
            node_id, indices = stack.pop()
            candidates = points[indices]
            deltas = candidates - candidates.clip(
                self._low[node_id], self._high[node_id]
            )
            indices = indices[np.einsum("ij,ij->i", deltas, deltas) < sq_radii[indices]]
            if not len(indices):
                continue
            if self._left[node_id] < 0:
                yield int(self._leaf[node_id]), indices
            else:
                stack += [
                    (self._left[node_id], indices),
                    (self._left[node_id] + 1, indices),
                ]


def _choose_split(points: np.ndarray) -> tuple[int, float] | None:
    """Choose a split between distinct values, nearest the median of the highest-variance axis."""
    has_spread = np.ptp(points, axis=0) > 0
    if not has_spread.any():
        return None
    axis = int(np.where(has_spread, points.var(axis=0), -1).argmax())
    values = np.sort(points[:, axis])
    candidates = np.flatnonzero(values[1:] > values[:-1])
    split_index = candidates[np.abs(candidates + 1 - len(values) / 2).argmin()]
    midpoint = (values[split_index] + values[split_index + 1]) / 2
    return axis, midpoint if midpoint < values[split_index + 1] else values[split_index]
