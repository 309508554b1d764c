"""Exact nearest-neighbour search for integer points, using a dual-tree traversal of query points and reference entries.

See Curtin, "A dual-tree algorithm for fast k-means clustering with large k" (2017). The traversal is vectorised over
all node pairs at each level, and all arithmetic uses 64-bit integers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KDTree:
    """A balanced k-d tree. The root is node 1, and node ``i`` has children ``2i`` and ``2i + 1``.

    Attributes:
        points: the points, reordered so that each node covers a contiguous range.
        order: the original index of each point.
        lows, highs: the corners of each node's bounding box.
        sums: the sum of each node's points.
    """

    points: np.ndarray
    order: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    sums: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: int) -> KDTree:
        """Split nodes at the median of their widest dimension while all children keep at least ``leaf_size`` points."""
        depth = max(len(points) // leaf_size, 1).bit_length() - 1
        order = np.arange(len(points))
        node_stats = [np.zeros((3, 1, points.shape[1]), np.int64)]
        for level in range(depth + 1):
            starts, ends = _node_ranges(
                len(points), level, np.arange(1 << level, 2 << level)
            )
            node_stats.append(
                np.stack(
                    [
                        ufunc.reduceat(points, starts)
                        for ufunc in (np.minimum, np.maximum, np.add)
                    ]
                )
            )
            if level < depth:
                node_idx = np.repeat(np.arange(len(starts)), ends - starts)
                split_dims = np.argmax(node_stats[-1][1] - node_stats[-1][0], axis=1)
                permutation = np.lexsort(
                    (points[np.arange(len(points)), split_dims[node_idx]], node_idx)
                )
                points, order = points[permutation], order[permutation]
        return cls(points, order, *np.concatenate(node_stats, axis=1))

    @property
    def depth(self) -> int:
        """The level of the leaves."""
        return len(self.sums).bit_length() - 2

    def members(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``nodes`` and into ``points`` for every point in the given nodes at ``level``."""
        starts, ends = _node_ranges(len(self.points), level, nodes)
        node_idx = np.repeat(np.arange(len(nodes)), ends - starts)
        return (
            node_idx,
            np.arange(len(node_idx)) + (ends - np.cumsum(ends - starts))[node_idx],
        )


@dataclass(frozen=True)
class Assignment:
    """The ``nearest`` entry for each point in tree order, with the ``sums`` and ``counts`` of each entry's points.

    ``measured`` is the number of point-to-entry distances that had to be computed after pruning.
    """

    nearest: np.ndarray
    sums: np.ndarray
    counts: np.ndarray
    measured: int


def assign(tree: KDTree, entries: KDTree) -> Assignment:
    """Assign each point to its nearest entry by squared distance. Ties go to the entry with the lower original index.

    An entry node is pruned for a query node if its minimum distance exceeds another entry node's maximum distance.
    A query node with one remaining candidate is assigned in bulk using its cached sum. Point-level distances are
    computed only for leaves with multiple remaining candidates, and only against those candidates.
    """
    n_entries = len(entries.points)
    nearest = np.empty(len(tree.points), np.int64)
    counts = np.zeros(n_entries, np.int64)
    sums = np.zeros(entries.points.shape, np.int64)
    nodes = np.array([1])
    candidates = np.array([1])
    level = 0
    for step in range(max(tree.depth, entries.depth + 1)):
        if level < tree.depth:
            nodes = np.append(2 * nodes, 2 * nodes + 1)
            candidates = np.tile(candidates, 2)
            level = level + 1
        if step < entries.depth:
            nodes = np.tile(nodes, 2)
            candidates = np.append(2 * candidates, 2 * candidates + 1)
            nodes, candidates = _prune_node_pairs(
                tree, nodes, candidates, entries.lows, entries.highs
            )
            continue
        if step == entries.depth:
            pair_idx, candidates = entries.members(step, candidates)
            nodes = nodes[pair_idx]
        nodes, candidates = _prune_node_pairs(
            tree, nodes, candidates, entries.points, entries.points
        )

        is_resolved = np.bincount(nodes)[nodes] == 1
        assigned_entries = entries.order[candidates[is_resolved]]
        pair_idx, point_idx = tree.members(level, nodes[is_resolved])
        nearest[point_idx] = assigned_entries[pair_idx]
        np.add.at(sums, assigned_entries, tree.sums[nodes[is_resolved]])
        np.add.at(counts, assigned_entries, np.bincount(pair_idx))
        nodes = nodes[~is_resolved]
        candidates = candidates[~is_resolved]

    pair_idx, point_idx = tree.members(level, nodes)
    distances = squared_lengths(
        tree.points[point_idx] - entries.points[candidates[pair_idx]]
    )
    is_min = distances == _min_by_group(point_idx, distances, len(nearest))[point_idx]
    pending = np.unique(point_idx[is_min])
    nearest[pending] = _min_by_group(
        point_idx[is_min], entries.order[candidates[pair_idx[is_min]]], len(nearest)
    )[pending]
    np.add.at(sums, nearest[pending], tree.points[pending])
    return Assignment(
        nearest,
        sums,
        counts + np.bincount(nearest[pending], minlength=n_entries),
        len(distances),
    )


def squared_lengths(vectors: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def _prune_node_pairs(
    tree: KDTree,
    nodes: np.ndarray,
    candidates: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the pairs whose candidate bounding box may contain the nearest entry, or a tie, for a point in the node."""
    gap_below = lows[candidates] - tree.highs[nodes]
    gap_above = tree.lows[nodes] - highs[candidates]
    lower_bounds = squared_lengths(np.maximum(np.maximum(gap_below, gap_above), 0))
    upper_bounds = squared_lengths(np.minimum(gap_below, gap_above))
    keep_mask = (
        lower_bounds <= _min_by_group(nodes, upper_bounds, len(tree.sums))[nodes]
    )
    return nodes[keep_mask], candidates[keep_mask]


def _min_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    minimums = np.full(n_groups, np.iinfo(np.int64).max)
    np.minimum.at(minimums, groups, values)
    return minimums


def _node_ranges(
    n_points: int, level: int, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end point indices of the given nodes at ``level`` in a tree of ``n_points`` points."""
    level_offsets = nodes - (1 << level)
    return level_offsets * n_points >> level, (level_offsets + 1) * n_points >> level
