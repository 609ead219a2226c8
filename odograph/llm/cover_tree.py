"""Cover trees over unit vectors, with a dual-tree traversal for all-pairs similarity search.

The metric is chord distance, which obeys the triangle inequality. A cosine similarity of c is a
chord distance of sqrt(2 - 2c). See Beygelzimer, Kakade and Langford, 2006, and Curtin et al., 2013.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from odograph.llm.ragged import concat_ranges, run_starts

# Radii of the levels between the root and the leaves. Unrelated vectors are about sqrt(2) apart,
# so a level with a larger radius would prune almost nothing.
LEVEL_RADII = tuple(2.0**-level for level in range(1, 8))
# Safety margin on distance bounds, to absorb rounding error in the square roots.
TOLERANCE = 1e-6

_ROWS_PER_BATCH = 128


class Level(NamedTuple):
    """One tree level. Each node spans consecutive ``bounds`` and is a ball around its first point."""

    bounds: np.ndarray
    radii: np.ndarray

    def extents(self, nodes: np.ndarray) -> np.ndarray:
        return np.stack([self.bounds[nodes], self.bounds[nodes + 1]])


class CoverTree(NamedTuple):
    """A cover tree whose ``points`` are the input rows permuted by ``order``.

    Each level partitions the nodes of the previous one. A node's centre is also the centre of its
    first child, and sibling centres are further apart than their level's radius.
    """

    order: np.ndarray
    points: np.ndarray
    levels: list[Level]


def cosine_to_chord(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build_cover_tree(points: np.ndarray) -> CoverTree:
    order = np.arange(len(points))
    bounds = np.array([0, len(points)])
    levels = []
    for radius in LEVEL_RADII:
        centres = np.arange(len(points))
        for start, end in pairwise(bounds.tolist()):
            if end - start > 1:
                centres[start:end] = start + _greedy_cover(
                    points[order[start:end]], radius
                )
        by_centre = np.argsort(centres, kind="stable")
        order = order[by_centre]
        starts = run_starts(centres[by_centre])
        bounds = np.append(starts, len(points))
        distances = cosine_to_chord(
            np.vecdot(points[order], points[order[starts.repeat(np.diff(bounds))]])
        )
        levels.append(Level(bounds, np.maximum.reduceat(distances, starts)))
    levels.append(Level(np.arange(len(points) + 1), np.zeros(len(points))))
    return CoverTree(order, points[order], levels)


def find_similar_ranges(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield starts and ends of left and right ranges whose point pairs all meet ``min_cosine``.

    Each qualifying pair of points appears in exactly one pair of ranges. A node pair is pruned if
    its lower distance bound exceeds the threshold, and accepted in full if its upper bound is within
    it. Otherwise the children are compared, down to the exact cosine similarity of two points.
    """
    max_distance = cosine_to_chord(min_cosine)
    stack = [(0, *(np.arange(len(tree.levels[0].radii)) for tree in (left, right)))]
    while stack:
        depth, left_nodes, right_nodes = stack.pop()
        left_level, right_level = left.levels[depth], right.levels[depth]
        balls = (
            (
                tree.points[level.bounds[nodes]],
                level.radii[nodes] + (max_distance + TOLERANCE) / 2,
            )
            for tree, level, nodes in (
                (left, left_level, left_nodes),
                (right, right_level, right_nodes),
            )
        )
        for rows, columns in _find_overlapping_balls(*balls):
            a, b = left_nodes[rows], right_nodes[columns]
            a_range = left_level.extents(a)
            b_range = right_level.extents(b)
            cosine = _pair_cosines(left.points, right.points, a_range[0], b_range[0])
            if left is right:
                cosine[a == b] = 1
            is_leaf_pair = (a_range[1] - a_range[0] == 1) & (
                b_range[1] - b_range[0] == 1
            )
            upper_bound = (
                cosine_to_chord(cosine) + left_level.radii[a] + right_level.radii[b]
            )
            is_match = np.where(
                is_leaf_pair,
                cosine >= min_cosine,
                upper_bound < max_distance - TOLERANCE,
            )
            yield a_range[:, is_match], b_range[:, is_match]

            a_range = a_range[:, ~is_match & ~is_leaf_pair]
            b_range = b_range[:, ~is_match & ~is_leaf_pair]
            for start, end in pairwise([*run_starts(a_range[0]), a_range.shape[1]]):
                child_depth = depth + 1
                a_children = _nodes_in_ranges(
                    left.levels[child_depth], a_range[:, start : start + 1]
                )
                b_children = _nodes_in_ranges(
                    right.levels[child_depth], b_range[:, start:end]
                )
                stack.append((child_depth, a_children, b_children))


def _greedy_cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to the first centre within ``radius``. Uncovered points become centres."""
    centres = np.full(len(points), -1)
    while len(unassigned := np.flatnonzero(centres < 0)):
        within_radius = (
            points[unassigned[:_ROWS_PER_BATCH]] @ points[unassigned].T
            >= 1 - radius**2 / 2
        )
        for point, is_neighbour in zip(unassigned.tolist(), within_radius):
            if centres[point] < 0:
                members = unassigned[is_neighbour]
                centres[members[centres[members] < 0]] = point
    return centres


def _find_overlapping_balls(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of overlapping balls, evaluating |x - y| <= r + s as one matrix product."""
    (x, r), (y, s) = left, right
    rows = np.column_stack([x, r, r**2 / 2, np.ones_like(r)])
    columns = np.column_stack([y, s, np.ones_like(s), s**2 / 2]).T
    for offset in range(0, len(rows), _ROWS_PER_BATCH):
        overlap = rows[offset : offset + _ROWS_PER_BATCH] @ columns >= 1
        row, column = np.divmod(np.flatnonzero(overlap), len(y))
        if len(row):
            yield offset + row, column


def _pair_cosines(
    left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    (a, row), (b, column) = (
        np.unique(indices, return_inverse=True) for indices in (a, b)
    )
    return (left[a] @ right[b].T)[row, column]


def _nodes_in_ranges(level: Level, extents: np.ndarray) -> np.ndarray:
    first, last = np.searchsorted(level.bounds, extents)
    return concat_ranges(first, last - first)
