"""Python kernels that run on executors, each on an input of bounded size.

This module is pickled by value, so executors do not need the package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def lowest_linked_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the minimum node id of its connected component within the partition."""
    nodes, src_indices, dst_indices = _index_edges(batches)
    parent = np.arange(len(nodes))
    while len(src_indices):
        np.minimum.at(parent, dst_indices, src_indices)
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots = np.sort([parent[src_indices], parent[dst_indices]], axis=0)
        src_indices, dst_indices = roots[:, roots[0] != roots[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})


def dominated_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a vertex cover of a partition's edges: the complement of a greedy independent set."""
    nodes, src_indices, dst_indices = _index_edges(batches)
    order = np.argsort(src_indices, kind="stable")
    is_dominated = [False] * len(nodes)
    for src, dst in zip(src_indices[order].tolist(), dst_indices[order].tolist()):
        if not is_dominated[src]:
            is_dominated[dst] = True
    yield pa.record_batch({"node": nodes[np.array(is_dominated, dtype=bool)]})


def _index_edges(
    batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted node ids and each edge's indices into them, oriented so that src <= dst."""
    chunks = [
        np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        for batch in batches
    ]
    edges = np.hstack([np.empty((2, 0), dtype=np.int64), *chunks])
    nodes, node_indices = np.unique(edges, return_inverse=True)
    src_indices, dst_indices = np.sort(node_indices.reshape(edges.shape), axis=0)
    return nodes, src_indices, dst_indices


def k_means(
    points: np.ndarray, weights: np.ndarray, k: int, n_init: int = 4, max_iter: int = 40
) -> np.ndarray:
    """Return up to ``k`` centres from the best of ``n_init`` Lloyd runs seeded with k-means++."""
    if len(points) <= k:
        return points
    rng = np.random.default_rng(0)
    initial_centres = (
        _k_means_plus_plus_init(points, weights, k, rng) for _ in range(n_init)
    )
    runs = [
        _run_lloyd(points, weights, centres, max_iter) for centres in initial_centres
    ]
    return min(
        runs,
        key=lambda centres: _squared_distances(points, centres).min(axis=1) @ weights,
    )


def nearest_centre(vectors: pa.Array, centres: pa.Array) -> pa.Array:
    """Return the index of each vector's nearest centre within that row's list of centres."""
    counts = centres.value_lengths().to_numpy()
    points = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    candidates = centres.flatten().flatten().to_numpy().reshape(-1, points.shape[1])
    valid_mask = np.arange(counts.max()) < counts[:, None]
    squared_distances = np.full(valid_mask.shape, np.inf)
    squared_distances[valid_mask] = (
        (candidates - points.repeat(counts, axis=0)) ** 2
    ).sum(axis=1)
    return pa.array(squared_distances.argmin(axis=1), pa.int32())


def _k_means_plus_plus_init(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centres, scores = points[:0], weights
    while len(centres) < k and scores.any():
        centres = np.vstack(
            [centres, points[rng.choice(len(points), p=scores / scores.sum())]]
        )
        scores = _squared_distances(points, centres).min(axis=1) * weights
    return centres


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray, max_iter: int
) -> np.ndarray:
    for _ in range(max_iter):
        labels = _squared_distances(points, centres).argmin(axis=1)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        new_centres = (
            member_weights @ points / member_weights.sum(axis=1, keepdims=True)
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    offsets = points[:, None, :] - centres
    return np.einsum("pcd,pcd->pc", offsets, offsets)
