"""Tests for cover trees and embedding deduplication against an all-pairs reference."""

import math

import numpy as np
import pytest

from odograph.llm import cover_tree, embedding_dedup, queries
from odograph.llm.embedding_dedup import group_similar_embeddings
from tests.llm.support import find_connected_components, read_sample_column
from tests.support import assert_same_rows, create_df, collect_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def generate_clustered_vectors(seed, count, dimensions):
    """Generate clustered unit vectors at varying noise scales to exercise every tree level."""
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(12, dimensions))[rng.integers(12, size=count)]
    points = centers + rng.normal(size=centers.shape) * 10 ** rng.uniform(
        -3, 0, (count, 1)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def compute_expected_groups(vectors, min_cosine):
    points = np.array(list(vectors.values()), dtype=float)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = points @ points.T >= min_cosine
    row_index = {vec_id: i for i, vec_id in enumerate(vectors)}
    groups = find_connected_components(
        list(vectors), lambda a, b: adjacency[row_index[a], row_index[b]]
    )
    return [
        (vec_id, adjacency[row_index[vec_id]].sum() - 1, group, vec_id == group)
        for vec_id, group in groups.items()
    ]


def test_cover_tree_satisfies_nesting_covering_and_separation():
    tree = cover_tree.build_cover_tree(generate_clustered_vectors(0, 500, 5))
    parent_bounds = np.array([0, 500])
    for level, radius in zip(tree.levels, cover_tree.LEVEL_RADII):
        assert set(parent_bounds) <= set(level.bounds) and level.radii.max() <= radius
        centers = level.bounds[:-1]
        parent_ids = np.searchsorted(parent_bounds, centers, "right")
        sibling_mask = np.triu(parent_ids[:, None] == parent_ids, 1)
        distances = cover_tree.cosine_to_chord(
            tree.points[centers] @ tree.points[centers].T
        )
        assert (distances[sibling_mask] > radius).all()
        parent_bounds = level.bounds


@pytest.mark.parametrize("min_cosine", [-0.2, 0.9, 0.9999])
def test_traversal_yields_each_similar_pair_once_in_batched_ranges(min_cosine):
    points = generate_clustered_vectors(1, 700, 4)
    left = cover_tree.build_cover_tree(points[:400])
    right = cover_tree.build_cover_tree(points[400:])
    pair_counts = np.zeros((400, 300), dtype=int)
    num_ranges = 0
    for left_ranges, right_ranges in cover_tree.find_similar_ranges(
        left, right, min_cosine
    ):
        for rows, columns in zip(left_ranges.T, right_ranges.T):
            pair_counts[slice(*rows), slice(*columns)] += 1
            num_ranges += 1
    assert (pair_counts == (left.points @ right.points.T >= min_cosine)).all()
    assert num_ranges < pair_counts.sum()


@pytest.mark.parametrize("dimensions", [4, 24])
def test_groups_embeddings_across_cells_with_skew(spark, dimensions):
    points = generate_clustered_vectors(2, 400, dimensions)
    dense_cluster = points[0] + np.random.default_rng(0).normal(
        scale=1e-3, size=(150, dimensions)
    )
    vectors = dict(
        enumerate(
            np.vstack([points, dense_cluster, points[[7] * 50]]).tolist(), start=-20
        )
    )
    df = create_df(spark, list(vectors.items()), SCHEMA).repartition(3)
    assert_same_rows(
        collect_rows(group_similar_embeddings(df, block_vectors=40)),
        compute_expected_groups(vectors, 0.9),
    )


@pytest.mark.parametrize("bundle_bytes", [0, 1000])
def test_counts_each_edge_once_for_any_bundle_size(spark, monkeypatch, bundle_bytes):
    monkeypatch.setattr(embedding_dedup, "BUNDLE_BYTES", bundle_bytes)
    float32_vectors = dict(
        enumerate(generate_clustered_vectors(3, 300, 2).astype(np.float32).tolist())
    )
    float64_vectors = dict(
        enumerate(generate_clustered_vectors(4, 200, 3).tolist(), start=300)
    )
    df = create_df(
        spark, list((float32_vectors | float64_vectors).items()), SCHEMA
    ).repartition(3)
    actual = collect_rows(
        group_similar_embeddings(df, min_cosine=0.99, block_vectors=20)
    )
    assert_same_rows(
        actual,
        compute_expected_groups(float32_vectors, 0.99)
        + compute_expected_groups(float64_vectors, 0.99),
    )


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_embeddings, start=100),
        *[(1, [1e300, 0.0]), (2, [1e-320, 0.0]), (3, [2.0, 0.1]), (3, [2.0, 0.1])],
        (None, [1.0, 0.0]),
        *[
            (4, [1.0, 0.0, 0.0, 0.0]),
            (5, [9.0, 3.0, 3.0, 1.0]),
            (6, [9.0, -3.0, -3.0, -1.001]),
        ],
    ]
    df = create_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS kept", "3 AS vector"
    )
    expected = [
        *((vec_id, 0, vec_id, True) for vec_id in range(100, 112)),
        *[(1, 4, 1, True), (2, 4, 1, False), (3, 4, 1, False), (3, 4, 1, False)],
        (None, 4, 1, True),
        *[(4, 1, 4, True), (5, 1, 4, False), (6, 0, 6, True)],
    ]
    assert_same_rows(collect_rows(group_similar_embeddings(df)), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(group_similar_embeddings(create_df(spark, [], SCHEMA))) == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    expected = compute_expected_groups(
        read_sample_column(sample_dir, "embeddings", "embedding"), 0.9
    )
    assert_same_rows(
        collect_rows(queries.embedding_near_duplicates(spark, sample_dir)), expected
    )
