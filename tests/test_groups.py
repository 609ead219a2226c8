"""Test graph algorithms and grouping jobs that have more than one valid result."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from odograph.functions import kernels
from odograph.operators import graphs
from odograph.plans import groups, groups_sql, similar_sql
from tests import awkward
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    create_df,
    collect_rows,
    run_sql,
)

EDGES_SCHEMA = "src bigint, dst bigint, place bigint"

edge_lists = st.lists(
    st.lists(st.integers(-20, 20), min_size=2, max_size=2, unique=True)
)


def compute_expected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def as_batches(edges):
    return (pa.record_batch({"src": [a], "dst": [b]}) for a, b in edges)


@settings(deadline=None, database=None)
@given(edge_lists)
def test_kernel_finds_connected_components(edges):
    (batch,) = kernels.lowest_linked_nodes(as_batches(edges))
    assert dict(zip(*batch.to_pydict().values())) == compute_expected_components(edges)


@settings(deadline=None, database=None)
@given(edge_lists)
def test_removing_dominated_nodes_leaves_maximal_independent_set(edges):
    (batch,) = kernels.dominated_nodes(as_batches(edges))
    removed = set(batch["node"].to_pylist())
    assert all(removed.intersection(edge) for edge in edges)
    assert all(any(set(edge) & removed == {node} for edge in edges) for node in removed)


@pytest.mark.parametrize("places_help", [True, False])
def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, monkeypatch, places_help
):
    monkeypatch.setattr(graphs, "EDGES_PER_TASK", 60)
    rng = random.Random(8)
    shuffled_nodes = rng.sample(range(400), 400)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((n, n + 1) for n in range(1000, 1400)),
    ]
    edges += [(2100, leaf) for leaf in range(2000, 2100)] + [(-1, -2)]
    keyed_edges = [
        (*edge, i if places_help else rng.randrange(10**6))
        for i, edge in enumerate(edges)
    ]
    components = graphs.connected_components(
        create_df(spark, keyed_edges, EDGES_SCHEMA)
    )
    assert_same_rows(
        collect_rows(components.rows), compute_expected_components(edges).items()
    )


def check_representatives(spark, data_dir):
    pairs = {
        row[:2]
        for row in collect_rows(run_sql(data_dir, similar_sql.PAIRS_WITH_DISTANCES))
    }
    result = collect_rows(groups.representative_trips(spark, data_dir))
    ids = collect_rows(run_sql(data_dir, "SELECT id FROM trips"))
    assert_same_rows([row[:1] for row in result], ids)

    representative_ids = {
        trip_id for trip_id, representative, _ in result if trip_id == representative
    }
    paired_ids = {a for a, _ in pairs}
    assert not any(
        a in representative_ids and b in representative_ids for a, b in pairs
    )
    for trip_id, representative, is_isolated in result:
        assert representative in representative_ids
        assert trip_id == representative or (trip_id, representative) in pairs
        assert is_isolated == (trip_id not in paired_ids)


def test_representatives_are_independent_and_cover_all_trips(spark, data_dir):
    check_representatives(spark, data_dir)


def test_representatives_do_not_depend_on_partitioning(spark, awkward_dir, monkeypatch):
    single_task_rows = collect_rows(groups.representative_trips(spark, awkward_dir))
    monkeypatch.setattr(graphs, "EDGES_PER_TASK", 10)
    assert_same_rows(
        collect_rows(groups.representative_trips(spark, awkward_dir)), single_task_rows
    )


def test_incremental_update_starts_from_stored_groups(spark, tmp_path):
    trips = awkward.trips()
    output_dir = str(tmp_path / "out")
    append_parquet_file(tmp_path, "trips", trips[::2])
    initial_rows = collect_rows(
        groups.update_trip_groups(spark, str(tmp_path), output_dir=output_dir)
    )
    append_parquet_file(tmp_path, "trips", trips[1::2])
    updated_rows = collect_rows(
        groups.update_trip_groups(spark, str(tmp_path), output_dir=output_dir)
    )

    stored_groups = {trip_id: group_id for trip_id, _, group_id in initial_rows}
    recomputed_rows = collect_rows(run_sql(tmp_path, groups_sql.TRIP_GROUPS))
    assert_same_rows(
        updated_rows,
        [
            (trip_id, stored_groups.get(trip_id), group_id)
            for trip_id, group_id, _ in recomputed_rows
        ],
    )
