"""Cluster similar trips by single linkage, by density (DBSCAN), or around representatives."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import trip_hour
from odograph.functions.points import has_route
from odograph.functions.route_grid import AXES, route_grid
from odograph.operators.graphs import find_dominated_nodes
from odograph.operators.joins import lookup_join
from odograph.operators.linkage import clique_key, link_trips
from odograph.operators.proximity import (
    DEFAULT_RADIUS_M,
    strip_side_suffix,
    proximity_join,
    proximity_self_join,
    with_positions,
)
from odograph.schemas import ROUTE_COLUMNS
from odograph.sources.scratch import Checkpoint, save, checkpoint_result


def assign_trip_groups(
    trips: DataFrame,
    radius_m: float = DEFAULT_RADIUS_M,
    grouped: DataFrame | None = None,
) -> DataFrame:
    """Return each trip's ``id`` and ``group_id``, using single-linkage clustering per hour of day.

    A trip missing an endpoint or timestamp forms a singleton group. ``grouped`` holds previously
    grouped trips with their existing ``group_id``; these are included in the result.
    """
    is_comparable = has_route() & F.col("datetime").isNotNull()
    columns = ["id", *ROUTE_COLUMNS, trip_hour()]
    all_trips, existing_groups = trips, None
    if grouped is not None:
        all_trips = trips.unionByName(grouped.select(*trips.columns))
        existing_groups = grouped.select(*columns, "group_id")
    linked = link_trips(
        trips.select(*columns), radius_m, ["hour_of_day"], existing_groups
    )
    singletons = all_trips.filter(~is_comparable).select(
        "id", F.col("id").alias("group_id")
    )
    return linked.select("id", "group_id").union(singletons)


def with_group_sizes(memberships: Checkpoint) -> DataFrame:
    df = memberships.rows
    group_sizes = df.groupBy("group_id").count().filter(F.col("count") > 1)
    return lookup_join(df, group_sizes, ["group_id"], "left").select(
        *df.columns, F.coalesce("count", F.lit(1)).alias("group_size")
    )


def cluster_by_density(
    trips: DataFrame, radius_m: float = DEFAULT_RADIUS_M, min_neighbours: int = 4
) -> DataFrame:
    """Run DBSCAN over routes and return each trip's ``id``, ``role`` and ``cluster_id``.

    A *core* trip has at least ``min_neighbours`` other trips within the radius. Connected core
    trips form a cluster, identified by its lowest core id. A *border* trip neighbours a core trip
    and joins the neighbouring cluster with the lowest id. All other trips are *noise*.
    """
    routes = _deduplicate_routes(trips, radius_m).rows

    # All routes in a large enough clique are core, so dense cliques can skip the neighbour search.
    clique_sizes = routes.groupBy("clique").agg(F.sum("trips").alias("size"))
    sparse_routes = lookup_join(
        routes, clique_sizes.filter(F.col("size") > min_neighbours), ["clique"], "anti"
    )
    pairs = proximity_join(
        sparse_routes.select("id", *ROUTE_COLUMNS), routes.drop("clique"), radius_m
    )
    neighbours = save(pairs.select(F.col("id_a").alias("id"), "id_b", "trips_b")).rows

    neighbourhood_sizes = neighbours.groupBy("id").agg(F.sum("trips_b").alias("trips"))
    non_core = neighbourhood_sizes.filter(F.col("trips") <= min_neighbours)
    core_routes = routes.select("id", *ROUTE_COLUMNS).join(non_core, "id", "anti")
    core = checkpoint_result(
        trips.sparkSession, lambda: link_trips(core_routes, radius_m)
    ).rows

    clusters = core.select(F.col("id").alias("id_b"), "group_id")
    adjacent_clusters = neighbours.join(non_core, "id", "semi").join(clusters, "id_b")
    border = routes.join(
        adjacent_clusters.groupBy("id").agg(F.min("group_id").alias("group_id")), "id"
    )

    roles = reduce(
        DataFrame.union,
        (
            df.select(
                *ROUTE_COLUMNS,
                F.lit(role).alias("role"),
                F.col("group_id").alias("cluster_id"),
            )
            for role, df in (("core", core), ("border", border))
        ),
    )
    return lookup_join(
        trips.select("id", *ROUTE_COLUMNS), roles, ROUTE_COLUMNS, "left"
    ).select("id", F.coalesce("role", F.lit("noise")).alias("role"), "cluster_id")


def choose_representatives(
    trips: DataFrame, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Select representative trips that form a maximal independent set of the proximity graph.

    No two representatives are neighbours, and every other trip neighbours at least one. Returns
    each trip's ``id``, its ``representative_id``, and ``alone``, which is true if it has no
    neighbours. Each iteration selects from the unassigned routes, in an order that depends only on
    their ids.
    """
    unassigned = _deduplicate_routes(trips, radius_m)
    iteration_results = []
    while unassigned.count or not iteration_results:
        candidates = checkpoint_result(
            trips.sparkSession,
            partial(_find_candidate_representatives, unassigned.rows, radius_m),
        )
        iteration_results.append(candidates.rows)
        remaining = save(unassigned.rows.join(candidates.rows, "id", "anti"))
        unassigned.free()
        unassigned = remaining

    # Only the first iteration considers all trips, and it selects every trip with no neighbours.
    neighbourhood_sizes = (
        iteration_results[0]
        .groupBy("representative_id")
        .agg(F.sum("trips").alias("trips"))
    )
    isolated = neighbourhood_sizes.filter(F.col("trips") == 1).select(
        F.col("representative_id").alias("id")
    )
    # A join after the union would run once per iteration, and in a single task for small ones.
    first_non_isolated = iteration_results[0].join(
        save(isolated).for_join(), "id", "anti"
    )
    non_isolated = reduce(
        DataFrame.unionByName, iteration_results[1:], first_non_isolated
    )
    assignments = non_isolated.groupBy(*ROUTE_COLUMNS).agg(
        F.min("representative_id").alias("assigned_id")
    )
    return lookup_join(
        trips.select("id", *ROUTE_COLUMNS), assignments, ROUTE_COLUMNS, "left"
    ).select(
        "id",
        F.coalesce("assigned_id", "id").alias("representative_id"),
        F.col("assigned_id").isNull().alias("alone"),
    )


def _deduplicate_routes(trips: DataFrame, radius_m: float) -> Checkpoint:
    """Return one row per route, with its lowest ``id``, ``trips`` count and ``clique`` key."""
    routes = trips.groupBy(*ROUTE_COLUMNS).agg(
        F.min("id").alias("id"), F.count("*").alias("trips")
    )
    keyed_routes = with_positions(routes).withColumn(
        "clique", clique_key(route_grid(radius_m))
    )
    return save(keyed_routes.drop(*AXES))


def _find_candidate_representatives(routes: DataFrame, radius_m: float) -> DataFrame:
    """Select an independent set of routes and pair each with all routes within ``radius_m``.

    Taking one candidate per clique keeps the number of conflicts per candidate low. Conflicts are
    resolved in order of id hash.
    """
    candidate_columns = (
        F.min_by(name, "id").alias(name) for name in ("id", *ROUTE_COLUMNS)
    )
    candidates = save(
        routes.groupBy("clique").agg(*candidate_columns).drop("clique")
    ).rows
    conflicts = proximity_self_join(candidates, radius_m).select(
        F.xxhash64("id_a"), F.xxhash64("id_b")
    )
    dominated = find_dominated_nodes(conflicts.toDF("src", "dst"))
    selected = save(
        candidates.join(dominated, F.xxhash64("id") == F.col("node"), "anti")
    ).rows
    return proximity_join(selected, routes.drop("clique"), radius_m).select(
        *strip_side_suffix(["id", "trips", *ROUTE_COLUMNS], "b"),
        F.col("id_a").alias("representative_id"),
    )
