"""Group trips into connected components of nearby routes without enumerating all nearby pairs.

Space is divided into cubes small enough that trips sharing a cube at both endpoints are all within
the radius of each other. Each such *clique* is a single graph node regardless of its size, and
geometry bounds its number of neighbours (Gan and Tao, "DBSCAN Revisited", 2015). Two cliques are
definitely linked if their representative trips are within the radius, and cannot be linked if their
extents are too far apart. Only the remaining, ambiguous cases require comparing the other trips.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions import extents
from odograph.functions.points import route_curve
from odograph.functions.route_grid import AXES, RouteGrid, positions, route_grid
from odograph.operators.graphs import connected_components, relabel_nodes
from odograph.operators.joins import (
    lookup_join,
    sample_for_skew,
    split_by_bloom_filter,
    tiled_join,
)
from odograph.operators.proximity import (
    expand_pairs,
    strip_side_suffix,
    home_cell_key,
    explode_to_nearby_cells,
    prefilter_by_probe_cells,
    with_positions,
)
from odograph.schemas import ROUTE_COLUMNS
from odograph.sources.scratch import save

# Above this many ambiguous trip pairs per clique, it is cheaper to merge confirmed links first.
DOUBTFUL_PAIRS_PER_CLIQUE = 8


def clique_key(
    grid: RouteGrid, on: Sequence[str] = (), split_by: Sequence[str] = ()
) -> Column:
    """Build a key shared only by routes within the radius of each other. Requires positions."""
    side_m = grid.chord_m / math.sqrt(3)
    cube = F.xxhash64(*extents.cubes(side_m), *split_by)
    return F.struct(home_cell_key(grid, on).alias("cell"), cube.alias("cube"))


def link_trips(
    trips: DataFrame,
    radius_m: float,
    on: Sequence[str] = (),
    grouped: DataFrame | None = None,
) -> DataFrame:
    """Add ``group_id``, the lowest id reachable through nearby trips that match on ``on``.

    Trips with a missing point or a null in ``on`` are dropped. ``grouped`` holds additional trips
    with a ``group_id`` from an earlier run. Only those that may be near a new trip are compared,
    but all are returned, with their updated ``group_id``.
    """
    grid = route_grid(radius_m)
    df = trips.withColumns({"group_id": F.col("id"), "is_new": F.lit(True)})
    if grouped is not None:
        existing_candidates = prefilter_by_probe_cells(grouped, trips, radius_m, on)
        df = df.unionByName(existing_candidates.withColumn("is_new", F.lit(False)))
    # Positions are cheaper to recompute than to store.
    keyed = with_positions(df, on).withColumn(
        "clique", clique_key(grid, on, ["is_new"])
    )
    members = save(keyed.drop(*AXES)).rows

    cliques = save(_summarise_cliques(with_positions(members), on))
    candidate_pairs = _find_candidate_clique_pairs(
        cliques.rows, grid, on, all_new=grouped is None
    )
    edges = _links(candidate_pairs, cliques.count, with_positions(members), grid)
    components = connected_components(edges)

    # A trip in an unlinked singleton clique keeps its group id, so it needs no lookup row.
    nodes = cliques.rows.filter("is_new").select("clique", "node", "size")
    node_components = lookup_join(nodes, components, ["node"], "left")
    nodes_to_label = node_components.filter(
        F.col("component").isNotNull() | (F.col("size") > 1)
    )
    labels = nodes_to_label.select(
        "clique", F.coalesce("component", "node").alias("label")
    )
    labelled = lookup_join(members.filter("is_new"), labels, ["clique"], "left")
    cliques.free()
    new_trips = labelled.select(
        *trips.columns, F.coalesce("label", "group_id").alias("group_id")
    )
    if grouped is None:
        return new_trips
    return new_trips.unionByName(
        relabel_nodes(with_positions(grouped, on).drop(*AXES), components, "group_id")
    )


def _summarise_cliques(members: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return each clique's representative route and its extent, which is null for singletons."""
    hashed = members.withColumn("key", F.xxhash64("clique"))
    shared_keys = save(hashed.groupBy("key").count().filter(F.col("count") > 1))
    # Most trips form singleton cliques, which can skip the shuffle.
    to_aggregate, singletons = split_by_bloom_filter(
        hashed, shared_keys.rows, "key", shared_keys.count
    )
    cliques = to_aggregate.groupBy("clique", "is_new", *on).agg(
        F.min("group_id").alias("node"),
        F.count("*").alias("size"),
        *(F.min_by(name, "id").alias(name) for name in ROUTE_COLUMNS),
        F.when(F.count("*") > 1, F.struct(*extents.extent_of_group())).alias("extent"),
    )
    singleton_columns = {
        "node": F.col("group_id"),
        "size": F.lit(1),
        "extent": F.lit(None),
    }
    return cliques.union(
        singletons.withColumns(singleton_columns).select(*cliques.columns)
    )


def _links(
    contacts: DataFrame, cliques: int, members: DataFrame, grid: RouteGrid
) -> DataFrame:
    """Return enough edges between cliques to preserve the graph's connected components."""
    is_certain = F.col("certain")
    edge_columns = ("src", "dst", "place")
    saved = save(contacts, doubtful_pairs=F.sum(F.when(~is_certain, F.col("pairs"))))
    edges = saved.rows.filter(is_certain).select(*edge_columns)
    ambiguous = saved.rows.filter(~is_certain)
    ambiguous_pair_count = saved.metrics["doubtful_pairs"]
    if not ambiguous_pair_count:
        return edges
    if ambiguous_pair_count > DOUBTFUL_PAIRS_PER_CLIQUE * cliques:
        relabelled = relabel_nodes(ambiguous, connected_components(edges), "src", "dst")
        ambiguous = save(relabelled.filter(F.col("src") != F.col("dst"))).rows
    route_pairs = expand_pairs(ambiguous, members, "clique", AXES, ambiguous_pair_count)
    return edges.union(
        route_pairs.filter(grid.are_near).select(*edge_columns).distinct()
    )


def _find_candidate_clique_pairs(
    cliques: DataFrame, grid: RouteGrid, on: Sequence[str], all_new: bool
) -> DataFrame:
    """Find clique pairs that may contain nearby trips. A city cell can hold thousands of cliques."""
    bounds = {
        name: F.coalesce(f"extent.{name}", route_bound)
        for name, route_bound in extents.extent_of_route().items()
    }
    # The clique key, positions and most extents can be derived from these, so are not shuffled.
    shuffle_columns = ["cell", "is_new", *on, "node", "size", *ROUTE_COLUMNS, "extent"]

    def build_join_sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        df = df.filter(F.col("node").isNotNull())
        margin_m = F.zeroifnull(extents.longest_diagonal())
        probes = explode_to_nearby_cells(
            df.filter("is_new").select("*", "extent.*"), grid, on, margin_m
        )
        if all_new:
            # Two new cliques in different home cells only need to be probed in one direction.
            probes = probes.filter(F.col("cell") >= F.col("clique.cell"))
        return probes.select(*shuffle_columns), df.withColumn(
            "cell", F.col("clique.cell")
        ).select(*shuffle_columns)

    def restore_and_suffix_columns(df: DataFrame, side: str) -> DataFrame:
        derived = {"clique": clique_key(grid, on, ["is_new"]), **bounds}
        renames = {
            name: f"{name}_{side}"
            for name in (*shuffle_columns, *AXES, *derived)
            if name != "cell"
        }
        return (
            df.withColumns(positions()).withColumns(derived).withColumnsRenamed(renames)
        )

    post_shuffle_transforms = [
        partial(restore_and_suffix_columns, side=side) for side in "ab"
    ]
    joined = tiled_join(
        *build_join_sides(cliques),
        "cell",
        build_join_sides(sample_for_skew(cliques)),
        post_shuffle_transforms,
    )
    is_canonical_pair = ~F.col("is_new_b") | (F.col("clique_a") < F.col("clique_b"))
    candidate_pairs = joined.filter(
        extents.some_may_be_near(grid.chord_m) & is_canonical_pair
    )
    return candidate_pairs.select(
        "*", *strip_side_suffix([*ROUTE_COLUMNS, *on], "a")
    ).select(
        "clique_a",
        "clique_b",
        F.col("node_a").alias("src"),
        F.col("node_b").alias("dst"),
        F.struct(*on, route_curve().alias("curve")).alias("place"),
        grid.are_near.alias("certain"),
        (F.col("size_a").cast("double") * F.col("size_b")).alias("pairs"),
    )
