"""Aggregate over each route's neighbours without comparing every pair in dense areas.

Position noise turns one popular route into many near-duplicates. Routes that share small spatial
cubes at both endpoints are therefore pre-aggregated into buckets, keyed by ``bundle``. A probe whose
radius covers a bucket's whole extent uses its aggregates; only a partial overlap scans its members.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions import extents
from odograph.functions.points import has_route
from odograph.functions.route_grid import AXES, RouteGrid, route_grid
from odograph.operators.joins import lookup_join, split_by_bloom_filter, tiled_join
from odograph.operators.proximity import (
    add_side_suffix,
    strip_side_suffix,
    home_cell_key,
    explode_to_nearby_cells,
    filter_within_radius,
    proximity_join,
    with_positions,
)
from odograph.schemas import ROUTE_COLUMNS
from odograph.sources.scratch import save

MIN_BUNDLE_ROWS = 32
_CUBES_PER_RADIUS = 4


def aggregate_neighbours(
    routes: DataFrame,
    members: DataFrame,
    radius_m: float,
    measures: Mapping[str, Callable[[str], Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the ``members`` near each of the distinct ``routes``, per value of ``by``.

    ``measures`` maps member columns to ``F.sum``, ``F.min`` or ``F.max``. Returns the route,
    ``by`` and the measures; routes with no nearby members are omitted. Both inputs are read more
    than once, so pass materialised DataFrames.
    """
    grid = route_grid(radius_m)
    routes = routes.select(*ROUTE_COLUMNS)
    agg_exprs = [aggregate(name).alias(name) for name, aggregate in measures.items()]

    cube = F.xxhash64(*extents.cubes(radius_m / _CUBES_PER_RADIUS)).alias("cube")
    bucket_key = F.struct(home_cell_key(grid).alias("cell"), cube, *by)
    keyed = with_positions(members).withColumn("bundle", bucket_key)
    bucket_sizes = keyed.groupBy("bundle").count()
    large_buckets = save(bucket_sizes.filter(F.col("count") >= MIN_BUNDLE_ROWS))

    if large_buckets.count:
        unbucketed = save(
            lookup_join(keyed, large_buckets, ["bundle"], "anti").select(
                *members.columns
            )
        ).rows
        bucketed = save(lookup_join(keyed, large_buckets, ["bundle"], "semi")).rows
        buckets = save(
            bucketed.groupBy("bundle").agg(*extents.extent_of_group(), *agg_exprs)
        ).rows
        pair_dfs = [
            proximity_join(routes, unbucketed, radius_m),
            *_join_nearby_buckets(routes, buckets, bucketed, grid),
        ]
    else:
        pair_dfs = [proximity_join(routes, members, radius_m)]

    columns = [
        *strip_side_suffix(ROUTE_COLUMNS, "a"),
        *strip_side_suffix([*by, *measures], "b"),
    ]
    projected_dfs = (pairs.select(*columns) for pairs in pair_dfs)
    return (
        reduce(DataFrame.union, projected_dfs)
        .groupBy(*ROUTE_COLUMNS, *by)
        .agg(*agg_exprs)
    )


def _join_nearby_buckets(
    routes: DataFrame, buckets: DataFrame, members: DataFrame, grid: RouteGrid
) -> tuple[DataFrame, DataFrame]:
    """Join routes to buckets fully within the radius, and to nearby members of other buckets."""
    # Few cells contain a bucket, so filter out probes for the other cells before the shuffle.
    exploded = explode_to_nearby_cells(routes.filter(has_route()), grid)
    prefiltered, _ = split_by_bloom_filter(
        exploded, buckets.select("bundle.cell"), "cell", buckets.count()
    )
    probes = with_positions(prefiltered).withColumns(extents.extent_of_route())
    joined = tiled_join(
        add_side_suffix(probes, "a"),
        add_side_suffix(buckets.select("*", "bundle.*"), "b"),
        "cell",
    )

    is_fully_covered = extents.all_are_near(grid.chord_m)
    partial_overlaps = joined.filter(
        extents.some_may_be_near(grid.chord_m) & ~is_fully_covered
    ).select(
        *(f"{name}_a" for name in (*ROUTE_COLUMNS, *AXES)),
        F.col("bundle_b").alias("bundle"),
    )
    member_pairs = tiled_join(
        save(partial_overlaps).rows,
        add_side_suffix(members, "b", key="bundle"),
        "bundle",
    )
    return joined.filter(is_fully_covered), filter_within_radius(member_pairs, grid)
