"""K-nearest-neighbour search over trip routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.functions.points import has_route
from odograph.functions.route_grid import route_grid
from odograph.operators.joins import lookup_join
from odograph.operators.ordering import top_per_group
from odograph.operators.proximity import (
    DEFAULT_RADIUS_M,
    strip_side_suffix,
    home_cell_key,
    proximity_join,
)
from odograph.schemas import ROUTE_COLUMNS
from odograph.sources.scratch import save

CROWDED_HOME_ROUTES = 1024
_RADIUS_SHRINK_FACTOR = 3
_MIN_RADIUS_M = 1.0


def find_nearest_trips(
    trips: DataFrame, k: int = 3, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Return up to ``k`` neighbours per trip as ``id``, ``match_rank``, ``match_id``, ``gap_m``.

    ``gap_m`` is the distance between the origins plus the distance between the destinations.
    Matches are ranked by ``gap_m`` rounded to whole metres, then by id.
    """
    located_trips = trips.filter(has_route()).select("id", *ROUTE_COLUMNS)
    # Build one neighbour list per route, with k + 1 entries because a trip may match itself.
    # Duplicates of a route beyond the first k + 1 can never appear in a list.
    candidates = save(
        top_per_group(located_trips, ROUTE_COLUMNS, ["id"], k + 1, rank="copy_no")
    ).rows
    routes = candidates.filter(F.col("copy_no") == 1).select(*ROUTE_COLUMNS)
    neighbours = _find_k_nearest_adaptive(
        routes, candidates.drop("copy_no"), k + 1, radius_m
    )

    non_self_matches = F.filter(
        "closest", lambda match: match["match_id"] != F.col("id")
    )
    joined = lookup_join(
        located_trips, neighbours.filter(F.size("closest") > 1), ROUTE_COLUMNS
    )
    matches = joined.select(
        "id", F.posexplode(F.slice(non_self_matches, 1, k)).alias("position", "match")
    )
    rank = (F.col("position") + 1).alias("match_rank")
    return matches.select("id", rank, "match.match_id", "match.gap_m")


def _find_k_nearest_adaptive(
    routes: DataFrame, candidates: DataFrame, k: int, radius_m: float
) -> DataFrame:
    """Run ``_find_k_nearest``, first trying a smaller, usually sufficient radius in dense cells."""
    reduced_radius_m = radius_m / _RADIUS_SHRINK_FACTOR
    keyed = routes.withColumn("cell", home_cell_key(route_grid(radius_m)))
    dense_cells = save(
        keyed.groupBy("cell").count().filter(F.col("count") > CROWDED_HOME_ROUTES)
    )
    if not dense_cells.count or reduced_radius_m < _MIN_RADIUS_M:
        return _find_k_nearest(routes, candidates, k, radius_m)

    dense_routes = save(
        lookup_join(keyed, dense_cells, ["cell"], "semi").drop("cell")
    ).rows
    neighbours = _find_k_nearest_adaptive(dense_routes, candidates, k, reduced_radius_m)
    # A list is final if it has k entries and anything beyond the radius rounds to a larger distance.
    resolved = save(
        neighbours.filter(F.get("closest", k - 1)["whole_m"] + 0.5 < reduced_radius_m)
    )
    unresolved = lookup_join(routes, resolved, ROUTE_COLUMNS, "anti")
    return resolved.rows.union(_find_k_nearest(unresolved, candidates, k, radius_m))


def _find_k_nearest(
    routes: DataFrame, candidates: DataFrame, k: int, radius_m: float
) -> DataFrame:
    """Return each route's ``k`` nearest candidates in the radius as a sorted array, ``closest``."""
    total_distance = F.col("origin_m") + F.col("destination_m")
    matches = proximity_join(routes, candidates, radius_m).select(
        *strip_side_suffix(ROUTE_COLUMNS, "a"),
        F.floor(total_distance + 0.5).alias("whole_m"),
        F.col("id_b").alias("match_id"),
        total_distance.alias("gap_m"),
    )
    top_matches = top_per_group(matches, ROUTE_COLUMNS, ["whole_m", "match_id"], k)
    entries = F.collect_list(F.struct("whole_m", "match_id", "gap_m"))
    return top_matches.groupBy(*ROUTE_COLUMNS).agg(
        F.sort_array(entries).alias("closest")
    )
