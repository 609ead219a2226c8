"""Trip aggregations on a longitude-latitude grid. Cells are 0.01 degrees wide unless specified."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import trip_hour
from odograph.functions.points import (
    ROUTE_CELLS,
    has_point,
    has_route,
    lon_lat,
    grid_cell_index,
    route_cells,
)
from odograph.operators.graphs import connected_components, relabel_nodes
from odograph.operators.ordering import top_per_group
from odograph.operators.weekly import filter_dated_trips
from odograph.schemas import ENDPOINTS
from odograph.sources.scratch import save

CELLS_PER_DEGREE = 100

_COLUMNS = 360 * CELLS_PER_DEGREE
# Covers every grid row, with padding for neighbour offsets beyond the poles.
_ROWS = 200 * CELLS_PER_DEGREE
# Adjacency is symmetric, so only four of the eight neighbours are needed.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def build_origin_destination_matrix(trips: DataFrame) -> DataFrame:
    """Compute trip count, active days and lowest id per origin cell, destination cell and hour."""
    valid_trips = filter_dated_trips(trips).filter(has_route())
    trip_date = F.col("datetime").cast("date")
    daily_counts = valid_trips.groupBy(
        *route_cells(CELLS_PER_DEGREE), trip_hour(), trip_date
    ).agg(F.count("*").alias("trips"), F.min("id").alias("first_id"))
    return daily_counts.groupBy(*ROUTE_CELLS, "hour_of_day").agg(
        F.sum("trips").alias("trips"),
        F.count("*").alias("active_days"),
        F.min("first_id").alias("first_id"),
    )


def get_top_routes(trips: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` busiest cell-to-cell routes per non-null region, with their peak hour."""
    valid_trips = trips.filter(F.col("region").isNotNull() & has_route())
    hourly_counts = valid_trips.groupBy(
        "region", *route_cells(CELLS_PER_DEGREE), trip_hour()
    ).count()
    peak_hour_score = F.col("count") * 24 - F.col("hour_of_day")
    routes = hourly_counts.groupBy("region", *ROUTE_CELLS).agg(
        F.sum("count").alias("trips"),
        F.max_by("hour_of_day", peak_hour_score).alias("peak_hour"),
    )
    ranked = top_per_group(
        routes, ["region"], [F.desc("trips"), *ROUTE_CELLS], n, "route_rank"
    )
    return ranked.select("region", "route_rank", *ROUTE_CELLS, "trips", "peak_hour")


def build_density_tiles(
    trips: DataFrame, resolutions: Sequence[int] = (1, 10, 100)
) -> DataFrame:
    """Count trip starts and ends per cell at each resolution, given in cells per degree."""

    def build_endpoint_cell(endpoint: str, resolution: int) -> Column:
        lon, lat = lon_lat(endpoint)
        return F.struct(
            F.lit(resolution).alias("cells_per_degree"),
            grid_cell_index(lon, resolution).alias("cell_x"),
            grid_cell_index(lat, resolution).alias("cell_y"),
            F.lit(endpoint == "origin").alias("is_start"),
        )

    endpoint_cells = F.array(
        *(
            build_endpoint_cell(endpoint, res)
            for endpoint in ENDPOINTS
            for res in set(resolutions)
        )
    )
    valid_endpoints = trips.select(F.inline(endpoint_cells)).filter(
        F.col("cell_x").isNotNull()
    )
    return valid_endpoints.groupBy("cells_per_degree", "cell_x", "cell_y").agg(
        F.count_if("is_start").alias("starts"),
        F.count_if(~F.col("is_start")).alias("ends"),
    )


def find_hotspots(trips: DataFrame, min_trips: int = 5) -> DataFrame:
    """Find clusters of adjacent cells that each contain at least ``min_trips`` trip origins.

    Each cluster is identified by the cell with the lowest node id.
    """
    lon, lat = lon_lat("origin")
    origin_node = _cell_to_node(
        grid_cell_index(lon, CELLS_PER_DEGREE), grid_cell_index(lat, CELLS_PER_DEGREE)
    ).alias("node")
    counts = (
        trips.filter(has_point("origin"))
        .groupBy(origin_node)
        .agg(F.count("*").alias("trips"))
    )
    dense_cells = save(counts.filter(F.col("trips") >= min_trips)).rows

    x, y = _node_to_cell(F.col("node"))
    neighbours = F.explode(
        F.array(
            *(_cell_to_node(x + dx, y + dy) for dx, dy in _FORWARD_NEIGHBOUR_OFFSETS)
        )
    )
    candidate_edges = dense_cells.select("node", neighbours, "node").toDF(
        "src", "dst", "place"
    )
    edges = candidate_edges.join(dense_cells.select(F.col("node").alias("dst")), "dst")

    labelled = relabel_nodes(dense_cells, connected_components(edges), "node")
    return labelled.groupBy(x.alias("cell_x"), y.alias("cell_y")).agg(
        F.count("*").alias("cells"),
        F.sum("trips").alias("trips"),
        F.max("trips").alias("peak_trips"),
    )


def _cell_to_node(x: Column, y: Column) -> Column:
    """Encode a cell as a node id, wrapping at the antimeridian.

    Ids sort from west to east, then from south to north.
    """
    return F.pmod(x + _COLUMNS // 2, _COLUMNS).cast("bigint") * _ROWS + y + _ROWS // 2


def _node_to_cell(node: Column) -> tuple[Column, Column]:
    x = F.floor(node / _ROWS) - _COLUMNS // 2
    y = node % _ROWS - _ROWS // 2
    return x.cast("int"), y.cast("int")
