"""Find typical trip patterns per one-degree grid cell using k-means on location and time of day.

All cells are clustered at once. Each cell's trips are first aggregated into weighted grid boxes,
which are used to fit the initial centroids. Lloyd's algorithm then runs on the individual trips as
joins and aggregations, so no task has to hold an entire cell in memory.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions import earth
from odograph.functions.clock import SECONDS_PER_DAY, seconds_between
from odograph.functions.kernels import k_means, nearest_centre
from odograph.functions.logic import sum_of
from odograph.functions.points import has_route, lon_lat, origin_cell
from odograph.operators.joins import lookup_join
from odograph.operators.weekly import filter_dated_trips
from odograph.schemas import ENDPOINTS
from odograph.sources.scratch import Checkpoint, save

log = logging.getLogger(__name__)

MAX_TRIP_KM = 100
# Radius of the cyclical time-of-day encoding. A 12-hour difference is equivalent to 8 km.
CLOCK_RADIUS_KM = 4.0
CONVERGENCE_SHARE = 0.98
# Minimum grid box width, which bounds the number of boxes per cell regardless of trip count.
MIN_BOX_KM = 0.25

_CELL_KEY = ("cell_x", "cell_y")
_DIMENSIONS = 8


class RouteClusters(NamedTuple):
    """Each trip's ``cluster_no`` in its cell, and each cluster's ``centre`` and ``trips``."""

    members: DataFrame
    clusters: DataFrame


def fit_clusters(
    trips: DataFrame, k: int = 8, convergence_share: float = CONVERGENCE_SHARE
) -> RouteClusters:
    """Run k-means until at least ``convergence_share`` of trips keep their cluster assignment."""
    vectors = _local_trip_vectors(trips)
    members = _assign_clusters(
        vectors.withColumn("cluster_no", F.lit(-1)), _seed_centres(vectors, k)
    )
    updated = _update_clusters(members.rows)
    while True:
        members.free()
        members = updated
        updated = _update_clusters(updated.rows)
        log.info(
            "%d of %d trips stay in their cluster",
            updated.metrics["stayed"],
            updated.count,
        )
        if updated.metrics["stayed"] >= convergence_share * updated.count:
            updated.free()
            labels = members.rows.select("id", *_CELL_KEY, "cluster_no")
            return RouteClusters(labels, _compute_centroids(members.rows))


def _local_trip_vectors(trips: DataFrame) -> DataFrame:
    """Encode each local trip as an 8-D vector: both endpoints in 3-D (km) and cyclical time."""
    radius_km = earth.MEAN_RADIUS_M / 1000
    coords = [
        axis * radius_km
        for end in ENDPOINTS
        for axis in earth.unit_vector(*lon_lat(end))
    ]
    midnight = F.col("datetime").cast("date").cast("timestamp_ntz")
    angle = seconds_between(midnight, F.col("datetime")) * (
        2 * math.pi / SECONDS_PER_DAY
    )
    time_features = [F.cos(angle) * CLOCK_RADIUS_KM, F.sin(angle) * CLOCK_RADIUS_KM]
    vector = F.array(*coords, *time_features).alias("vector")
    length = earth.trip_length_m().alias("length_m")
    valid_trips = filter_dated_trips(trips).filter(has_route())
    vectors = save(valid_trips.select("id", *origin_cell(), vector, length)).rows
    return vectors.filter(F.col("length_m") <= MAX_TRIP_KM * 1000).drop("length_m")


def _weighted_boxes(vectors: DataFrame) -> DataFrame:
    """Aggregate each grid box into a nine-element ``point``: its mean vector and trip count.

    Box width is half the standard deviation of the cell's trips and grows towards the sparse tails.
    """
    stddev = F.sqrt(sum_of(map(F.var_pop, _vector_components("vector"))))
    cell_stats = vectors.groupBy(*_CELL_KEY).agg(
        F.array(*map(F.avg, _vector_components("vector"))).alias("middle"),
        F.greatest(stddev / 2, F.lit(MIN_BOX_KM)).alias("side"),
    )
    offsets = (
        x - mean
        for x, mean in zip(_vector_components("vector"), _vector_components("middle"))
    )
    box_key = (F.floor(F.asinh(offset / F.col("side"))) for offset in offsets)
    point = F.array(*map(F.avg, _vector_components("vector")), F.count("*")).alias(
        "point"
    )
    return (
        lookup_join(vectors, cell_stats, _CELL_KEY)
        .groupBy(*_CELL_KEY, *box_key)
        .agg(point)
    )


def _seed_centres(vectors: DataFrame, k: int) -> DataFrame:
    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_arrays = (
                np.asarray(cell.values.flatten()) for cell in batch["vectors"]
            )
            cells = (flat.reshape(-1, _DIMENSIONS + 1) for flat in flat_arrays)
            centroids = [
                k_means(cell[:, :-1], cell[:, -1], k).tolist() for cell in cells
            ]
            yield batch.set_column(
                len(_CELL_KEY), "vectors", pa.array(centroids, batch["vectors"].type)
            )

    boxes = _weighted_boxes(vectors).groupBy(*_CELL_KEY)
    per_cell = boxes.agg(F.sort_array(F.collect_list("point")).alias("vectors"))
    indexed = F.transform(
        "vectors",
        lambda centroid, i: F.struct(i.alias("cluster_no"), centroid.alias("centre")),
    )
    return per_cell.mapInArrow(fit_batches, per_cell.schema).select(
        *_CELL_KEY, indexed.alias("centres")
    )


def _assign_clusters(members: DataFrame, centroids: DataFrame) -> Checkpoint:
    """Assign each trip to the nearest centroid in its cell and count unchanged assignments."""
    nearest_index = F.arrow_udf(nearest_centre, "int")("vector", "centres.centre")
    assigned = lookup_join(members, centroids, _CELL_KEY).select(
        "id",
        *_CELL_KEY,
        "vector",
        F.get("centres.cluster_no", nearest_index).alias("cluster_no"),
        F.col("cluster_no").alias("previous_no"),
    )
    return save(
        assigned, stayed=F.count_if(F.col("cluster_no") == F.col("previous_no"))
    )


def _update_clusters(members: DataFrame) -> Checkpoint:
    centroids = F.sort_array(F.collect_list(F.struct("cluster_no", "centre")))
    return _assign_clusters(
        members,
        _compute_centroids(members).groupBy(*_CELL_KEY).agg(centroids.alias("centres")),
    )


def _compute_centroids(members: DataFrame) -> DataFrame:
    centroid = F.array(*map(F.avg, _vector_components("vector")))
    clusters = members.groupBy(*_CELL_KEY, "cluster_no")
    return clusters.agg(centroid.alias("centre"), F.count("*").alias("trips"))


def _vector_components(vector_col: str) -> list[Column]:
    return [F.col(vector_col)[axis] for axis in range(_DIMENSIONS)]
