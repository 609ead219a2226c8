"""Jobs that group and cluster similar trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.functions.clock import timestamp_ntz_literal
from odograph.operators import grouping
from odograph.operators.proximity import DEFAULT_RADIUS_M
from odograph.plans import defaults
from odograph.schemas import ROUTE_COLUMNS
from odograph.sources.scratch import (
    resolve_output_folder,
    save,
    checkpoint_result,
    scratch_scope,
)
from odograph.sources.stored import INITIAL_LOAD, KeyedTable, new_load_name
from odograph.sources.tables import read_trips


def similar_trip_groups(
    spark: SparkSession, data_dir: str, *, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Group trips into connected components, linking similar trips in the same hour of day."""
    trips = read_trips(spark, data_dir)
    memberships = checkpoint_result(
        spark, lambda: grouping.assign_trip_groups(trips, radius_m)
    )
    return grouping.with_group_sizes(memberships)


def update_trip_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    history_end: str = defaults.HISTORY_END,
    radius_m: float = DEFAULT_RADIUS_M,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally assign groups to ungrouped trips, merging any groups that they connect.

    A new table is initialised with the groups of the trips dated before ``history_end``. Returns
    every trip with its group before and after the update.
    """
    trips = read_trips(spark, data_dir).select("id", *ROUTE_COLUMNS, "datetime")
    path = f"{resolve_output_folder(spark, output_dir)}/trip_groups"
    table = KeyedTable(spark, path, "id bigint, group_id bigint", ["id"])
    if not table.has_load(INITIAL_LOAD):
        history = trips.filter(F.col("datetime") < timestamp_ntz_literal(history_end))
        with scratch_scope():
            table.upsert(grouping.assign_trip_groups(history, radius_m), INITIAL_LOAD)

    snapshot = save(trips.join(table.read(), "id", "left")).rows
    is_new = F.col("group_id").isNull()
    new_trips = snapshot.filter(is_new).drop("group_id")
    with scratch_scope():
        regrouped = grouping.assign_trip_groups(
            new_trips, radius_m, grouped=snapshot.filter(~is_new)
        )
        table.upsert(
            regrouped.join(snapshot, ["id", "group_id"], "anti"), new_load_name()
        )

    old_groups = snapshot.select("id", F.col("group_id").alias("old_group_id"))
    return old_groups.join(table.read(), "id")


def dense_route_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_m: float = DEFAULT_RADIUS_M,
    min_neighbours: int = 4,
) -> DataFrame:
    """Find high-traffic corridors by density-based clustering, labelling other trips as noise."""
    return grouping.cluster_by_density(
        read_trips(spark, data_dir), radius_m, min_neighbours
    )


def representative_trips(
    spark: SparkSession, data_dir: str, *, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Select representative trips such that every trip is similar to its representative."""
    return grouping.choose_representatives(read_trips(spark, data_dir), radius_m)
