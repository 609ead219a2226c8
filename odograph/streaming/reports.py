"""Reports updated incrementally as trips arrive. Each query owns the tables in its ``folder``.

No query sets a watermark, so late-arriving trips are always counted. Aggregations keep one state
row per result row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import trip_week, weeks_between
from odograph.functions.points import has_route
from odograph.functions.route_grid import route_grid
from odograph.operators import estimates, proximity, regions
from odograph.operators.areas import trips_in_boxes
from odograph.operators.ingest import FaultPolicy, validate_records
from odograph.operators.weekly import filter_dated_trips
from odograph.schemas import ROUTE_COLUMNS
from odograph.sources.scratch import save
from odograph.sources.stored import KeyedTable, AppendOnlyTable
from odograph.streaming.runner import run_stream, run_upserts

_REGION_WEEKS_SCHEMA = (
    "region string, week_start timestamp_ntz, trips bigint, late_trips bigint"
)
_BOX_WEEKS_SCHEMA = (
    "box_id bigint, week_start timestamp_ntz, trips bigint, starts bigint, ends bigint"
)
_REGION_ACTIVITY_SCHEMA = (
    "region string, datasource string, datetime timestamp_ntz, region_count bigint"
)
_PAIRS_SCHEMA = "id_a bigint, id_b bigint, region_a string, region_b string"
_COORDINATE_FIELDS = ", ".join(f"{name} double" for name in ROUTE_COLUMNS)
_SEEN_TRIPS_SCHEMA = (
    f"id bigint, region string, {_COORDINATE_FIELDS}, cell bigint, zone int"
)


def weekly_trips_by_region(
    envelopes: DataFrame, folder: str, continuous: bool = False
) -> DataFrame:
    """Count valid messages per region and week, and how many were delivered after the week ended."""
    keys = ["region", "week_start"]
    table = KeyedTable(
        envelopes.sparkSession, f"{folder}/weekly_trips", _REGION_WEEKS_SCHEMA, keys
    )
    valid_records = validate_records(envelopes, FaultPolicy.RECORD).filter("accepted")
    trips = filter_dated_trips(valid_records).select("*", trip_week())
    is_late = weeks_between(F.col("week_start"), F.col("delivered_at")) >= 1
    totals = trips.groupBy(*keys).agg(
        F.count("*").alias("trips"), F.count_if(is_late).alias("late_trips")
    )
    run_upserts(totals, table, folder, continuous)
    return table.read()


def weekly_trips_per_box(
    trips: DataFrame, boxes: DataFrame, folder: str, continuous: bool = False
) -> DataFrame:
    """Count matching trips, trip origins and trip destinations per bounding box and week."""
    keys = ["box_id", "week_start"]
    table = KeyedTable(
        trips.sparkSession, f"{folder}/weekly_trips", _BOX_WEEKS_SCHEMA, keys
    )
    matched_trips = trips_in_boxes(filter_dated_trips(trips), boxes)
    totals = matched_trips.groupBy("box_id", trip_week()).agg(
        F.count("*").alias("trips"),
        F.count_if("origin_inside").alias("starts"),
        F.count_if("destination_inside").alias("ends"),
    )
    run_upserts(totals, table, folder, continuous)
    return table.read()


def region_activity(
    trips: DataFrame, folder: str, continuous: bool = False
) -> DataFrame:
    """Maintain the trip count and latest trip for each region."""
    table = KeyedTable(
        trips.sparkSession, f"{folder}/regions", _REGION_ACTIVITY_SCHEMA, ["region"]
    )
    run_upserts(regions.summarise_region_activity(trips), table, folder, continuous)
    return table.read()


def frequent_region_summary(
    trips: DataFrame, folder: str, num_counters: int, continuous: bool = False
) -> DataFrame:
    """Maintain a frequent-items summary for ``estimates.get_frequent_regions``.

    The summary is the only state carried between batches.
    """
    summaries = AppendOnlyTable(
        trips.sparkSession, f"{folder}/summary", "region string, count bigint"
    )

    def merge_batch(batch_df: DataFrame, load_name: str) -> None:
        if not summaries.has_load(load_name):
            merged = estimates.merge_frequent_regions(
                summaries.read_latest(), batch_df, num_counters
            )
            summaries.append(merged, load_name)

    run_stream(trips.select("region"), merge_batch, folder, continuous)
    return summaries.read_latest()


def similar_pairs(
    trips: DataFrame, folder: str, radius_m: float, continuous: bool = False
) -> DataFrame:
    """Append each pair of similar trips, lower id first, when its second trip arrives.

    Earlier trips are stored in a table rather than in join state, where a skewed cell could not be
    split. Each batch reads only nearby zone partitions and shuffles only the cells it probes.
    """
    pairs_table = AppendOnlyTable(trips.sparkSession, f"{folder}/pairs", _PAIRS_SCHEMA)
    history_table = AppendOnlyTable(
        trips.sparkSession, f"{folder}/seen_trips", _SEEN_TRIPS_SCHEMA, ["zone"]
    )

    def match_batch(batch_df: DataFrame, load_name: str) -> None:
        # Trips are committed after their pairs, so a replay never matches its own stored trips.
        if history_table.has_load(load_name):
            return
        new_trips = save(batch_df).rows
        if history_table.load_count:
            nearby_trips = history_table.read().filter(
                F.col("zone").isin(proximity.find_nearby_zones(new_trips, radius_m))
            )
            earlier_trips = proximity.prefilter_by_probe_cells(
                nearby_trips.drop("zone"), new_trips, radius_m
            )
            new_pairs = _find_pairs_with_new_trips(new_trips, earlier_trips, radius_m)
        else:
            new_pairs = proximity.proximity_self_join(new_trips, radius_m)
        pairs_table.append(proximity.order_pair_by_id(new_pairs, "region"), load_name)
        spatial_keys = {
            "cell": proximity.home_cell_key(route_grid(radius_m)),
            "zone": proximity.origin_zone(),
        }
        indexed_trips = proximity.with_positions(new_trips).withColumns(spatial_keys)
        history_table.append(indexed_trips.hint("rebalance", "zone"), load_name)

    run_stream(
        trips.filter(has_route()).select("id", "region", *ROUTE_COLUMNS),
        match_batch,
        folder,
        continuous,
    )
    return pairs_table.read()


def _find_pairs_with_new_trips(
    new_trips: DataFrame, earlier_trips: DataFrame, radius_m: float
) -> DataFrame:
    """Return the distinct pairs within ``radius_m`` that include at least one new trip.

    A single join matches against both new and earlier trips, so new trips are replicated only once.
    """
    candidates = new_trips.withColumn("is_earlier", F.lit(False)).unionByName(
        earlier_trips.withColumn("is_earlier", F.lit(True))
    )
    pairs = proximity.proximity_join(new_trips, candidates, radius_m)
    return pairs.filter(F.col("is_earlier_b") | (F.col("id_a") < F.col("id_b")))
