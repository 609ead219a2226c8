"""End-to-end job, from queue ingestion to reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.functions.boxes import Box
from odograph.functions.clock import trip_week, week_start
from odograph.functions.logic import any_of
from odograph.functions.points import lon_lat
from odograph.operators import areas, similarity, weekly
from odograph.operators.ingest import FaultPolicy
from odograph.operators.loading import LandingTables, store_envelopes
from odograph.operators.regions import filter_by_regions
from odograph.operators.weekly import RegionListMode
from odograph.plans import defaults
from odograph.schemas import ENDPOINTS
from odograph.sources.filesystem import SharedPath
from odograph.sources.responses import write_json_lines, write_response
from odograph.sources.scratch import resolve_output_folder, save
from odograph.sources.tables import read_envelopes

_REPORTS = ("similar_trips", "weekly_trips_in_box", "weekly_trips_by_regions")


def queue_to_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    box: Box = defaults.REPORT_BOX,
    regions: Sequence[str] = defaults.REPORT_REGIONS,
    region_list: RegionListMode = RegionListMode.PER_TRIP,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the trip table from the queue and write the similar-trips, box and region reports.

    Each run recreates the table and the reports at the same paths and moves the previous run's
    output to ``_retired``. Returns a weekly summary of the table and the three reports.
    """
    shape = box.shape()
    folder = resolve_output_folder(spark, output_dir)
    landing = LandingTables.for_envelopes(spark, folder)
    landing.recreate()
    for report in _REPORTS:
        SharedPath(spark, f"{folder}/{report}").retire()

    store_envelopes(landing, read_envelopes(spark, data_dir), FaultPolicy.ENVELOPE)
    trips = landing.trips.read()

    pairs = save(similarity.build_pair_report(trips)).rows
    write_json_lines(
        pairs.orderBy(*similarity.report_order()), f"{folder}/similar_trips"
    )
    box_report = areas.weekly_box_report(
        landing.trips.read_stored(), box, region_list=region_list
    )
    write_response(
        box_report, weekly.latest_week_first(), f"{folder}/weekly_trips_in_box"
    )
    region_report = weekly.build_weekly_report(
        filter_by_regions(trips, regions), region_list=region_list
    )
    write_response(
        region_report, weekly.latest_week_first(), f"{folder}/weekly_trips_by_regions"
    )

    trip_counts = trips.groupBy(trip_week()).agg(
        F.count("*").alias("trips"),
        F.count_if(any_of(shape.contains(*lon_lat(end)) for end in ENDPOINTS)).alias(
            "box_trips"
        ),
        F.count_if(F.col("region").isin(*regions)).alias("region_trips"),
    )
    pair_counts = pairs.select(
        week_start(F.col("date_of_event")).alias("week_start"),
        F.col("trip_count").alias("similar_pairs"),
    )
    metrics = trip_counts.unionByName(pair_counts, allowMissingColumns=True)
    sums = (F.zeroifnull(F.sum(name)).alias(name) for name in metrics.columns[1:])
    return save(metrics.groupBy("week_start").agg(*sums)).rows
