"""Jobs that load and query trip CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.operators import regions, similarity
from odograph.operators.ingest import validate_lines
from odograph.operators.loading import LandingTables, insert_new_trips
from odograph.operators.proximity import DEFAULT_RADIUS_M
from odograph.plans import defaults
from odograph.schemas import ROUTE_COLUMNS, TRIP_VALUE_COLUMNS
from odograph.sources.scratch import resolve_output_folder
from odograph.sources.stored import INITIAL_LOAD, TripTable, new_load_name
from odograph.sources.tables import read_table, read_trips
from odograph.sources.text_files import resolve_csv_folder


def load_trips_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str | None = None,
    output_dir: str | None = None,
    load: str | None = None,
) -> DataFrame:
    """Load a directory of CSV files into a dedicated trip table and return that table.

    If ``files_dir`` is omitted, the archive table ``trip_csv_lines`` is unpacked and loaded.
    Invalid lines are written to ``rejects`` with a reason and do not affect other lines.
    """
    folder = resolve_output_folder(spark, output_dir)
    load = load or new_load_name()
    files = resolve_csv_folder(
        spark, data_dir, files_dir, unpack_to=f"{folder}/files/{load}"
    )
    landing = LandingTables.for_csv_files(spark, folder)
    landing.store(validate_lines(files.read_lines()), load)
    return landing.trips.read().select("id", *TRIP_VALUE_COLUMNS)


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected CSV lines with their file, line number and reason, for the data providers."""
    rejected = _read_validated_lines(spark, data_dir).filter(~F.col("accepted"))
    return rejected.select("file_name", "line_no", "reason", "line_text")


def csv_regions_for_datasource(
    spark: SparkSession,
    data_dir: str,
    *,
    datasource: str = defaults.DATASOURCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the CSV trips and compare a datasource's regions in the CSV and main trip tables."""
    landing = LandingTables.for_csv_files(
        spark, resolve_output_folder(spark, output_dir)
    )
    landing.store(_read_validated_lines(spark, data_dir), INITIAL_LOAD)
    return regions.compare_datasource_regions(
        datasource,
        csv_count=landing.trips.read(),
        stored_count=read_trips(spark, data_dir),
    )


def merge_csv_into_trips(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill a working copy of the trip table with the CSV trips missing from it."""
    path = f"{resolve_output_folder(spark, output_dir)}/trips.parquet"
    table = TripTable(spark, path, "file_name string")
    table.start_from(read_trips(spark, data_dir))
    valid_lines = _read_validated_lines(spark, data_dir).filter("accepted")
    insert_new_trips(
        table, valid_lines.select(*TRIP_VALUE_COLUMNS, "file_name"), TRIP_VALUE_COLUMNS
    )
    old_id = F.when(F.col("file_name").isNull(), F.col("id")).alias("old_id")
    return table.read().select("id", old_id, *TRIP_VALUE_COLUMNS)


def match_csv_trips_to_stored(
    spark: SparkSession, data_dir: str, *, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Match each valid CSV line to the stored trips with a similar route."""
    lines = (
        _read_validated_lines(spark, data_dir)
        .filter("accepted")
        .select("file_name", "line_no", *ROUTE_COLUMNS)
    )
    return similarity.summarise_matches(
        lines, read_trips(spark, data_dir), radius_m
    ).drop(*ROUTE_COLUMNS)


def _read_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_lines(read_table(spark, data_dir, "trip_csv_lines", spread=True))
