"""Tests for report ordering, options and JSON output, and for the CLI."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from odograph import cli
from odograph.functions.boxes import Box
from odograph.operators import regions as region_ops
from odograph.operators import similarity, weekly
from odograph.plans import areas, end_to_end, regions, similar
from odograph.session import session_setting
from odograph.sources.responses import write_response
from odograph.sources.tables import read_trips
from tests.support import (
    NOON,
    append_parquet_file,
    create_flat_trips_df,
    offset_point,
    get_physical_plan,
    read_response,
    collect_rows,
    make_trip,
)

SUNDAY_NIGHT = datetime(2023, 1, 1, 23, 59, 59, 999_999)
MONDAY = datetime(2023, 1, 2)


@pytest.fixture
def three_weeks(spark, tmp_path):
    rows = [
        (SUNDAY_NIGHT, "b"),
        (MONDAY, "b"),
        (MONDAY, "a'); --"),
        (MONDAY, "b"),
        (None, None),
    ]
    trips = [
        make_trip(i, time=time, region=region) for i, (time, region) in enumerate(rows)
    ]
    append_parquet_file(tmp_path, "trips", trips)
    return str(tmp_path)


def test_box_response_is_single_document_sorted_by_week_descending(
    spark, three_weeks, tmp_path
):
    box = Box(9, 49, 12, 51)
    report = areas.weekly_trips_in_box(
        spark, three_weeks, box=box, limit=2, output_dir=three_weeks
    )
    assert [row.week_start for row in report.collect()] == [None, MONDAY]

    null_week, latest_week = read_response(tmp_path / "weekly_trips_in_box")
    centre = {"bounding_box_longitude": 10.5, "bounding_box_latitude": 50.0}
    assert null_week == {
        "regions": None,
        **centre,
        "week_start": None,
        "weekly_avg_trips": None,
    }
    assert (
        latest_week["regions"] == "a'); --,b,b"
        and latest_week["week_start"] == "2023-01-02T00:00:00"
    )
    assert repr(latest_week["weekly_avg_trips"]) == "3.0"


@pytest.mark.parametrize("planar, trips", [(False, 3), (True, 1)])
def test_great_circle_edges_curve_towards_poles(spark, tmp_path, planar, trips):
    append_parquet_file(
        tmp_path,
        "trips",
        [make_trip(lat, (-35, lat), None) for lat in (-85, -80, 20, 85, 89)],
    )
    options = {"box": Box(-120, -30, 50, 70), "planar": planar}
    assert (
        areas.weekly_average_in_box(spark, str(tmp_path), **options).first().trips
        == trips
    )
    report = areas.weekly_trips_in_box(spark, str(tmp_path), **options)
    assert report.first().weekly_avg_trips == trips


def test_invalid_box_raises_value_error(spark, three_weeks):
    with pytest.raises(ValueError, match="180"):
        areas.weekly_trips_in_box(spark, three_weeks, box=Box(-90, 0, 90, 10))


@pytest.mark.parametrize(
    "names, expected",
    [(["b", "a'); --", "b"], ["a'); --, b, b", "b"]), (["B", "%"], []), ([], [])],
)
def test_region_names_are_matched_as_literals(
    spark, three_weeks, tmp_path, names, expected
):
    regions.weekly_trips_by_regions(
        spark, three_weeks, regions=names, output_dir=three_weeks
    )
    response = read_response(tmp_path / "weekly_trips_by_regions")
    assert [row["regions"] for row in response] == expected


@pytest.mark.parametrize(
    "region_list, listed", [("distinct", "a'); --, b"), ("none", None)]
)
def test_region_list_mode_does_not_change_counts(
    spark, three_weeks, region_list, listed
):
    mode = weekly.RegionListMode(region_list)
    report = collect_rows(
        regions.weekly_trips_all_regions(spark, three_weeks, region_list=mode)
    )
    assert report[:2] == [(None, None, None), (listed, MONDAY, 3)]


def test_pair_report_is_sorted_and_respects_radius(spark, tmp_path):
    nearby_trip = make_trip(
        4, offset_point((10.0, 50.0), 600, 0), time=None, region=None
    )
    append_parquet_file(
        tmp_path, "trips", [make_trip(1), make_trip(2), make_trip(3), nearby_trip]
    )

    def get_trip_counts(radius_m):
        report = similar.similar_trips(spark, str(tmp_path), radius_m=radius_m)
        return [row.trip_count for row in report.collect()]

    assert get_trip_counts(1000) == [6, 3, 3] and get_trip_counts(500) == [6]

    similar.similar_trips_top10(spark, str(tmp_path), output_dir=str(tmp_path))
    response = read_response(tmp_path / "similar_trips")
    assert [
        (row["region"], row["date_of_event"], row["trip_count"]) for row in response
    ] == [
        ("Northtown", "2022-06-01T00:00:00", 6),
        ("Northtown", "2022-06-01T00:00:00", 3),
        (None, None, 3),
    ]


@pytest.mark.parametrize("limit", [1, 3, 30])
def test_top_pair_report_includes_single_trip_near_recurring_route(spark, limit):
    duplicate_trips = [
        make_trip(10 * town + i, (town, 0.0)) for town in range(4) for i in range(3)
    ]
    daily_trips = [
        make_trip(100 + day, time=NOON + timedelta(days=day)) for day in range(7)
    ]
    trips = create_flat_trips_df(
        spark, [*duplicate_trips, *daily_trips, make_trip(200, (10.001, 50.0))]
    )
    full_report = collect_rows(
        similarity.build_pair_report(trips).orderBy(*similarity.report_order())
    )
    assert full_report[0][-1] == 7
    assert (
        collect_rows(similarity.build_top_pair_report(trips, limit))
        == full_report[:limit]
    )


def test_top_regions_handle_ties_and_nulls(spark):
    trips = [
        *(make_trip(i, region=None) for i in range(10, 15)),
        make_trip(1, region="a", time=None, datasource="undated"),
        make_trip(2, region="a", datasource="dated"),
        make_trip(3, region="b", datasource="lower id"),
        make_trip(4, region="b", datasource=None),
        make_trip(5, region="c"),
        make_trip(6, region="c"),
    ]
    top_regions_df = region_ops.get_top_regions(
        region_ops.summarise_region_activity(create_flat_trips_df(spark, trips)), 3
    )
    assert collect_rows(top_regions_df) == [
        ("a", "undated", None, 2),
        ("b", None, NOON, 2),
    ]
    two_pass_df = region_ops.get_top_region_activity(
        create_flat_trips_df(spark, trips), 3
    )
    assert collect_rows(two_pass_df) == collect_rows(top_regions_df)


def test_regions_for_datasource_are_sorted_by_count_descending(spark, tmp_path):
    rows = [*zip("abbbcc", ["bus"] * 6), *zip("aaaa", ["cheap_mobile"] * 4)]
    append_parquet_file(
        tmp_path,
        "trips",
        [make_trip(0, region=name, datasource=source) for name, source in rows],
    )
    report = regions.regions_for_datasource(spark, str(tmp_path), datasource="bus")
    assert collect_rows(report) == [("b", 3), ("c", 2), ("a", 1)]


def test_sorting_pair_report_does_not_recompute_join(spark, three_weeks):
    plan = get_physical_plan(similar.similar_trips(spark, three_weeks))
    assert "Sort" in plan and "Join" not in plan


def test_response_preserves_sort_order_across_partitions(spark, tmp_path):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    with session_setting(spark, setting, "false"):
        df = write_response(spark.range(1000), [F.desc("id")], f"{tmp_path}/response")
        assert (
            df.rdd.getNumPartitions() > 1
            and "SinglePartition" not in get_physical_plan(df)
        )
    assert read_response(tmp_path / "response") == [
        {"id": i} for i in reversed(range(1000))
    ]


def test_queue_to_reports_is_idempotent_and_writes_reports(
    spark, awkward_dir, tmp_path
):
    runs = [
        end_to_end.queue_to_reports(spark, awkward_dir, output_dir=str(tmp_path))
        for _ in "12"
    ]
    overview = {row.week_start: row for row in runs[0].collect()}
    assert overview == {row.week_start: row for row in runs[1].collect()}

    assert read_trips(spark, str(tmp_path)).count() == sum(
        row.trips for row in overview.values()
    )
    for report, metric in (("in_box", "box_trips"), ("by_regions", "region_trips")):
        response = read_response(tmp_path / f"weekly_trips_{report}")
        dated_rows = [row for row in response if row["week_start"]]
        assert dated_rows
        for row in dated_rows:
            week = datetime.fromisoformat(row["week_start"])
            assert row["weekly_avg_trips"] == overview[week][metric]
    part_files = (tmp_path / "similar_trips").glob("part-*")
    pairs = [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]
    assert sum(p["trip_count"] for p in pairs) == sum(
        r.similar_pairs for r in overview.values()
    )


def test_cli_passes_typed_options(spark, three_weeks, tmp_path):
    options = "--box -9 49 12 51 --limit 2 --region-list distinct".split()
    cli.main(
        [
            "weekly_trips_in_box",
            three_weeks,
            *options,
            "--to-parquet",
            f"{tmp_path}/result",
        ]
    )
    result = spark.read.parquet(f"{tmp_path}/result").dropna().collect()
    assert [tuple(row) for row in result] == [("a'); --,b", 1.5, 50.0, MONDAY, 3)]


def test_every_job_has_help_text(capsys):
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            cli.main([name, "--help"])
        assert name in capsys.readouterr().out
