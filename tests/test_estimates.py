"""Test that each estimate is within its stated error bound of the exact result."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from odograph.operators import estimates as operators
from odograph.plans import estimates, estimates_sql
from odograph.schemas import ROUTE_COLUMNS
from tests.support import collect_rows, run_sql


def collect_by_key(result):
    return {key: values for key, *values in collect_rows(result)}


def test_distinct_route_counts_within_tolerance(spark, data_dir):
    exact = collect_by_key(run_sql(data_dir, estimates_sql.EXACT_DISTINCT_ROUTES))
    estimated = collect_by_key(estimates.approx_distinct_routes(spark, data_dir))
    assert estimated.keys() == exact.keys()
    for week, (trip_count, *route_counts) in estimated.items():
        assert trip_count == exact[week][0]
        assert route_counts == pytest.approx(exact[week][1:], rel=0.05, abs=2)


def test_length_quantiles_within_tolerance(spark, data_dir):
    exact = dict(collect_rows(run_sql(data_dir, estimates_sql.SORTED_TRIP_LENGTHS)))
    estimated = collect_by_key(estimates.approx_trip_length_quantiles(spark, data_dir))
    assert estimated.keys() == exact.keys()
    for region, (n, *quantiles) in estimated.items():
        assert n == len(exact[region]) and quantiles == sorted(quantiles)
        for p, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(1, math.floor((p - 0.005) * n))
            max_rank = min(n, math.ceil((p + 0.005) * n))
            assert (
                exact[region][min_rank - 1] - 1
                <= value
                <= exact[region][max_rank - 1] + 1
            )


def test_pair_counts_within_tolerance(spark, data_dir):
    exact = collect_by_key(run_sql(data_dir, estimates_sql.EXACT_PAIR_COUNTS))
    estimated = collect_by_key(estimates.approx_similar_pair_counts(spark, data_dir))
    assert estimated.keys() == exact.keys()
    for radius_m, (trip_count, pair_count) in estimated.items():
        assert trip_count == exact[radius_m][0]
        assert pair_count == pytest.approx(exact[radius_m][1], rel=0.1, abs=20)


def test_pair_counts_are_sampled_for_high_volume_routes(spark):
    """Estimate pair counts for three routes of 100,000 trips each, with collinear origins 400 m apart."""
    trips_per_route = 100_000
    trips = spark.range(3 * trips_per_route).select(
        "id",
        (F.col("id") % 3 * 400 / 111_320).alias("origin_lon"),
        *(
            F.lit(0.0).alias(name)
            for name in ("origin_lat", "destination_lon", "destination_lat")
        ),
    )
    same_route_pairs = 3 * trips_per_route * (trips_per_route - 1) / 2
    exact = {
        250: same_route_pairs,
        500: same_route_pairs + 2 * trips_per_route**2,
        1000: same_route_pairs + 3 * trips_per_route**2,
    }
    estimated = collect_by_key(operators.pair_counts_by_radius(trips, list(exact)))
    assert {
        radius: pair_count for radius, (_, pair_count) in estimated.items()
    } == pytest.approx(exact, 0.1)
    assert estimated[250][1] != same_route_pairs


@pytest.mark.parametrize("layout", ["crowd", "chain", "sparse"])
def test_sampled_pair_counts_of_noisy_trips_within_tolerance(spark, layout):
    """Estimate pair counts for 16,000 equatorial trips in one cluster, a line, or 400 distant clusters."""
    rng = np.random.default_rng(13)
    num_trips = 16_000
    radii = [500, 1000]
    east_offsets_m = {
        "crowd": 0,
        "chain": np.arange(num_trips) * 10,
        "sparse": np.arange(num_trips) // 40 * 5000,
    }
    coords_m = rng.normal(scale=300 if layout == "crowd" else 100, size=(num_trips, 4))
    coords_m[:, 0] += east_offsets_m[layout]
    routes = dict(
        zip(ROUTE_COLUMNS, (coords_m / [111_319.5, 110_574.3, 111_319.5, 110_574.3]).T)
    )
    trips = spark.createDataFrame(pa.table({"id": np.arange(num_trips), **routes}))

    exact = np.zeros(len(radii))
    for i, route in enumerate(coords_m):
        squared_diffs = (coords_m[:i] - route).T ** 2
        squared_distances = np.maximum(
            squared_diffs[0] + squared_diffs[1], squared_diffs[2] + squared_diffs[3]
        )
        exact += [np.count_nonzero(squared_distances <= radius**2) for radius in radii]
    assert max(operators.estimate_sampling_rates(trips, radii, error=0.03).values()) < 1
    estimated = collect_by_key(
        operators.pair_counts_by_radius(trips, radii, error=0.03)
    )
    assert [estimated[radius][1] for radius in radii] == pytest.approx(exact, rel=0.1)


def test_route_summary_covers_all_trips_in_large_input(spark):
    lon = F.floor(F.log2(F.col("id") % 16 + 1)).cast("double")
    trips = spark.range(160_000).select(
        "id", *(lon.alias(name) for name in ROUTE_COLUMNS)
    )
    summary = operators.summarise_routes(trips, size=16).select("origin_lon", "weight")
    assert dict(collect_rows(summary)) == {
        0: 10_000,
        1: 20_000,
        2: 40_000,
        3: 80_000,
        4: 10_000,
    }


def test_box_counts_within_tolerance(spark, data_dir):
    check_box_counts(estimates.approx_box_trip_counts(spark, data_dir), data_dir)


def test_box_counts_from_compact_summary_within_tolerance(
    spark, large_sample_dir, tmp_path
):
    result = estimates.approx_box_trip_counts(
        spark, large_sample_dir, output_dir=str(tmp_path)
    )
    check_box_counts(result, large_sample_dir)
    assert (
        spark.read.parquet(f"{tmp_path}/route_summary").count()
        <= operators.SUMMARY_ROUTES
    )


def check_box_counts(result, data_dir):
    exact = dict(collect_rows(run_sql(data_dir, estimates_sql.EXACT_BOX_COUNTS)))
    ((total_trips,),) = collect_rows(run_sql(data_dir, "SELECT count(*) FROM trips"))
    assert dict(collect_rows(result)) == pytest.approx(
        exact, rel=0.05, abs=max(2, 0.002 * total_trips)
    )
