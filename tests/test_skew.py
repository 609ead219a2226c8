"""Tests that force the code paths for large or skewed data to run on small datasets."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from odograph.operators import graphs, joins, linkage, nearest, neighbourhoods, ordering
from odograph.sources import scratch
from tests import awkward
from tests.support import (
    NOON,
    append_parquet_file,
    assert_same_rows,
    create_flat_trips_df,
    create_df,
    offset_point,
    get_physical_plan,
    collect_rows,
    make_trip,
)
from tests.test_groups import check_representatives


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Disable broadcast joins and lower thresholds so a few rows trigger skew handling."""
    monkeypatch = pytest.MonkeyPatch()
    monkeypatch.setattr(scratch, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(joins, "SALTS", 3)
    monkeypatch.setattr(joins, "HOT_KEY_SHARE", 0.1)
    monkeypatch.setattr(joins, "TILE_ROWS", 30)
    monkeypatch.setattr(joins, "PREVIEW_SHARE", 0.5)
    monkeypatch.setattr(graphs, "EDGES_PER_TASK", 400)
    monkeypatch.setattr(linkage, "DOUBTFUL_PAIRS_PER_CLIQUE", 0)
    monkeypatch.setattr(nearest, "CROWDED_HOME_ROUTES", 60)
    monkeypatch.setattr(neighbourhoods, "MIN_BUNDLE_ROWS", 2)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    monkeypatch.undo()
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write edge-case data plus a recurring route and two noisy clusters about one radius apart."""
    data_dir = tmp_path_factory.mktemp("crowded")
    awkward.write(data_dir)
    rng = random.Random(7)
    hub = awkward.LOCATIONS[0]

    def sample_point(east_m):
        return offset_point(hub, rng.gauss(east_m, 50), rng.gauss(0, 50))

    routes = [(hub, hub)] * 150 + [
        (sample_point(east_m), sample_point(0)) for east_m in (0, 1100) * 150
    ]
    rows = [
        make_trip(
            5000 + i,
            *route,
            NOON + timedelta(days=i, hours=i % 2),
            datasource=f"f{i % 3}",
        )
        for i, route in enumerate(routes)
    ]
    append_parquet_file(data_dir, "trips", rows)
    return str(data_dir)


def test_representatives_on_skewed_data(spark, as_if_large, crowded_dir):
    check_representatives(spark, crowded_dir)


def largest_partition_share(df):
    partition_sizes = Counter(
        row[0] for row in collect_rows(df.select(F.spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_tiled_join_distributes_hot_key_across_partitions(spark, as_if_large):
    left_df = spark.range(400).select(
        (F.col("id") < 300).alias("key"), F.col("id").alias("a")
    )
    right_df = left_df.withColumnRenamed("a", "b")
    joined_df = joins.tiled_join(left_df, right_df, "key")
    assert_same_rows(
        collect_rows(joined_df), collect_rows(left_df.join(right_df, "key"))
    )
    assert largest_partition_share(joined_df) < 0.5


def test_clique_comparisons_in_dense_area_are_distributed(
    spark, as_if_large, monkeypatch
):
    original_links = linkage._links
    partition_shares = []
    rng = random.Random(12)

    def spy_on_links(candidates_df, *args):
        partition_shares.append(largest_partition_share(candidates_df))
        return original_links(candidates_df, *args)

    def sample_point():
        return offset_point(
            (0.0, 0.0), rng.uniform(-1500, 1500), rng.uniform(-1500, 1500)
        )

    monkeypatch.setattr(linkage, "_links", spy_on_links)
    monkeypatch.setattr(graphs, "EDGES_PER_TASK", 10**6)
    trips = create_flat_trips_df(
        spark, [make_trip(i, sample_point(), sample_point()) for i in range(400)]
    )
    linkage.link_trips(trips, 1000)
    assert partition_shares[0] < 0.5


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_null_safe_join(spark, as_if_large, how):
    df = spark.range(600).select(
        "id", F.when(F.col("id") < 200, F.col("id")).alias("key")
    )
    lookup_df = create_df(
        spark, [(None, "hot"), (1, "a"), (1, "b"), (999, "c")], "key int, value string"
    )
    expected_df = df.join(lookup_df, df["key"].eqNullSafe(lookup_df["key"]), how).drop(
        lookup_df["key"]
    )
    salted_df = joins.lookup_join(df, lookup_df, ["key"], how)
    assert_same_rows(collect_rows(salted_df), collect_rows(expected_df))
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert largest_partition_share(salted_df) < 0.8


@pytest.mark.parametrize(
    "max_rows, max_bytes, is_broadcast",
    [(5, 10**6, True), (4, 10**6, False), (5, 100, False)],
)
def test_lookup_is_broadcast_only_within_row_and_byte_limits(
    spark, as_if_large, monkeypatch, max_rows, max_bytes, is_broadcast
):
    monkeypatch.setattr(scratch, "BROADCAST_MAX_ROWS", max_rows)
    monkeypatch.setattr(scratch, "BROADCAST_MAX_BYTES", max_bytes)
    joined_df = joins.lookup_join(spark.range(1000), spark.range(5), ["id"])
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize(
    "value",
    [
        "repeat('a', 100000)",
        "array_repeat(7L, 12500)",
        "array(named_struct('item', array(repeat('a', 100000), NULL)))",
        "map('key', binary(repeat('a', 100000)))",
    ],
)
def test_lookup_over_uncompressed_size_limit_is_not_broadcast(
    spark, monkeypatch, value
):
    monkeypatch.setattr(scratch, "BROADCAST_MAX_ROWS", 1000)
    monkeypatch.setattr(scratch, "BROADCAST_MAX_UNPACKED_BYTES", 10**6)
    lookup = scratch.save(
        spark.range(40).selectExpr("id", f"if(id < 20, {value}, NULL) AS `a.b`")
    )
    assert lookup.unpacked_bytes == pytest.approx(20 * 100_000, rel=0.01)
    assert lookup.folder.size_bytes() < 10**5 and not lookup.is_small()
    assert "Broadcast" not in get_physical_plan(
        spark.range(10**9).join(lookup.for_join(), "id")
    )


def test_running_totals_accumulate_across_range_partitions(spark, as_if_large):
    df = spark.range(1000).select(
        "id", F.when(F.col("id") % 10 == 0, "rare").alias("key")
    )
    totals_df = ordering.with_running_totals(
        df, [F.desc("id")], {"id": F.col("id")}, by=["key"]
    )
    expected_df = df.selectExpr(
        "*",
        "sum(id) OVER (PARTITION BY key ORDER BY id DESC)",
        "sum(id) OVER (PARTITION BY key)",
    )
    assert_same_rows(collect_rows(totals_df), collect_rows(expected_df))
    assert largest_partition_share(totals_df) < 0.8


def test_row_numbers_and_unique_ids_handle_uneven_and_empty_partitions(spark):
    df = spark.range(0, 1000, numPartitions=10).filter("id < 150 OR id % 333 = 0")
    assert sorted(row.row_no for row in ordering.with_row_numbers(df).collect()) == [
        *range(153)
    ]
    unique_ids = {row.serial for row in ordering.with_unique_ids(df).collect()}
    assert len(unique_ids) == 153 and min(unique_ids) == 0 and max(unique_ids) < 1000
