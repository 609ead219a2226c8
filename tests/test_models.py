"""Tests for the ML models: holdout accuracy and recovery of known patterns in synthetic data."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from odograph.functions import spelling
from odograph.models import forecast, region_aliases, region_labels, unusual_trips
from odograph.plans import learning, maintenance_sql
from odograph.session import session_setting
from odograph.sources import scratch
from odograph.sources.tables import read_trips
from tests.support import (
    NOON,
    append_parquet_file,
    assert_same_rows,
    create_flat_trips_df,
    offset_point,
    get_physical_plan,
    collect_rows,
    run_sql,
    make_trip,
)

CELL_COLUMNS = ["cell_x", "cell_y"]
VECTOR_COLUMNS = list(range(8))


def load_trips_with_cells(data_dir):
    trips = run_sql(data_dir, maintenance_sql.ALL_TRIPS).to_pandas()
    return trips.assign(
        cell_x=np.floor(trips.origin_lon), cell_y=np.floor(trips.origin_lat)
    )


def compute_trip_vectors(trips):
    def to_cartesian(endpoint):
        lon = np.radians(trips[f"{endpoint}_lon"])
        lat = np.radians(trips[f"{endpoint}_lat"])
        return (
            6371.0088
            * np.c_[np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    origin = to_cartesian("origin")
    destination = to_cartesian("destination")
    angle = (
        (trips.datetime - trips.datetime.dt.normalize())
        / timedelta(days=1)
        * 2
        * math.pi
    )
    vectors = pd.DataFrame(
        np.c_[origin, destination, 4 * np.cos(angle), 4 * np.sin(angle)]
    )
    is_local = np.linalg.norm(origin - destination, axis=1) <= 12742.0176 * math.sin(
        50 / 6371.0088
    )
    return trips[["id", *CELL_COLUMNS]].join(vectors)[is_local].dropna()


def test_route_clusters_converge_and_are_compact(spark, sample_dir, tmp_path):
    check_route_clusters(spark, sample_dir, tmp_path)


def test_rare_distant_route_in_dense_cell_gets_own_cluster(spark, tmp_path):
    rng = random.Random(14)

    def jitter(point):
        return offset_point(point, rng.gauss(0, 100), rng.gauss(0, 100))

    points = [(10.9, 50.9)] * 5 + [(10.1, 50.1)] * 50_000
    append_parquet_file(
        tmp_path,
        "trips",
        [make_trip(i, jitter(p), jitter(p)) for i, p in enumerate(points)],
    )
    labels = (
        check_route_clusters(spark, str(tmp_path), tmp_path).set_index("id").cluster_no
    )
    assert sorted(labels[labels == labels[0]].index) == [0, 1, 2, 3, 4]


def check_route_clusters(spark, data_dir, tmp_path):
    assignments = learning.learn_route_clusters(
        spark, data_dir, output_dir=str(tmp_path)
    ).toPandas()
    vectors = compute_trip_vectors(load_trips_with_cells(data_dir))
    rows = vectors.merge(assignments, on=["id", *CELL_COLUMNS])
    assert len(rows) == len(vectors) == len(assignments)
    assert rows.cluster_no.between(0, 7).all()

    def compute_squared_errors(keys):
        return (
            (
                rows[VECTOR_COLUMNS]
                - rows.groupby(keys)[VECTOR_COLUMNS].transform("mean")
            )
            ** 2
        ).sum(axis=1)

    squared_errors = compute_squared_errors([*CELL_COLUMNS, "cluster_no"])
    assert squared_errors.sum() <= 0.35 * compute_squared_errors(CELL_COLUMNS).sum()

    converged_count = 0
    for _, cell in rows.groupby(CELL_COLUMNS):
        centroids = cell.groupby("cluster_no")[VECTOR_COLUMNS].mean().to_numpy()
        min_distances = np.linalg.norm(
            cell[VECTOR_COLUMNS].to_numpy()[:, None] - centroids, axis=2
        ).min(axis=1)
        converged_count += (
            np.sqrt(squared_errors[cell.index]) <= min_distances + 0.001
        ).sum()
    assert converged_count >= 0.95 * len(rows)

    saved_clusters = pd.read_parquet(tmp_path / "route_clusters").sort_values(
        [*CELL_COLUMNS, "cluster_no"]
    )
    clusters = rows.groupby([*CELL_COLUMNS, "cluster_no"])
    assert saved_clusters.trips.tolist() == clusters.size().tolist()
    np.testing.assert_allclose(
        np.stack(saved_clusters.centre), clusters[VECTOR_COLUMNS].mean(), atol=1e-6
    )
    return rows


def test_region_prediction_accuracy_matches_one_degree_lookup_baseline(
    spark, sample_dir, tmp_path
):
    predictions = learning.predict_trip_region(
        spark, sample_dir, output_dir=str(tmp_path)
    ).toPandas()
    trips = load_trips_with_cells(sample_dir).dropna(subset="origin_lon")
    is_labelled = trips.region.fillna("") != ""
    is_train = is_labelled & (trips.datetime < datetime(2023, 1, 1))
    assert sorted(predictions.id) == sorted(trips.id[~is_train])
    assert predictions.predicted_region.isin(trips.region[is_train]).all()

    lookup = (
        trips[is_train]
        .groupby(CELL_COLUMNS)
        .region.agg(lambda names: names.mode()[0])
        .rename("guess")
    )
    holdout = trips[is_labelled & ~is_train]
    evaluation = holdout.join(lookup, on=CELL_COLUMNS).merge(
        predictions, on=["id", "region"]
    )
    accuracy = (evaluation.region == evaluation.predicted_region).mean()
    assert accuracy >= (evaluation.region == evaluation.guess).mean() - 0.02
    assert pd.read_parquet(tmp_path / "region_accuracy").accuracy[0] == pytest.approx(
        accuracy
    )


def test_coarse_labels_are_broadcast_when_full_model_exceeds_limit(spark, monkeypatch):
    trips = create_flat_trips_df(
        spark, [make_trip(i, (10.05 + i % 9 / 10, 50.5)) for i in range(27)]
    )
    monkeypatch.setattr(scratch, "BROADCAST_MAX_ROWS", 5)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_physical_plan(
            region_labels.predict(region_labels.train(trips), trips)
        )
    assert plan.count("BroadcastHashJoin LeftOuter") == 3
    assert plan.count("SortMergeJoin LeftOuter") == 1


def test_forecast_outperforms_eight_week_mean_baseline(spark, sample_dir, tmp_path):
    result = learning.forecast_weekly_trips(
        spark, sample_dir, output_dir=str(tmp_path)
    ).toPandas()
    reference_sql = """
        SELECT region, week_start,
               count(*) FILTER (date_trunc('week', datetime) = week_start),
               count(*) FILTER (datetime >= '2023-03-06' AND datetime < '2023-05-01') / 8
        FROM trips,
             generate_series(TIMESTAMP '2023-05-01', '2023-06-19', INTERVAL 7 DAY) w(week_start)
        WHERE region IS NOT NULL GROUP BY ALL
        HAVING bool_or(datetime >= '2022-05-02' AND datetime < '2023-05-01')"""
    actual_rows = result.drop(columns="forecast_trips").itertuples(index=False)
    assert_same_rows(actual_rows, collect_rows(run_sql(sample_dir, reference_sql)))

    assert result.forecast_trips.between(0, 1e9).all()
    errors = [
        ((result[f"{name}_trips"] - result.actual_trips) ** 2).sum()
        for name in ("forecast", "baseline")
    ]
    assert errors[0] < errors[1]
    assert pd.read_parquet(tmp_path / "forecast_errors").iloc[
        0
    ].tolist() == pytest.approx(errors)


def test_forecast_has_no_leakage_from_future_trips(spark, sample_dir):
    trips = read_trips(spark, sample_dir)
    past_trips = trips.where(F.col("datetime").cast("date") < "2023-05-01")
    with_future, without_future = (
        collect_rows(forecast.forecast_trips(df, "2023-05-01").drop("actual_trips"))
        for df in (trips, past_trips)
    )
    assert_same_rows(with_future, without_future, tolerance=1e-9)


def test_faulty_device_trips_have_highest_anomaly_scores(spark):
    rng = random.Random(10)
    towns = {"Northtown": (10.5, 50.5), "Southtown": (20.5, -30.5), None: (60.5, 10.5)}

    def make_normal_trip(trip_id, region):
        origin = offset_point(towns[region], rng.gauss(0, 3000), rng.gauss(0, 3000))
        time = NOON + timedelta(hours=rng.randrange(-4, 5))
        return make_trip(
            trip_id,
            origin,
            offset_point(origin, rng.uniform(1000, 5000), 0),
            time,
            region,
        )

    north = towns["Northtown"]
    south = towns["Southtown"]
    faulty_trips = [
        make_trip(-1, (0.0, 0.0), north, datasource="faulty"),
        make_trip(-2, south, offset_point(south, 3000, 0), datasource="faulty"),
        make_trip(-3, north, (100.0, 5.0), datasource="faulty"),
        make_trip(-4, north, None, None, datasource="faulty"),
    ]
    trips = create_flat_trips_df(
        spark,
        faulty_trips
        + [make_normal_trip(i, rng.choice(list(towns))) for i in range(3000)],
    )
    model = unusual_trips.train(trips)
    scores = unusual_trips.score(model, trips).toPandas().set_index("id")

    assert len(scores) == 3004 and scores.score.notna().all()
    assert set(scores.score.nlargest(4).index) == {-1, -2, -3, -4}
    assert scores.main_reason[-2] == "place"
    anomaly_rate = scores.groupby("datasource").is_unusual.mean()
    assert anomaly_rate["faulty"] == 1 and anomaly_rate["feed"] < 0.01

    new_trips = [
        make_normal_trip(1, "Northtown"),
        make_trip(2, (-70.0, 5.0), offset_point((-70.0, 5.0), 3000, 0)),
        make_normal_trip(3, "Northtown") | {"datetime": datetime(1970, 1, 1, 12)},
        make_normal_trip(4, "Northtown") | {"region": "Newtown"},
    ]
    new_scores = (
        unusual_trips.score(model, create_flat_trips_df(spark, new_trips))
        .orderBy("id")
        .collect()
    )
    reasons = [row.is_unusual and row.main_reason for row in new_scores]
    assert reasons == [False, "place", "date", "place"]


def test_training_trips_with_clocks_reset_to_epoch_are_flagged(spark, sample_dir):
    clock_reset_ids = collect_rows(
        run_sql(sample_dir, "SELECT id FROM trips WHERE year(datetime) = 1970")
    )
    flagged_df = (
        learning.score_unusual_trips(spark, sample_dir).where("is_unusual").select("id")
    )
    assert clock_reset_ids and set(clock_reset_ids) <= set(collect_rows(flagged_df))


def test_aliases_require_similar_spelling_and_same_location(spark):
    near = (10.5, 50.5)
    far = (80.0, 10.0)
    east = (179.9, 5.0)
    west = (-179.9, 5.0)
    long_name = "Eastbrook Harbour and Lower Market Conservation Quarter"
    neighbour_name = long_name.replace("Eastbrook", "Millfield")
    cases = {
        "Müllheim Nord": (near, 50, "Müllheim Nord", "canonical"),
        " MULLHEIM-NORD ": (near, 3, "Müllheim Nord", "same_letters"),
        "Müllheim Nord – gate 7": (near, 1, "Müllheim Nord", "qualified"),
        "Müllhiem Nord": ((11.1, 50.5), 2, "Müllheim Nord", "misspelled"),
        "Mühlheim Nord": (far, 20, "Mühlheim Nord", "canonical"),
        "Neighbour": (near, 30, "Neighbour", "canonical"),
        "Harbour 11": (near, 9, "Harbour 11", "canonical"),
        "Harbour 12": (near, 8, "Harbour 12", "canonical"),
        "Dateline": (east, 9, "Dateline", "canonical"),
        "dateline": (west, 4, "Dateline", "same_letters"),
        "DATELINE": (far, 1, "DATELINE", "canonical"),
        "Zone (11)": (near, 9, "Zone (11)", "canonical"),
        "Zone (12)": (near, 2, "Zone (12)", "canonical"),
        "Znoe (11)": (near, 1, "Zone (11)", "misspelled"),
        "Springfield (Illinois)": (near, 9, "Springfield (Illinois)", "canonical"),
        "Springfield (Oregon)": (far, 2, "Springfield (Oregon)", "canonical"),
        long_name: (near, 9, long_name, "canonical"),
        long_name.replace("Quarter", "Quartr"): (near, 1, long_name, "misspelled"),
        neighbour_name: (near, 3, neighbour_name, "canonical"),
        "Nieghbor": (near, 1, "Neighbour", "misspelled"),
        "Neighbour City": (near, 1, "Neighbour", "qualified"),
        "Neighbour 2": (near, 1, "Neighbour 2", "canonical"),
        "Dateline ": (None, 4, "Dateline", "same_letters"),
        "NEIGHBOUR": (far, 10, "NEIGHBOUR", "canonical"),
        "Pole Camp": ((0.0, -89.9), 9, "Pole Camp", "canonical"),
        "pole camp": ((170.0, -89.9), 4, "Pole Camp", "same_letters"),
        "Nowhere": (None, 2, "Nowhere", "canonical"),
        "???": (near, 2, "???", "canonical"),
        "!!!": (near, 1, "!!!", "canonical"),
    }
    origins = [(name, case[0]) for name, case in cases.items() for _ in range(case[1])]
    origins += [(None, near), ("", near)]
    trips = create_flat_trips_df(
        spark, [make_trip(i, p, region=name) for i, (name, p) in enumerate(origins)]
    )
    resolved_df = region_aliases.resolve_aliases(trips)[
        "region", "trips", "canonical_region", "relation"
    ]
    assert_same_rows(
        collect_rows(resolved_df), [(name, *case[1:]) for name, case in cases.items()]
    )


def assert_resolved(spark, cases):
    """Check alias resolution for ``cases``: name -> (origin, trip count, expected canonical name)."""
    origins = [
        (name, point) for name, (point, count, _) in cases.items() for _ in range(count)
    ]
    trips = create_flat_trips_df(
        spark, [make_trip(i, p, region=name) for i, (name, p) in enumerate(origins)]
    )
    resolved_df = region_aliases.resolve_aliases(trips)["region", "canonical_region"]
    assert_same_rows(
        collect_rows(resolved_df), [(name, case[2]) for name, case in cases.items()]
    )


def test_short_name_typos_resolve_only_when_nearby_and_rare(spark):
    near, far = (10.5, 50.5), (80.0, 10.0)
    # The misspellings are synthetic test data.
    cases = {
        "青汐原": (near, 20, "青汐原"),
        "青原": (near, 4, "青汐原"),
        "青n汐原": (near, 2, "青汐原"),
        "青原汐": (near, 1, "青汐原"),
        "汐青h原": (near, 2, "青汐原"),
        "青山城": (near, 2, "青山城"),
        "青汐": (far, 1, "青汐"),
        "Ulm": (near, 10, "Ulm"),
        "Uln": (near, 1, "Ulm"),
        "Elm": (near, 8, "Elm"),
        "Ay": (near, 6, "Ay"),
        "Ayy": (near, 1, "Ay"),
    }
    assert_resolved(spark, cases)


def test_more_frequent_anagram_does_not_block_alias_resolution(spark):
    origin = (10.5, 50.5)
    # The names and their misspellings are synthetic test data.
    cases = {
        "Zone (12)": (origin, 30, "Zone (12)"),
        "Zone (21)": (origin, 20, "Zone (21)"),
        "ZONE (21)": (origin, 3, "Zone (21)"),
        "Znoe (21)": (origin, 1, "Zone (21)"),
        "North Lake Side": (origin, 30, "North Lake Side"),
        "Side Lake North": (origin, 25, "Side Lake North"),
        "Lake Side North": (origin, 20, "Lake Side North"),
        "LAKE SIDE NORTH": (origin, 3, "Lake Side North"),
        "Lake Side Marsh": (origin, 12, "Lake Side Marsh"),
        # Similar to two names; the more frequent must win even though its anagrams outrank it.
        "Lake Side Morth": (origin, 1, "Lake Side North"),
    }
    assert_resolved(spark, cases)


def test_names_with_different_numbers_have_disjoint_signatures():
    names = ["zone 12", "zone 21", "zone 1 2", "zone 2 1", "zone"]
    signatures = [
        signature for name in names for signature in spelling.signatures(name)
    ]
    assert len(signatures) == len(set(signatures))


def test_most_unknown_manual_region_names_are_corrected(spark, sample_dir):
    corrected = learning.correct_manual_regions(spark, sample_dir).toPandas()
    entry_ids = collect_rows(run_sql(sample_dir, "SELECT entry_id FROM manual_trips"))
    assert sorted(zip(corrected.entry_id)) == sorted(entry_ids)
    known_regions = (
        load_trips_with_cells(sample_dir)
        .region.value_counts()
        .loc[lambda counts: counts > 20]
        .index
    )
    labelled = corrected[corrected.region.fillna("") != ""]
    assert (labelled.relation[labelled.region.isin(known_regions)] == "canonical").all()
    rare = labelled[
        labelled.region.map(labelled.region.value_counts()).eq(1)
        & ~labelled.region.isin(known_regions)
    ]
    assert (rare.relation != "canonical").mean() > 0.8


@pytest.mark.parametrize(
    "job",
    [
        learning.learn_route_clusters,
        learning.predict_trip_region,
        learning.forecast_weekly_trips,
        learning.score_unusual_trips,
        learning.resolve_region_aliases,
    ],
    ids=lambda job: job.__name__,
)
def test_model_outputs_are_non_null_on_edge_case_data(spark, awkward_dir, job):
    result = job(spark, awkward_dir).drop("region", "datasource").toPandas()
    assert len(result) and result.notna().all(axis=None)
