"""Test upper bounds on job task counts and data movement."""

import json
import random
from unittest.mock import patch

from odograph.operators import grouping
from odograph.plans import groups, similar
from tests.support import (
    NOON,
    append_parquet_file,
    get_physical_plan,
    collect_rows,
    make_trip,
)
from tests.work import generate_scattered_trips, stages_run


def test_similar_trip_counts_stay_within_data_movement_budget(spark, tmp_path):
    append_parquet_file(tmp_path, "trips", generate_scattered_trips(range(20_000)))
    with stages_run(spark) as stages:
        assert (
            len(collect_rows(similar.similar_trip_counts(spark, str(tmp_path))))
            == 20_000
        )
    assert sum(stage.moved_bytes for stage in stages) < 700 * 20_000


def test_later_representative_passes_skip_isolated_trips(spark, tmp_path):
    # With densely clustered origins, the first pass leaves some trips without a representative.
    rng = random.Random(3)
    origins = [(rng.uniform(0, 0.1), rng.uniform(0, 0.1)) for _ in range(2000)]
    append_parquet_file(
        tmp_path,
        "trips",
        [make_trip(trip_id, origin) for trip_id, origin in enumerate(origins)],
    )
    with patch.object(
        grouping, "lookup_join", wraps=grouping.lookup_join
    ) as lookup_spy:
        groups.representative_trips(spark, str(tmp_path))
    plan = get_physical_plan(lookup_spy.call_args.args[1])
    assert "Union" in plan
    assert plan.count("Join type: LeftAnti") == 1


def test_group_update_stays_within_data_movement_budget(spark, tmp_path):
    recent_trips = [
        row | {"datetime": NOON.replace(year=2023)}
        for row in generate_scattered_trips(range(5000))
    ]
    append_parquet_file(
        tmp_path, "trips", recent_trips + generate_scattered_trips(range(5000, 20_000))
    )
    with stages_run(spark) as stages:
        assert (
            len(collect_rows(groups.update_trip_groups(spark, str(tmp_path)))) == 20_000
        )
    assert sum(stage.moved_bytes for stage in stages) < 580 * 20_000
