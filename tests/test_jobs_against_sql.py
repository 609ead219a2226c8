"""Test jobs that have an SQL equivalent against that query, on sample and edge-case data."""

import pytest
from pyspark.sql import DataFrameWriter

from odograph.plans import (
    quality,
    similar,
)
from odograph.sources.scratch import save
from tests.support import (
    get_physical_plan,
)

# These jobs return distances, whose last digits depend on the order of floating-point operations.
JOBS_WITH_DISTANCES = (
    similar.similar_trip_pairs,
    similar.nearest_similar_trips,
    quality.misplaced_trips,
)


def check_plan(df):
    plan = get_physical_plan(df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.fixture(scope="module")
def written_plans_are_checked():
    """Check the physical plan of every write, since most jobs do their work in intermediate tables."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        check_plan(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield


def test_plan_check_rejects_cross_join_in_intermediate_write(
    spark, written_plans_are_checked
):
    with pytest.raises(AssertionError):
        save(spark.range(2).toDF("a").crossJoin(spark.range(2)))
