"""Test helpers for collecting stage metrics from Spark's status store."""

from __future__ import annotations

import random
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tests.support import offset_point, make_trip


@dataclass(frozen=True)
class StageMetrics:
    tasks: int
    shuffled_rows: int
    fetched_rows: int
    moved_bytes: int


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the stages run in the block.

    In a long session the status store evicts stages: skipped ones first (they did no work), then
    the oldest. If a marker stage run before the block is still retained, no metrics were lost.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    marker_stage_id = jvm_context.dagScheduler().nextStageId()
    spark.range(1).collect()
    stages = []
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield stages
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        try:
            attempt = jvm_context.statusStore().lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                != "NoSuchElementException"
            ):
                raise
            continue
        shuffle_counts = attempt.shuffleWriteRecords(), attempt.shuffleReadRecords()
        bytes_written = attempt.shuffleWriteBytes() + attempt.outputBytes()
        stages.append(
            StageMetrics(attempt.numCompleteTasks(), *shuffle_counts, bytes_written)
        )
    assert spark.sparkContext.statusTracker().getStageInfo(
        marker_stage_id
    ), "too many stages to count"


def generate_scattered_trips(ids: range) -> list[dict]:
    """Generate short trips across a continent-sized area, so that very few pairs are similar."""
    rng = random.Random(ids.start)
    origins = ((rng.uniform(0, 30), rng.uniform(30, 60)) for _ in ids)
    return [
        make_trip(
            trip_id,
            origin,
            offset_point(origin, rng.gauss(0, 20_000), rng.gauss(0, 20_000)),
        )
        for trip_id, origin in zip(ids, origins)
    ]
