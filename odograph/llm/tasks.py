"""Utilities for passing bounded-size inputs to Python code running in Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from odograph.llm.ragged import partition_by_weight, run_starts

T = TypeVar("T")

SLICE_BYTES = 4 * 2**20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class WorkerCached(Generic[T]):
    """A fixed-size broadcast object that is deserialised once per Python worker.

    Any caches the object holds therefore persist across tasks.
    """

    def __init__(self, spark: SparkSession, value: T):
        self._shared = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    def get(self) -> T:
        cache = self._shared.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["packed"])
        return cache["value"]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about ``SLICE_BYTES``, unless a limit is already set.

    Spark's default suits narrow rows. With text data, both the JVM and Python hold several large
    copies of each batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, SLICE_BYTES)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices with about ``SLICE_BYTES`` of text, to keep intermediate arrays small."""
    sizes = pc.binary_length(texts).to_numpy()
    return (
        slice(*bounds)
        for bounds in pairwise(partition_by_weight(sizes, SLICE_BYTES).tolist())
    )


def repartition_without_coalescing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit count, so AQE does not coalesce small partitions.

    Intended for stages that are compute-heavy relative to their input size.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``key`` to about ``target_rows`` rows without splitting any group.

    The caller must ensure that no group is large.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        group_bounds = np.append(run_starts(batch[key].to_numpy()), len(batch))
        split_points = group_bounds[
            partition_by_weight(np.diff(group_bounds), target_rows)
        ].tolist()
        sub_batches = [batch[start:end] for start, end in pairwise(split_points)]
        yield from sub_batches[:-1]
        pending = sub_batches[-1:]
    yield from pending
