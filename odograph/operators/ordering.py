"""Row numbering and running totals that avoid moving a whole table or group into one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odograph.operators.joins import lookup_join
from odograph.sources.scratch import save

# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_ROWS_PER_PARTITION = 2**33


def with_unique_ids(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and add ``serial``, a unique non-negative id that may have gaps.

    Requires no shuffle. The numbering is materialised too, so a task retry cannot change it.
    """
    saved = save(_with_positions(df), last_position=F.max("position"))
    stride = (saved.metrics["last_position"] or 0) + 1
    serial = F.col("part").cast("bigint") * stride + F.col("position")
    return saved.rows.select(*df.columns, serial.alias("serial"))


def with_row_numbers(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and add ``row_no``, a consecutive zero-based index in arbitrary order."""
    saved = save(_with_positions(df)).rows
    partition_sizes = saved.groupBy("part").count()
    # This global window only processes one row per partition.
    offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    with_offsets = lookup_join(
        saved, partition_sizes.select("part", offset.alias("before")), ["part"]
    )
    return with_offsets.select(
        *df.columns, (F.col("before") + F.col("position")).alias("row_no")
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute cumulative sums per ``by`` group in ``order_by`` order, which should have no ties.

    Adds ``running_<name>``, the sum up to and including the row, and ``total_<name>``, the group
    total. A window over a group would sort all of it in one task. Instead, the data is range
    partitioned, each partition is summed separately, and earlier partitions are added as an offset.
    """
    partitioned = df.repartitionByRange(*by, *order_by).withColumn(
        "part", F.spark_partition_id()
    )
    saved = save(partitioned).rows

    partition_sums = saved.groupBy(*by, "part").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    group_window = Window.partitionBy(*by)
    offset_window = group_window.orderBy("part")
    offsets = partition_sums.select(
        *by,
        "part",
        *(
            (F.sum(name).over(offset_window) - F.col(name)).alias(f"before_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in measures),
    )

    partition_window = Window.partitionBy(*by, "part").orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = (
        (F.col(f"before_{name}") + F.sum(measure).over(running_window)).alias(
            f"running_{name}"
        )
        for name, measure in measures.items()
    )
    with_offsets = lookup_join(saved, offsets, [*by, "part"])
    return with_offsets.select(
        *df.columns, *running_totals, *(f"total_{name}" for name in measures)
    )


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    For ``k`` up to 1000, Spark limits each partition to ``k`` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= k)


def _with_positions(df: DataFrame) -> DataFrame:
    position = F.monotonically_increasing_id() % _ROWS_PER_PARTITION
    return df.withColumns({"part": F.spark_partition_id(), "position": position})
