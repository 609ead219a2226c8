"""Materialise intermediate results as tables in the cluster's shared checkpoint folder.

A materialised table truncates the lineage of a long job, survives executor loss and has a known
size, so a downstream join can decide whether it is safe to broadcast.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from odograph.session import is_local
from odograph.sources.filesystem import SharedPath

log = logging.getLogger(__name__)

BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 32 * 2**20
# Repetitive strings and arrays can compress 1000x on disk, so also limit the in-memory size.
BROADCAST_MAX_UNPACKED_BYTES = 128 * 2**20


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="odograph-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, requested: str | None = None) -> str:
    """Return the requested output folder, defaulting to a new path under the checkpoint folder."""
    if requested:
        return requested.rstrip("/")
    folder = f"{get_checkpoint_folder(spark)}/odograph-output-{uuid.uuid4().hex}"
    log.info("writing to %s", folder)
    return folder


class _ScratchFolder(SharedPath):
    """A temporary folder with a unique generated name, which makes it safe to delete."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{get_checkpoint_folder(spark)}/odograph-scratch-{uuid.uuid4().hex}"
        )

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)


_scope: ContextVar[list[_ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete checkpoints created in the block when it exits, rather than at application shutdown.

    DataFrames derived from those checkpoints must not be used after the block.
    """
    folders: list[_ScratchFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


@dataclass(frozen=True)
class Checkpoint:
    """A materialised intermediate result and the metrics collected while writing it."""

    rows: DataFrame
    count: int
    unpacked_bytes: int
    metrics: dict[str, Any]
    folder: _ScratchFolder

    def is_small(self) -> bool:
        """Return whether the result is small enough to broadcast."""
        return (
            self.count <= BROADCAST_MAX_ROWS
            and self.unpacked_bytes <= BROADCAST_MAX_UNPACKED_BYTES
            and self.folder.size_bytes() <= BROADCAST_MAX_BYTES
        )

    def for_join(self) -> DataFrame:
        """Return the rows with a broadcast hint if small, otherwise a sort-merge join hint.

        Without a hint, Spark would broadcast any table that is small on disk.
        """
        return self.rows.hint("broadcast" if self.is_small() else "merge")

    def renamed(self, *columns: str) -> Checkpoint:
        return replace(self, rows=self.rows.toDF(*columns))

    def free(self) -> None:
        """Delete the checkpoint files now, invalidating any DataFrame derived from ``rows``."""
        self.folder.remove()


def create_scratch_folder(spark: SparkSession) -> _ScratchFolder:
    """Create a folder that is deleted on scope exit, or at shutdown if no scope is active."""
    folder = _ScratchFolder(spark)
    scope = _scope.get()
    folder.make_folder()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder


def save(rows: DataFrame, **metrics: Column) -> Checkpoint:
    """Eagerly checkpoint ``rows``, computing the aggregates in ``metrics`` in the same pass."""
    return _write_checkpoint(create_scratch_folder(rows.sparkSession), rows, metrics)


def checkpoint_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> Checkpoint:
    """Checkpoint the result of ``compute`` and delete its intermediate checkpoints."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        return _write_checkpoint(folder, compute(), {})


def _write_checkpoint(
    folder: _ScratchFolder, rows: DataFrame, metrics: dict[str, Column]
) -> Checkpoint:
    observation = Observation()
    path = f"{folder}/rows"
    size_bytes = F.zeroifnull(F.sum(F.expr(_in_memory_size_expr("", rows.schema))))
    metrics = {"count": F.count("*"), "unpacked_bytes": size_bytes, **metrics}
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    rows.observe(observation, *metric_exprs).write.parquet(path)
    observed = dict(observation.get)
    saved_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return Checkpoint(
        saved_df,
        observed.pop("count"),
        observed.pop("unpacked_bytes"),
        observed,
        folder,
    )


def _in_memory_size_expr(expr: str, kind: DataType) -> str:
    """Build SQL to estimate the in-memory bytes of ``expr``, or of the whole row if it is empty."""
    if isinstance(kind, StructType):
        prefix = f"{expr}." if expr else ""
        names = (f"{prefix}`{name.replace('`', '``')}`" for name in kind.names)
        sizes = (
            _in_memory_size_expr(name, field.dataType)
            for name, field in zip(names, kind)
        )
        return " + ".join(["8L", *sizes])
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _in_memory_size_expr(f"map_entries({expr})", ArrayType(entry_type))
    if isinstance(kind, ArrayType):
        element_size = _in_memory_size_expr("item", kind.elementType)
        if "item" not in element_size:
            return f"16L + greatest(size({expr}), 0) * ({element_size})"
        return f"coalesce(aggregate({expr}, 16L, (total, item) -> total + {element_size}), 8L)"
    if isinstance(kind, StringType | BinaryType):
        return f"8L + coalesce(octet_length({expr}), 0)"
    return "8L"
