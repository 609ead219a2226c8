"""Parquet tables with atomic, idempotent appends, each identified by a load name.

A load is written to a staging folder and committed by a rename, so readers never see partial loads.
A load whose name already exists is skipped, which makes it safe to rerun a job or replay a
micro-batch. Data is never deleted: truncating or rewriting a table archives the whole old version.
A table supports one writer at a time, and external readers see plain Parquet, partitioned
by ``load``.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from odograph import schemas
from odograph.functions.points import flatten_points, nest_points
from odograph.sources.filesystem import SharedPath

INITIAL_LOAD = "initial"
SNAPSHOT_EVERY = 16
# Default zone for trips in any location. All trips use it until the table is spatially partitioned.
ANY_ZONE = -1

_LOAD_FOLDER = re.compile(r"load=\d{9}-([\w.-]+)", re.ASCII)
_LAST_ID_MARKER_PREFIX = "_last-id-"


def new_load_name() -> str:
    return uuid.uuid4().hex


class AppendOnlyTable:
    """An append-only table, created empty if missing. Rejects folders that contain other data."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.folder = SharedPath(spark, path)
        self._partition_by = partition_by
        self.folder.make_folder()
        names = [name for name in self.folder.child_names() if name[0] not in "_."]
        matches = [_LOAD_FOLDER.fullmatch(name) for name in names]
        if not all(matches):
            raise ValueError(
                f"cannot add to {path}, which holds files that are not loads"
            )
        self._loads = {match[1]: f"{self.folder}/{match[0]}" for match in matches}

    @property
    def load_count(self) -> int:
        return len(self._loads)

    @property
    def latest_load(self) -> str | None:
        return next(reversed(self._loads), None)

    def has_load(self, load_name: str) -> bool:
        return load_name in self._loads

    def append(self, rows: DataFrame, load_name: str) -> None:
        """Append ``rows``, cast to the table schema, unless the load already exists."""
        if self.has_load(load_name):
            return
        dir_name = f"load={self.load_count:09d}-{load_name}"
        if not _LOAD_FOLDER.fullmatch(dir_name):
            raise ValueError(
                f"a load name consists of letters, digits and . _ -, not {load_name!r}"
            )
        staging_dir = self.folder / f"_pending-{uuid.uuid4().hex}"
        load_dir = self.folder / dir_name
        columns = (F.col(field.name).cast(field.dataType) for field in self.schema)
        rows.select(*columns).write.parquet(
            str(staging_dir), partitionBy=self._partition_by or None
        )
        staging_dir.rename(load_dir)
        self._loads[load_name] = str(load_dir)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later loads are not visible in the result."""
        return self._read_folders([str(self.folder)])

    def read_load(self, load_name: str) -> DataFrame:
        return self._read_folders([self._loads[load_name]])

    def read_latest(self, num_loads: int = 1) -> DataFrame:
        """Return the rows of the ``num_loads`` most recent loads."""
        return self._read_folders(
            list(self._loads.values())[-num_loads:] or [str(self.folder)]
        )

    def _read_folders(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option(
            "basePath", str(self.folder)
        )
        return reader.parquet(*folders).select(*self.schema.names)


class KeyedTable:
    """A merge-on-read table with one current row per key.

    Upserts write only the given rows, and reads select the latest version of each key. A full
    snapshot is written every ``SNAPSHOT_EVERY`` loads, which limits how many loads a read merges.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._versions = AppendOnlyTable(spark, path, f"{schema}, version bigint")
        self._columns = self._versions.schema.names[:-1]
        self._keys = list(keys)

    def has_load(self, load_name: str) -> bool:
        return self._versions.has_load(load_name)

    def upsert(self, rows: DataFrame, load_name: str) -> None:
        """Upsert ``rows`` unless the load already exists. Keys must be unique within ``rows``."""
        version = self._versions.load_count
        changes = rows.select(
            *self._columns, F.lit(version).cast("bigint").alias("version")
        )
        if version and version % SNAPSHOT_EVERY == 0:
            changes = self._newest(self._since_snapshot().unionByName(changes))
        self._versions.append(changes, load_name)

    def add(self, increments: DataFrame, load_name: str) -> None:
        """Add ``increments`` to the stored values by key and upsert the new totals."""
        existing = self.read().withColumn("is_changed", F.lit(False))
        combined = existing.unionByName(
            increments.withColumn("is_changed", F.lit(True))
        )
        sums = (
            F.sum(name).alias(name) for name in self._columns if name not in self._keys
        )
        totals = combined.groupBy(*self._keys).agg(
            F.max("is_changed").alias("is_changed"), *sums
        )
        self.upsert(totals.filter("is_changed"), load_name)

    def read(self) -> DataFrame:
        rows = self._since_snapshot()
        current = rows if self._loads_since_snapshot() == 1 else self._newest(rows)
        return current.select(*self._columns)

    def _loads_since_snapshot(self) -> int:
        return (self._versions.load_count - 1) % SNAPSHOT_EVERY + 1

    def _since_snapshot(self) -> DataFrame:
        return self._versions.read_latest(self._loads_since_snapshot())

    def _newest(self, rows: DataFrame) -> DataFrame:
        value_cols = [name for name in rows.columns if name not in self._keys]
        return rows.groupBy(*self._keys).agg(
            *(F.max_by(c, "version").alias(c) for c in value_cols)
        )


class TripTable:
    """A trip table with generated ids. Accepts and returns trips with flattened coordinates.

    ``extra_columns`` declares additional columns, such as a trip's source record. They default
    to null for trips appended without them. Every load is partitioned by ``zone``, so the layout
    is the same whether or not the table has been spatially partitioned.
    """

    def __init__(self, spark: SparkSession, path: str, extra_columns: str = ""):
        self.spark = spark
        self.folder = SharedPath(spark, path)
        self._extra_columns = extra_columns
        self._successor = self.folder.parent / f"_next-{self.folder.name}"
        self._open()

    @property
    def is_new(self) -> bool:
        return not self._table.load_count

    def has_load(self, load_name: str) -> bool:
        return self._table.has_load(load_name)

    def start_from(self, trips: DataFrame) -> None:
        """Seed a new table with ``trips``, preserving their ids. No-op if the table has loads."""
        if self.is_new:
            self.append_with_ids(trips, INITIAL_LOAD)

    def append_with_ids(self, trips: DataFrame, load_name: str) -> None:
        """Append trips with their existing ids, which must not already be in the table."""
        self._table.append(self._as_stored(trips), load_name)
        self._last_id = None

    def append(self, trips: DataFrame, load_name: str) -> None:
        """Append trips with generated ids greater than any id in the table.

        The ids are derived from the ``serial`` column added by ``ordering.with_unique_ids``.
        """
        if self.has_load(load_name):
            return
        last_id = self._highest_id()
        observation = Observation()
        trips_with_ids = self._as_stored(trips).withColumn(
            "id", F.col("serial") + last_id + 1
        )
        self._table.append(
            trips_with_ids.observe(observation, F.max("id").alias("id")), load_name
        )
        self._last_id = observation.get["id"] or last_id

    def rewrite(self, trips: DataFrame | None) -> DataFrame:
        """Overwrite the table with ``trips``, or truncate it if ``None``, and return the old rows.

        The new table is fully staged before it is swapped in. Trips keep their ids, and previously
        assigned ids are never reused. Only the latest load name is preserved, since that is the
        load a stream may replay.
        """
        staging_dir = self.folder.parent / f"_pending-{uuid.uuid4().hex}"
        (staging_dir / f"{_LAST_ID_MARKER_PREFIX}{self._highest_id()}").make_folder()
        if trips is not None:
            staging_table = TripTable(self.spark, str(staging_dir), self._extra_columns)
            staging_table.append_with_ids(
                trips, self._table.latest_load or INITIAL_LOAD
            )
        staging_dir.rename(self._successor)
        archived_dir = self.folder.retire()
        self._open()
        return TripTable(self.spark, str(archived_dir), self._extra_columns).read()

    def truncate(self) -> None:
        self.rewrite(None)

    def read(self) -> DataFrame:
        return flatten_points(self.read_stored())

    def read_load(self, load_name: str) -> DataFrame:
        return flatten_points(self._table.read_load(load_name).drop("zone"))

    def read_stored(self) -> DataFrame:
        """Read the table with points as structs, matching the ``trips`` input table."""
        return self._table.read().drop("zone")

    def check_unique_ids(self) -> None:
        row_count, id_count = (
            self.read_stored().agg(F.count("*"), F.count_distinct("id")).first()
        )
        if row_count != id_count:
            raise RuntimeError(
                f"the trip table has {row_count} rows but {id_count} different ids"
            )

    def _open(self) -> None:
        """Open the table, first committing any fully staged rewrite."""
        if self._successor.exists():
            self.folder.retire()
            self._successor.rename(self.folder)
        schema = ", ".join(
            filter(None, [schemas.TRIPS, self._extra_columns, "zone int"])
        )
        self._table = AppendOnlyTable(self.spark, str(self.folder), schema, ["zone"])
        self._last_id: int | None = None

    def _as_stored(self, trips: DataFrame) -> DataFrame:
        nested = nest_points(trips)
        defaults = dict.fromkeys(self._table.schema.names) | {"zone": ANY_ZONE}
        missing_cols = defaults.keys() - nested.columns
        return nested.withColumns(
            {name: F.lit(defaults[name]) for name in missing_cols}
        )

    def _highest_id(self) -> int:
        if self._last_id is None:
            name_parts = (
                name.partition(_LAST_ID_MARKER_PREFIX)
                for name in self.folder.child_names()
            )
            ids = [
                0,
                *(int(marker_id) for head, _, marker_id in name_parts if not head),
            ]
            if not self.is_new:
                ids.append(self.read_stored().agg(F.max("id")).first()[0] or 0)
            self._last_id = max(ids)
        return self._last_id
