"""Write validated records: accepted ones as trips, rejected ones with their rejection reason."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from odograph.operators.ingest import FaultPolicy, validate_records
from odograph.operators.joins import find_new_rows
from odograph.operators.ordering import with_unique_ids
from odograph.sources.filesystem import SharedPath
from odograph.sources.scratch import scratch_scope
from odograph.sources.stored import AppendOnlyTable, TripTable, new_load_name

log = logging.getLogger(__name__)


class LandingTables:
    """The ``trips`` and ``rejects`` tables in a folder, created if they do not exist.

    The folder can serve as the data folder of any job that reads trips.

    ``lineage_schema`` declares the columns that record each row's source; both tables have them.
    ``raw_column`` names the column with the original text, which is kept for rejects only.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lineage_schema: str, raw_column: str
    ):
        self._spark = spark
        self._folder = folder
        self._trace = lineage_schema
        self._raw = raw_column
        self._open()

    @classmethod
    def for_envelopes(cls, spark: SparkSession, folder: str) -> LandingTables:
        return cls(
            spark,
            folder,
            "envelope_id bigint, record_no int, message_id string",
            "body",
        )

    @classmethod
    def for_envelope_files(cls, spark: SparkSession, folder: str) -> LandingTables:
        return cls(
            spark, folder, "file_name string, record_no int, message_id string", "body"
        )

    @classmethod
    def for_csv_files(cls, spark: SparkSession, folder: str) -> LandingTables:
        return cls(spark, folder, "file_name string", "line_text")

    def recreate(self) -> None:
        """Recreate both tables, retiring the old ones and their streaming checkpoint."""
        SharedPath(self._spark, f"{self._folder}/checkpoint").retire()
        for folder in (self.rejects.folder, self.trips.folder):
            if folder.child_names():
                folder.retire()
        self._open()

    def store(self, records: DataFrame, load_name: str) -> DataFrame:
        """Write one load to both tables. Idempotent: a retry writes only what is missing.

        The records are decoded once and returned materialised for reuse.
        """
        is_accepted = F.col("accepted")
        is_rejected = F.col("reason").isNotNull()
        observation = Observation()
        observed = records.withColumn(
            self._raw, F.when(is_rejected, F.col(self._raw))
        ).observe(
            observation,
            F.count_if(is_accepted).alias("accepted"),
            F.count_if(is_rejected).alias("rejected"),
        )
        saved = with_unique_ids(observed)
        self.trips.append(saved.filter(is_accepted), load_name)
        self.rejects.append(saved.filter(is_rejected), load_name)
        log.info("load %s of %s: %s", load_name, self._folder, observation.get)
        return saved

    def check_adds_up(self, load_name: str, expected: int) -> None:
        """Raise unless the load's row counts across both tables sum to ``expected``."""
        stored, rejected = (
            table.read_load(load_name).count() for table in (self.trips, self.rejects)
        )
        if stored + rejected != expected:
            raise RuntimeError(
                f"{stored} stored and {rejected} rejected, but {expected} came in"
            )

    def _open(self) -> None:
        self.trips = TripTable(
            self._spark, f"{self._folder}/trips.parquet", self._trace
        )
        rejects_schema = f"{self._trace}, reason string, {self._raw} string"
        self.rejects = AppendOnlyTable(
            self._spark, f"{self._folder}/rejects", rejects_schema
        )


def store_envelopes(
    landing: LandingTables,
    envelopes: DataFrame,
    policy: FaultPolicy,
    load_name: str | None = None,
) -> str:
    """Validate and store envelopes as one load, and return the load name."""
    load_name = load_name or new_load_name()
    with scratch_scope():
        landing.store(validate_records(envelopes, policy, "message_id"), load_name)
    return load_name


def insert_new_trips(table: TripTable, trips: DataFrame, keys: Sequence[str]) -> str:
    """Append one trip for each key not already in the table, and return the load name."""
    load_name = new_load_name()
    with scratch_scope():
        table.append(
            with_unique_ids(find_new_rows(trips, table.read(), keys)), load_name
        )
    return load_name
