"""Streaming ingestion of envelopes and CSV files. Each query owns the tables in its ``folder``."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.operators.ingest import (
    LOST_WITH_ENVELOPE,
    FaultPolicy,
    validate_lines,
    validate_records,
    validate_envelope_files,
    message_key,
)
from odograph.operators.loading import LandingTables
from odograph.operators.publishing import copy_to_database
from odograph.session import session_setting
from odograph.sources.database import DatabaseInbox
from odograph.sources.scratch import save
from odograph.sources.stored import AppendOnlyTable, new_load_name
from odograph.sources.text_files import EnvelopeFolder, limit_listing_parallelism
from odograph.streaming.runner import run_stream

log = logging.getLogger(__name__)

_FILE_LOG_INTERVAL = "spark.sql.streaming.fileSource.log.compactInterval"
# Each compaction of the file source log rewrites the names of all files processed so far.
_BATCHES_PER_COMPACTION = 200

_COUNT_COLUMNS = ("envelopes", "received", "stored", "faulty", "lost_valid")
_DELIVERY_STATUS_SCHEMA = ", ".join(
    ["delivery_date date", *(f"{name} bigint" for name in _COUNT_COLUMNS)]
)
_LOST_RECORDS_SCHEMA = (
    "envelope_id bigint, record_no int, message_id string, reason string, body string"
)
_FILE_STATUS_SCHEMA = """
    file_name string, stored bigint, rejected bigint,
    first_trip timestamp_ntz, last_trip timestamp_ntz
"""


@dataclass(frozen=True)
class IngestEvent:
    """A subscriber notification: a completed batch with its counts, end of stream or failure."""

    kind: Literal["batch", "ended", "failed"]
    load: str | None = None
    counts: Mapping[str, int] = field(default_factory=dict)
    error: Exception | None = None


Subscriber = Callable[[IngestEvent], None]


def log_event(event: IngestEvent) -> None:
    log.log(logging.ERROR if event.error else logging.INFO, "%s", event)


def ingest(
    envelopes: DataFrame, folder: str, policy: FaultPolicy, continuous: bool = False
) -> LandingTables:
    """Append trips from an envelope stream and store rejected records with their reasons."""
    landing = LandingTables.for_envelopes(envelopes.sparkSession, folder)
    run_stream(
        validate_records(envelopes, policy, "message_id"),
        landing.store,
        folder,
        continuous,
    )
    return landing


def ingest_files(
    source: EnvelopeFolder, folder: str, files_per_batch: int, continuous: bool = False
) -> LandingTables:
    """Ingest saved envelope files as in ``ingest``. New zero-byte files are reported at startup."""
    landing = LandingTables.for_envelope_files(source.spark, folder)
    new_empty_files = source.empty_files().join(
        landing.rejects.read(), "file_name", "anti"
    )
    if not new_empty_files.isEmpty():
        landing.store(
            validate_envelope_files(new_empty_files, FaultPolicy.ENVELOPE),
            new_load_name(),
        )
    records = validate_envelope_files(
        source.stream_files(files_per_batch), FaultPolicy.ENVELOPE
    )
    # Each micro-batch lists its files again, so these settings must stay active while streaming.
    with (
        limit_listing_parallelism(source.spark),
        session_setting(source.spark, _FILE_LOG_INTERVAL, _BATCHES_PER_COMPACTION),
    ):
        run_stream(records, landing.store, folder, continuous)
    return landing


def ingest_into_database(
    envelopes: DataFrame, table: DatabaseInbox, folder: str, continuous: bool = False
) -> None:
    """Write trips from an envelope stream to the database and rejected records to ``rejects``.

    A replayed batch inserts only the records that are not already in the database.
    """
    rejects = AppendOnlyTable(
        envelopes.sparkSession, f"{folder}/rejects", _LOST_RECORDS_SCHEMA
    )

    def write_batch(batch_df: DataFrame, load_name: str) -> None:
        records = save(
            batch_df.withColumn("body", F.when(~F.col("accepted"), F.col("body")))
        ).rows
        copy_to_database(records.filter("accepted"), table)
        rejects.append(records.filter("NOT accepted"), load_name)

    run_stream(
        validate_records(envelopes, FaultPolicy.ENVELOPE, "message_id"),
        write_batch,
        folder,
        continuous,
    )


def ingest_deduplicated(
    envelopes: DataFrame, folder: str, continuous: bool = False
) -> LandingTables:
    """Ingest envelopes under ``FaultPolicy.RECORD``, deduplicating redelivered messages.

    A message can be redelivered at any time, so its digest is kept in state indefinitely.
    """
    landing = LandingTables.for_envelopes(envelopes.sparkSession, folder)
    # Key invalid messages by envelope and record number so that every delivery is reported.
    record_key = F.concat_ws("/", "envelope_id", "record_no")
    dedup_key = F.when(F.col("accepted"), message_key()).otherwise(record_key)
    records = validate_records(envelopes, FaultPolicy.RECORD, "message_id").withColumns(
        {"identity": dedup_key, "body": F.when(~F.col("accepted"), F.col("body"))}
    )
    run_stream(records.dropDuplicates(["identity"]), landing.store, folder, continuous)
    return landing


def ingest_with_status(
    envelopes: DataFrame, folder: str, subscriber: Subscriber, continuous: bool = False
) -> DataFrame:
    """Ingest envelopes under ``FaultPolicy.ENVELOPE`` and return counts per delivery date.

    The subscriber is notified after each batch is written, and again if a restart replays it.
    """
    landing = LandingTables.for_envelopes(envelopes.sparkSession, folder)
    status_table = AppendOnlyTable(
        envelopes.sparkSession, f"{folder}/status", _DELIVERY_STATUS_SCHEMA
    )
    totals = [F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS]

    def write_and_notify(batch_df: DataFrame, load_name: str) -> None:
        status_table.append(
            _aggregate_delivery_status(landing.store(batch_df, load_name)), load_name
        )
        counts = status_table.read_load(load_name).agg(*totals).first()
        subscriber(IngestEvent("batch", load_name, counts.asDict()))

    records = validate_records(
        envelopes, FaultPolicy.ENVELOPE, "message_id", keep_empty=True
    )
    try:
        run_stream(records, write_and_notify, folder, continuous)
    except Exception as error:
        subscriber(IngestEvent("failed", error=error))
        raise
    subscriber(IngestEvent("ended"))
    return status_table.read().groupBy("delivery_date").agg(*totals)


def load_csv_files(
    lines: DataFrame, folder: str, continuous: bool = False
) -> DataFrame:
    """Append trips from a stream of CSV lines and return the status of each file."""
    landing = LandingTables.for_csv_files(lines.sparkSession, folder)
    status_table = AppendOnlyTable(
        lines.sparkSession, f"{folder}/status", _FILE_STATUS_SCHEMA
    )

    def write_batch(batch_df: DataFrame, load_name: str) -> None:
        status_table.append(
            _aggregate_file_status(
                _get_line_status(landing.store(batch_df, load_name))
            ),
            load_name,
        )

    run_stream(validate_lines(lines), write_batch, folder, continuous)
    return _aggregate_file_status(status_table.read())


def _aggregate_delivery_status(records: DataFrame) -> DataFrame:
    return records.groupBy(
        F.col("delivered_at").cast("date").alias("delivery_date")
    ).agg(
        F.count_if(F.zeroifnull("record_no") == 0).alias("envelopes"),
        F.count("record_no").alias("received"),
        F.count_if("accepted").alias("stored"),
        F.count("fault").alias("faulty"),
        F.count_if(F.col("reason") == LOST_WITH_ENVELOPE).alias("lost_valid"),
    )


def _get_line_status(lines: DataFrame) -> DataFrame:
    is_accepted = F.col("accepted")
    trip_time = F.when(is_accepted, F.col("datetime"))
    return lines.select(
        "file_name",
        is_accepted.cast("bigint").alias("stored"),
        (~is_accepted).cast("bigint").alias("rejected"),
        trip_time.alias("first_trip"),
        trip_time.alias("last_trip"),
    )


def _aggregate_file_status(status_df: DataFrame) -> DataFrame:
    return status_df.groupBy("file_name").agg(
        F.sum("stored").alias("stored"),
        F.sum("rejected").alias("rejected"),
        F.min("first_trip").alias("first_trip"),
        F.max("last_trip").alias("last_trip"),
    )
