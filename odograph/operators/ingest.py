"""Validate messages and CSV lines for ingestion as trips.

Envelopes are rows with a ``records`` array whose elements have a ``body``; their other columns are
passed through. Each envelope is validated within its own row, so validation needs no shuffle, works
in both batch and streaming queries, and does not depend on how envelopes are batched.
"""

from __future__ import annotations

from enum import StrEnum
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.csv_lines import is_empty_or_header, judge_line
from odograph.functions.logic import first_true_name
from odograph.functions.messages import (
    SCHEMA_ERRORS,
    judge_message,
    parse_saved_records,
    sent_time,
    parse_unsigned_int,
)
from odograph.schemas import TRIP_VALUE_COLUMNS

CHUNK_RECORDS = 500
LOST_WITH_ENVELOPE = "lost_with_envelope"
BROKEN_FILE = "broken_file"


class FaultPolicy(StrEnum):
    """Controls which records are rejected when a message is invalid.

    ``RECORD`` rejects only the invalid record. Under ``ENVELOPE``, a schema error rejects the whole
    envelope, and an invalid point or timestamp rejects its chunk of ``CHUNK_RECORDS`` records and
    all later chunks.
    """

    ENVELOPE = "envelope"
    RECORD = "record"


def flatten_records(envelopes: DataFrame) -> DataFrame:
    """Explode envelopes to one row per record, with its position and typed delivery attributes."""
    records = envelopes.select(
        "envelope_id", F.posexplode("records").alias("record_no", "record")
    )
    attributes = F.col("record.attributes")
    receive_count = parse_unsigned_int(
        attributes["approximate_receive_count"], max_digits=9
    )
    return records.select(
        "envelope_id",
        "record_no",
        "record.message_id",
        attributes["sender_id"].alias("sender_id"),
        receive_count.cast("int").alias("receive_count"),
        sent_time(attributes["sent_timestamp"]).alias("sent_at"),
        "record.body",
    )


def validate_records(
    envelopes: DataFrame,
    policy: FaultPolicy,
    *extra_fields: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Return one row per record with its ``record_no``, ``body``, trip values and validation result.

    ``fault`` is the record's own validation error. If the record is not ``accepted``, ``reason`` is
    that error, or ``LOST_WITH_ENVELOPE`` if it has none. ``extra_fields`` are paths of additional
    record fields to keep, such as ``attributes.sender_id``. With ``keep_empty``, an empty envelope
    yields one row in which ``record_no`` and ``reason`` are null and ``accepted`` is false.
    """
    passthrough_columns = [name for name in envelopes.columns if name != "records"]
    # Project the required fields first so that nested column pruning applies to the scan.
    projected = envelopes.select(
        *passthrough_columns, *(f"records.{path}" for path in ("body", *extra_fields))
    )
    record_fields = projected.columns[len(passthrough_columns) :]
    exploded_record = F.posexplode_outer(
        F.arrays_zip("verdicts", *record_fields)
    ).alias("record_no", "record")
    records = _validate_bodies(projected).select(
        *passthrough_columns, "stored", exploded_record
    )

    record_no = F.col("record_no")
    fault = F.col("record.verdicts.fault")
    is_record = record_no.isNotNull()
    is_accepted = (
        fault.isNull()
        if FaultPolicy(policy) is FaultPolicy.RECORD
        else record_no < F.col("stored")
    )
    return (records if keep_empty else records.filter(is_record)).select(
        *passthrough_columns,
        "record_no",
        *(f"record.{name}" for name in record_fields),
        "record.verdicts.*",
        (is_record & is_accepted).alias("accepted"),
        F.when(
            is_record & ~is_accepted, F.coalesce(fault, F.lit(LOST_WITH_ENVELOPE))
        ).alias("reason"),
    )


def validate_envelope_files(files: DataFrame, policy: FaultPolicy) -> DataFrame:
    """Parse rows of ``file_name`` and ``file_text`` as envelopes and apply ``validate_records``.

    A file that cannot be parsed as an envelope yields one row with the reason ``BROKEN_FILE``.
    """
    parsed = files.select(
        "file_name", parse_saved_records(F.col("file_text")).alias("records")
    )
    envelopes = parsed.withColumn("is_broken", F.isnull("records"))
    records = validate_records(envelopes, policy, "message_id", keep_empty=True)
    reason = F.when(F.col("is_broken"), BROKEN_FILE).otherwise(F.col("reason"))
    return records.withColumn("reason", reason).drop("is_broken")


def summarise_envelope_outcomes(envelopes: DataFrame) -> DataFrame:
    """Summarise each envelope's outcome under ``FaultPolicy.ENVELOPE``.

    Includes the number of records stored and the record that caused any rejection.
    """
    received = F.col("received")
    stored = F.col("stored")
    outcomes = {
        "empty": received == 0,
        "complete": stored == received,
        "dropped": stored == 0,
        "truncated": F.lit(True),
    }
    return _validate_bodies(envelopes.select("envelope_id", "records.body")).select(
        "envelope_id",
        "received",
        "stored",
        first_true_name(outcomes).alias("outcome"),
        "cause_no",
        F.get("verdicts.fault", "cause_no").alias("cause"),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into trip values, ``accepted`` and ``reason``.

    Empty lines and headers are skipped.
    """
    # The generator blocks predicate pushdown, so later filters cannot make Catalyst reparse a line.
    validated = lines.filter(~is_empty_or_header(F.col("line_text"))).select(
        "*", _line_validation_result()
    )
    return validated.withColumn("accepted", F.isnull("fault")).withColumnRenamed(
        "fault", "reason"
    )


def message_key() -> Column:
    """Return a deduplication key: the SHA-256 digest of ``message_id`` and ``body``."""
    key_json = F.to_json(F.struct("message_id", "body"))
    return F.sha2(key_json, 256)


def find_lost_messages(envelopes: DataFrame) -> DataFrame:
    """Return the first delivery of each valid message that ``FaultPolicy.ENVELOPE`` never stores."""
    valid_records = validate_records(
        envelopes, FaultPolicy.ENVELOPE, "message_id"
    ).filter(F.isnull("fault"))
    messages = valid_records.groupBy(message_key().alias("message_key")).agg(
        F.bool_or("accepted").alias("stored"),
        F.min(
            F.struct("envelope_id", "record_no", "message_id", *TRIP_VALUE_COLUMNS)
        ).alias("first"),
    )
    return messages.filter(~F.col("stored")).select("message_key", "first.*")


def _validate_bodies(envelopes: DataFrame) -> DataFrame:
    """Validate the ``body`` array, adding ``verdicts`` and the ``FaultPolicy.ENVELOPE`` outcome."""
    faults = F.col("verdicts.fault")
    first_schema_fault = _first_true_index(
        F.transform(faults, lambda f: f.isin(*SCHEMA_ERRORS))
    )
    first_fault = _first_true_index(F.transform(faults, F.isnotnull))
    received = F.zeroifnull(F.array_size("verdicts"))
    stored = F.when(first_schema_fault.isNotNull(), 0).otherwise(
        F.coalesce(first_fault - first_fault % CHUNK_RECORDS, received)
    )
    cause_no = F.coalesce(first_schema_fault, first_fault)
    validated = envelopes.withColumn("verdicts", _record_validation_results())
    return validated.withColumns(
        {"received": received, "stored": stored, "cause_no": cause_no}
    )


def _first_true_index(flags: Column) -> Column:
    return (F.nullifzero(F.array_position(flags, True)) - 1).cast("int")


@cache
def _record_validation_results() -> Column:
    return F.transform("body", judge_message)


@cache
def _line_validation_result() -> Column:
    return F.inline(F.array(judge_line(F.col("line_text"))))
