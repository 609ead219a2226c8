"""Jobs that ingest, replay, recover and publish queue messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph import schemas
from odograph.operators import ingest, publishing
from odograph.operators.ingest import FaultPolicy
from odograph.operators.loading import LandingTables, insert_new_trips, store_envelopes
from odograph.schemas import TRIP_VALUE_COLUMNS
from odograph.sources.responses import write_json_lines
from odograph.sources.scratch import resolve_output_folder, save
from odograph.sources.stored import AppendOnlyTable, TripTable, new_load_name
from odograph.sources.tables import read_envelopes, read_table, read_trips
from odograph.sources.text_files import resolve_envelope_folder

_KEYED_MESSAGE_SCHEMA = "message_key string, message_id string"


def flatten_envelope_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten envelopes into one row per record, with typed delivery metadata."""
    return ingest.flatten_records(read_table(spark, data_dir, "envelopes"))


def envelope_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each envelope's stored record count and the record that caused any rejection."""
    return ingest.summarise_envelope_outcomes(read_envelopes(spark, data_dir))


def ingest_envelopes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    load: str | None = None,
) -> DataFrame:
    """Append queued trips to the trip table; an invalid message drops or truncates its envelope.

    Returns the table. Rejected records are written to ``rejects`` with the reason.
    """
    landing = LandingTables.for_envelopes(
        spark, resolve_output_folder(spark, output_dir)
    )
    store_envelopes(
        landing, read_envelopes(spark, data_dir), FaultPolicy.ENVELOPE, load
    )
    return landing.trips.read().select("id", *TRIP_VALUE_COLUMNS)


def ingest_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    load: str | None = None,
) -> DataFrame:
    """Store all valid messages and quarantine invalid ones. Returns both, one row per record."""
    envelopes = read_envelopes(spark, data_dir)
    landing = LandingTables.for_envelopes(
        spark, resolve_output_folder(spark, output_dir)
    )
    load = store_envelopes(landing, envelopes, FaultPolicy.RECORD, load)
    landing.check_adds_up(
        load, envelopes.select(F.explode("records.message_id")).count()
    )
    all_records = landing.trips.read().unionByName(
        landing.rejects.read(), allowMissingColumns=True
    )
    return all_records.select(
        "envelope_id", "record_no", "reason", "body", *TRIP_VALUE_COLUMNS
    )


def append_with_new_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    load: str | None = None,
) -> DataFrame:
    """Assign new ids to queued trips and append them to a working copy of the trip table."""
    landing = LandingTables.for_envelopes(
        spark, resolve_output_folder(spark, output_dir)
    )
    landing.trips.start_from(read_trips(spark, data_dir))
    store_envelopes(
        landing, read_envelopes(spark, data_dir), FaultPolicy.ENVELOPE, load
    )
    landing.trips.check_unique_ids()
    old_id = F.when(F.col("envelope_id").isNull(), F.col("id")).alias("old_id")
    return landing.trips.read().select("id", old_id, *TRIP_VALUE_COLUMNS)


def recover_lost_messages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Recover valid messages dropped because of an invalid record in their envelope. Idempotent."""
    path = f"{resolve_output_folder(spark, output_dir)}/recovered_trips"
    table = TripTable(
        spark, path, f"{_KEYED_MESSAGE_SCHEMA}, envelope_id bigint, record_no int"
    )
    insert_new_trips(
        table,
        ingest.find_lost_messages(read_envelopes(spark, data_dir)),
        ["message_key"],
    )
    return table.read().select(
        "envelope_id", "record_no", "message_id", *TRIP_VALUE_COLUMNS
    )


def replay_envelope_files(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str | None = None,
    output_dir: str | None = None,
    load: str | None = None,
) -> DataFrame:
    """Replay a folder of saved envelope files through ingest, and return the trip table.

    Without ``files_dir``, the archive table ``envelope_files`` is unpacked and replayed. Malformed
    files and rejected records are written to ``rejects``.
    """
    folder = resolve_output_folder(spark, output_dir)
    load = load or new_load_name()
    source = resolve_envelope_folder(
        spark, data_dir, files_dir, unpack_to=f"{folder}/files/{load}"
    )
    landing = LandingTables.for_envelope_files(spark, folder)
    landing.store(
        ingest.validate_envelope_files(source.read_files(), FaultPolicy.ENVELOPE), load
    )
    return landing.trips.read().select("id", *TRIP_VALUE_COLUMNS)


def replay_only_new_messages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge saved envelope files into a table of queue messages and return the inserted rows.

    Malformed files and invalid records are written to ``rejects``. The merge is idempotent.
    """
    folder = resolve_output_folder(spark, output_dir)
    table = TripTable(
        spark, f"{folder}/messages", f"{_KEYED_MESSAGE_SCHEMA}, file_name string"
    )
    message_columns = [
        ingest.message_key().alias("message_key"),
        "message_id",
        *TRIP_VALUE_COLUMNS,
    ]

    delivered = ingest.validate_records(
        read_envelopes(spark, data_dir), FaultPolicy.RECORD, "message_id"
    )
    insert_new_trips(
        table, delivered.filter("accepted").select(*message_columns), ["message_key"]
    )

    files = read_table(spark, data_dir, "envelope_files", spread=True)
    records = save(ingest.validate_envelope_files(files, FaultPolicy.RECORD)).rows
    replayed = records.filter("accepted").select(*message_columns, "file_name")
    load = insert_new_trips(table, replayed, ["message_key"])

    schema = "file_name string, record_no int, reason string, body string"
    AppendOnlyTable(spark, f"{folder}/rejects", schema).append(
        records.dropna(subset="reason"), load
    )
    return table.read_load(load).select("message_id", "file_name", *TRIP_VALUE_COLUMNS)


def publish_trip_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_size: int = publishing.SEND_BATCH_MESSAGES,
    output_dir: str | None = None,
) -> DataFrame:
    """Export all trips as JSON message batches, then read back and return the decoded messages."""
    path = f"{resolve_output_folder(spark, output_dir)}/send_batches"
    trips = read_trips(spark, data_dir, spread=True)
    write_json_lines(publishing.send_batches(trips, batch_size), path)

    batches = spark.read.schema(publishing.SEND_BATCHES).json(path, mode="FAILFAST")
    body_schema = ", ".join(f"{key} string" for key in schemas.MESSAGE_KEYS)
    entries = batches.select("batch_no", F.inline("entries"))
    decoded = entries.withColumn("message", F.from_json("body", body_schema))
    return decoded.select("id", "batch_no", "entry_id", "message.*")


def publish_ingest_round_trip(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the trip table through the queue format into a new table, keeping all valid trips."""
    folder = resolve_output_folder(spark, output_dir)
    trips = read_trips(spark, data_dir, spread=True)
    write_json_lines(
        publishing.as_envelopes(publishing.send_batches(trips)), f"{folder}/envelopes"
    )

    envelopes = spark.read.schema(schemas.ENVELOPES).json(
        f"{folder}/envelopes", mode="FAILFAST"
    )
    landing = LandingTables.for_envelopes(spark, folder)
    landing.check_adds_up(
        store_envelopes(landing, envelopes, FaultPolicy.RECORD), trips.count()
    )
    return landing.trips.read().select("id", *TRIP_VALUE_COLUMNS)
