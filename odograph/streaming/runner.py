"""Run streaming queries with idempotent writes, so they can be stopped and resumed at any time.

Spark may replay the last micro-batch after a restart. Each batch is therefore passed to its handler
with a unique, stable load name, and the tables skip loads that are already committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from odograph.session import session_setting
from odograph.sources.scratch import scratch_scope
from odograph.sources.stored import KeyedTable

TRIGGER_INTERVAL = "1 second"

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], object],
    folder: str,
    continuous: bool,
    output_mode: str = "append",
) -> None:
    """Process all available input or, if ``continuous``, run until stopped.

    Progress and state are checkpointed in ``folder``. State is held in RocksDB, not on the heap.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id and batch numbering are both stable for the lifetime of the checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            batch_handler(batch_df, f"batch-{batch_id}-{query_id[:8]}")

    trigger = (
        {"processingTime": TRIGGER_INTERVAL} if continuous else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    with session_setting(
        stream_df.sparkSession, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
    ):
        query = writer.start(
            outputMode=output_mode, checkpointLocation=f"{folder}/checkpoint"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_upserts(
    aggregated_df: DataFrame, table: KeyedTable, folder: str, continuous: bool
) -> None:
    """Sync ``table`` with a streaming aggregate by upserting the rows changed in each batch."""

    def upsert_batch(batch_df: DataFrame, load_name: str) -> None:
        if table.has_load(load_name):
            # A replayed batch must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, load_name)

    run_stream(aggregated_df, upsert_batch, folder, continuous, output_mode="update")
