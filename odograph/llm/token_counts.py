"""Exact token counting using a finite-state transducer and a prefix scan over chunk state maps.

Texts are split into chunks at arbitrary positions. Each chunk is independently reduced to a state
map: a function from the transducer's entry state to its exit state and the number of tokens
emitted. State maps compose associatively, so a prefix scan gives the running count at the end of
every chunk (Ladner and Fischer, 1980).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.llm.rows import (
    TEXT_KEY,
    collect_chunks,
    pack_documents,
    split_into_chunks,
)
from odograph.llm.tasks import WorkerCached, limit_arrow_batch_size, text_slices
from odograph.llm.transducer import START_STATE, CountingTransducer, State
from odograph.llm.vocabulary import Vocabulary

T = TypeVar("T")

# Chunks per text processed by the task that reads it. The rest are redistributed to other tasks.
MAX_LOCAL_CHUNKS = 32


class StateMap(NamedTuple):
    """The effect of a text segment on every possible entry state.

    Only the ``lead`` prefix depends on the entry state. After it, all runs have converged, emit
    ``emitted`` more tokens and end in ``exit``. If ``exit`` is None, ``lead`` is the whole segment.
    """

    lead: str
    exit: State | None = None
    emitted: int = 0


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    chunk_chars: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_bytes``, ``n_tokens`` and ``running_tokens`` of each input row.

    ``running_tokens`` holds the token count of the text if truncated after each chunk, which shows
    where to truncate it for a token budget. A special string counts as one token. Null and empty
    texts have no tokens, and texts of any length are counted in full. Null ids, duplicate ids and
    duplicate rows are all preserved. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    cached_transducer = WorkerCached(docs.sparkSession, CountingTransducer(vocabulary))

    def with_state_maps(df: DataFrame, condition: Column) -> DataFrame:
        df = df.withColumn("due", condition)
        return df.mapInArrow(
            partial(_map_chunks, cached_transducer), df.schema.toNullable()
        )

    chunks_df = pack_documents(docs, id_col, text_col).select(
        *TEXT_KEY,
        F.posexplode(split_into_chunks(F.col("text"), chunk_chars)).alias(
            "chunk_no", "lead"
        ),
    )
    unmapped_df = chunks_df.withColumns(
        {
            "n_bytes": F.octet_length("lead"),
            "exit": F.lit(None).cast("binary"),
            "emitted": F.lit(0),
        }
    )
    is_local = F.col("chunk_no") < MAX_LOCAL_CHUNKS
    rebalanced_df = with_state_maps(unmapped_df, is_local).hint(
        "rebalance", *TEXT_KEY, "chunk_no"
    )
    texts_df = collect_chunks(
        with_state_maps(rebalanced_df, ~is_local), "n_bytes", *StateMap._fields
    )
    counts_df = texts_df.mapInArrow(
        partial(_scan_texts, cached_transducer),
        "id long, n_bytes long, running_tokens array<long>",
    )
    n_tokens = F.element_at("running_tokens", -1).alias("n_tokens")
    return counts_df.select(
        F.col("id").alias(id_col), "n_bytes", n_tokens, "running_tokens"
    )


def build_state_maps(
    machine: CountingTransducer, chunks: Sequence[str]
) -> list[StateMap]:
    state_maps = [StateMap(chunk) for chunk in chunks]
    sync_lengths = enumerate(map(machine.synchronising_length, chunks))
    prefixes = {i: chunks[i][:length] for i, length in sync_lengths if length}
    sync_states = [
        machine.run(START_STATE, prefix[-2:])[0] for prefix in prefixes.values()
    ]
    suffixes = [chunks[i][len(prefix) :] for i, prefix in prefixes.items()]
    for i, result in zip(prefixes, machine.run_abreast(sync_states, suffixes)):
        state_maps[i] = StateMap(prefixes[i], *result)
    return state_maps


def compose(machine: CountingTransducer, first: StateMap, second: StateMap) -> StateMap:
    """Compose the state maps of two consecutive text segments."""
    if first.exit is None:
        return second._replace(lead=first.lead + second.lead)
    state, emitted = machine.run(first.exit, second.lead)
    return StateMap(
        first.lead, second.exit or state, first.emitted + emitted + second.emitted
    )


def prefix_scan(items: Sequence[T], combine: Callable[[T, T], T]) -> list[T]:
    """Compute an inclusive prefix scan in O(log n) rounds of independent pairwise operations."""
    if len(items) < 2:
        return list(items)
    scanned = list(items)
    scanned[1::2] = prefix_scan(list(map(combine, items[::2], items[1::2])), combine)
    scanned[2::2] = map(combine, scanned[1::2], items[2::2])
    return scanned


def _map_chunks(
    shared: WorkerCached[CountingTransducer], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        should_process = batch["due"].to_numpy(zero_copy_only=False)
        chunks = batch.filter(should_process)
        for row_slice in text_slices(chunks["lead"]):
            columns = chunks[row_slice].to_pydict()
            columns.update(
                zip(
                    StateMap._fields,
                    zip(*build_state_maps(shared.get(), columns["lead"])),
                )
            )
            yield pa.RecordBatch.from_pydict(columns, batch.schema)
        yield batch.filter(~should_process)


def _scan_texts(
    shared: WorkerCached[CountingTransducer], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        machine, byte_counts, running_counts = shared.get(), [], []
        for chunks in batch["chunks"].to_pylist():
            state_maps = [StateMap(c["lead"], c["exit"], c["emitted"]) for c in chunks]
            state_maps[0] = compose(machine, StateMap("", START_STATE), state_maps[0])
            prefixes = prefix_scan(state_maps, partial(compose, machine))
            running_counts.append(
                [prefix.emitted + machine.finish(prefix.exit) for prefix in prefixes]
            )
            byte_counts.append(sum(chunk["n_bytes"] for chunk in chunks))
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_bytes": byte_counts,
                "running_tokens": running_counts,
            }
        )
