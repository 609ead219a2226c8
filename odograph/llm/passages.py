"""Partition a corpus into bounded-size shards so that identical windows are co-located.

Each window is keyed by its anchor, or minimizer: the minimum hash of the n-grams it contains, which
identical windows share (Roberts et al., 2004). Consecutive windows with the same anchor form a
passage. A passage whose anchor is unique cannot have a duplicate, so its text is never shuffled.
The remaining passages are deduplicated, and a per-shard index determines which windows match.

An anchor with too many distinct passages, such as one at the edge of common boilerplate, would
skew its shard. Those passages are split recursively using longer n-grams, up to the full window
size, at which point each anchor has a single passage. No window is dropped in the process.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from odograph.llm.ragged import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_starts,
)
from odograph.llm.rows import TEXT_KEY, join_results
from odograph.llm.tasks import (
    repartition_without_coalescing,
    text_slices,
    rebatch_by_group,
)
from odograph.operators.joins import lookup_join
from odograph.sources.scratch import Checkpoint, save

MAX_PASSAGES_PER_ANCHOR = 2048

_BLOCK_SIZE = 2**17
_HASH_BASE = 0x9E3779B97F4A7C15
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


class Shard(NamedTuple):
    """Distinct passages, each with the id of a document containing it and its occurrence count."""

    passages: pa.Array
    holders: np.ndarray
    copies: np.ndarray


@dataclass(frozen=True)
class Matcher:
    """Window size and callbacks for encoding texts and searching shards.

    ``symbols`` encodes texts as a flat integer array with offsets. ``excerpts`` extracts symbol
    ranges from one text. ``search`` returns a mask of the shard positions where a matching window
    starts, along with the passage lengths. Set ``ordered`` if matches depend on the document id:
    each passage is then searched once for its first document and once for all later ones.
    """

    window: int
    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    excerpts: Callable[[bytes, Sequence[slice]], list[bytes]]
    search: Callable[[Shard, int], tuple[np.ndarray, np.ndarray]]
    shard_passages: int
    ordered: bool


def with_matched_spans(texts: DataFrame, matcher: Matcher) -> DataFrame:
    """Add a ``spans`` column to packed documents: the maximal ranges covered by matching windows.

    Documents with a null id are excluded from matching.
    """
    if matcher.window < 1:
        raise ValueError("a window holds at least one symbol")
    valid_texts = texts.filter(F.isnotnull("id")).select(
        *TEXT_KEY,
        F.lit(1).cast("long").alias("copies"),
        F.col("text").cast("binary").alias("data"),
    )
    matches = _find_matched_spans(
        valid_texts, matcher, grams_per_window=math.ceil(matcher.window * 5 / 6)
    )
    return join_results(texts, matches).withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def extract_gaps(
    spans: Column, length: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``slice_fn(one-based start, size)`` to each gap before, between and after the spans."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], length)
    return F.zip_with(starts, ends, lambda start, end: slice_fn(start + 1, end - start))


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def _find_matched_spans(
    texts: DataFrame, matcher: Matcher, grams_per_window: int
) -> Checkpoint:
    all_occurrences = save(
        texts.mapInArrow(
            partial(_split_into_passages, matcher, grams_per_window),
            "id long, text_hash long, copies long, start int, length int,"
            " anchor long, digest long, recurs boolean",
        )
    )
    frequency = F.sum(F.col("copies") + F.col("recurs").cast("long"))
    shared_anchors = (
        all_occurrences.rows.groupBy("anchor")
        .agg(frequency.alias("uses"))
        .filter("uses > 1")
    )
    occurrences = save(
        lookup_join(
            all_occurrences.rows, shared_anchors.select("anchor"), ["anchor"], "semi"
        )
    )
    all_occurrences.free()

    passages = _distinct_passages(occurrences.rows, texts, matcher)
    passage_counts = passages.rows.groupBy("anchor").count()
    is_skewed = (F.col("count") > MAX_PASSAGES_PER_ANCHOR) & F.lit(grams_per_window > 1)
    skewed_anchors = save(passage_counts.filter(is_skewed).select("anchor"))
    shards = repartition_without_coalescing(
        lookup_join(passages.rows, skewed_anchors, ["anchor"], "anti"), "anchor"
    )
    schema = f"anchor long, text_hash long, id long, after long, spans {_SPANS_SCHEMA}"
    matches = shards.sortWithinPartitions("anchor").mapInArrow(
        partial(_search_shards, matcher), schema
    )
    if skewed_anchors.count:
        skewed_passages = lookup_join(passages.rows, skewed_anchors, ["anchor"], "semi")
        next_grams_per_window = (
            math.isqrt(grams_per_window) if grams_per_window > 20 else 1
        )
        skewed_matches = _find_matched_spans(
            skewed_passages.select(*texts.columns), matcher, next_grams_per_window
        )
        matches = matches.unionByName(
            skewed_passages.drop("copies", "data").join(skewed_matches.rows, TEXT_KEY)
        )

    passage_matches = matches.withColumnsRenamed(
        {"text_hash": "digest", "id": "holder"}
    )
    hits = lookup_join(occurrences.rows, passage_matches, ["anchor", "digest"])
    if matcher.ordered:
        hits = hits.filter(
            F.coalesce(F.col("id") > F.col("after"), F.col("id") == F.col("holder"))
        )
    text_spans = F.transform("spans", lambda span: _shift_span(span, F.col("start")))
    spans = F.arrow_udf(_merge_spans, _SPANS_SCHEMA)(
        F.flatten(F.collect_set(text_spans))
    ).alias("spans")
    result = save(hits.groupBy(*TEXT_KEY).agg(spans))
    occurrences.free()
    passages.free()
    return result


def _shift_span(span: Column, offset: Column) -> Column:
    return F.struct(
        *((span[bound] + offset).alias(bound) for bound in ("start", "end"))
    )


def _distinct_passages(
    occurrences: DataFrame, texts: DataFrame, matcher: Matcher
) -> Checkpoint:
    """Read each distinct passage from its first occurrence, as a separate text with its ``anchor``.

    A row with a non-null ``after`` represents the containing documents whose id exceeds that value.
    """
    deduplicated = occurrences.groupBy("anchor", "digest").agg(
        F.min(F.struct(*TEXT_KEY, "start", "length")).alias("first"),
        F.max("id").alias("last_id"),
        F.sum("copies").alias("copies"),
    )
    request = F.struct(
        "anchor", "digest", "last_id", "copies", "first.start", "first.length"
    )
    by_source = deduplicated.groupBy("first.id", "first.text_hash")
    requests = by_source.agg(F.collect_list(request).alias("wanted"))
    sources = join_results(texts, save(requests)).filter(F.isnotnull("wanted"))
    passages = sources.select("id", "data", "wanted").mapInArrow(
        partial(_read_passages, matcher),
        "anchor long, text_hash long, last_id long, copies long, first_id long, data binary",
    )

    first_doc = F.struct(
        F.col("first_id").alias("id"), F.lit(None).cast("long").alias("after")
    )
    later_docs = F.struct(
        F.col("last_id").alias("id"), F.col("first_id").alias("after")
    )
    has_later_docs = F.lit(matcher.ordered) & (F.col("last_id") > F.col("first_id"))
    doc_refs = F.when(has_later_docs, F.array(first_doc, later_docs)).otherwise(
        F.array(first_doc)
    )
    # Deduplicate, since duplicate input rows emit the same passages.
    return save(
        passages.distinct().select(
            "anchor", "text_hash", "copies", "data", F.inline(doc_refs)
        )
    )


def _split_into_passages(
    matcher: Matcher, grams_per_window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    window = matcher.window
    hasher = _NgramHasher(window - grams_per_window + 1, _BLOCK_SIZE + window)
    for batch in batches:
        for rows in text_slices(batch["data"]):
            symbols, offsets = matcher.symbols(batch["data"][rows])
            for block_start in range(0, len(symbols) - window + 1, _BLOCK_SIZE):
                block = symbols[block_start : block_start + _BLOCK_SIZE + window - 1]
                text_idx, columns = _split_block(
                    block, offsets - block_start, hasher, window
                )
                sources = {
                    name: batch[name][rows].take(text_idx)
                    for name in (*TEXT_KEY, "copies")
                }
                yield pa.record_batch(sources | columns)


def _split_block(
    symbols: np.ndarray, offsets: np.ndarray, hasher: _NgramHasher, window: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Split a block of concatenated texts into passages; return their text indices and columns."""
    ngram_hashes = hasher(symbols)
    grams_per_window = window - hasher.size + 1
    anchors = _sliding_min(ngram_hashes, grams_per_window)

    text_bounds = np.concatenate([offsets, offsets - window + 1]).clip(0, len(anchors))
    bounds = np.union1d(run_starts(anchors), text_bounds)
    # Periodic text can keep the same anchor indefinitely, so split long runs further.
    num_chunks = -(-np.diff(bounds) // grams_per_window)
    starts = (
        bounds[:-1].repeat(num_chunks) + concat_ranges(0, num_chunks) * grams_per_window
    )
    ends = np.append(starts[1:], len(anchors)) + window - 1

    # An anchor occurs twice in a passage if it is still the minimum after leaving the window.
    anchor_repeats = np.append((ngram_hashes[: len(anchors) - 1] == anchors[1:]), False)
    anchor_repeats = np.logical_or.reduceat(anchor_repeats, starts)

    text_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = ends <= offsets[text_idx + 1]
    starts, ends, text_idx = starts[in_bounds], ends[in_bounds], text_idx[in_bounds]
    digests = [
        xxh3_64_intdigest(symbols[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
    ]
    return text_idx, {
        "start": (starts - offsets[text_idx]).astype(np.int32),
        "length": (ends - starts).astype(np.int32),
        "anchor": anchors[starts].view(np.int64),
        "digest": np.array(digests, dtype=np.uint64).view(np.int64),
        "recurs": anchor_repeats[in_bounds],
    }


class _NgramHasher:
    """Polynomial rolling hash, modulo 2**64, over n-grams of ``size`` symbols."""

    def __init__(self, size: int, max_symbols: int):
        self.size = size
        self._powers = np.cumprod(np.full(max_symbols, _HASH_BASE, dtype=np.uint64))
        self._inverses = np.cumprod(
            np.full(max_symbols, pow(_HASH_BASE, -1, 2**64), dtype=np.uint64)
        )

    def __call__(self, symbols: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumulative_sum(
            symbols * self._powers[: len(symbols)], include_initial=True
        )
        ngram_sums = prefix_sums[self.size :] - prefix_sums[: -self.size]
        return ngram_sums * self._inverses[: len(ngram_sums)] * np.uint64(_HASH_BASE)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _read_passages(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch["data"]):
            texts = batch[rows]
            *columns, starts, lengths = texts["wanted"].flatten().flatten()
            counts = texts["wanted"].value_lengths().to_numpy()
            slices = [
                slice(start, start + n)
                for start, n in zip(starts.to_pylist(), lengths.to_pylist())
            ]
            data = [
                passage
                for text, start, count in zip(
                    texts["data"].to_pylist(), lengths_to_offsets(counts), counts
                )
                for passage in matcher.excerpts(text, slices[start : start + count])
            ]
            yield pa.record_batch(
                [
                    *columns,
                    texts["id"].take(lengths_to_segment_ids(counts)),
                    pa.array(data, pa.binary()),
                ],
                names=["anchor", "text_hash", "last_id", "copies", "first_id", "data"],
            )


def _search_shards(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in rebatch_by_group(batches, "anchor", matcher.shard_passages):
        shard = Shard(rows["data"], rows["id"].to_numpy(), rows["copies"].to_numpy())
        is_match, lengths = matcher.search(shard, matcher.window)
        passage_idx = lengths_to_segment_ids(lengths)[is_match]
        starts = concat_ranges(0, lengths)[is_match]
        spans = _build_span_lists(
            len(rows), passage_idx, starts, starts + matcher.window
        )
        result = rows.select(["anchor", "text_hash", "id", "after"]).append_column(
            "spans", spans
        )
        yield result.filter(spans.value_lengths().to_numpy() > 0)


def _merge_spans(lists: pa.Array) -> pa.Array:
    starts, ends = (column.to_numpy() for column in lists.flatten().flatten())
    row_idx = lengths_to_segment_ids(lists.value_lengths().fill_null(0).to_numpy())
    order = np.lexsort([starts, row_idx])
    return _build_span_lists(len(lists), row_idx, starts[order], ends[order])


def _build_span_lists(
    count: int, row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent spans into one list for each of ``count`` rows.

    Spans must be sorted by row index and start.
    """
    running_max_end = np.maximum.accumulate((row_idx << 32) + ends)
    first_idx = np.flatnonzero(
        (row_idx << 32) + starts > np.append(-1, running_max_end)[:-1]
    )
    bounds = starts[first_idx], np.maximum.reduceat(ends, first_idx)
    spans = pa.StructArray.from_arrays(
        [b.astype(np.int32) for b in bounds], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_idx[first_idx], minlength=count)), spans
    )
