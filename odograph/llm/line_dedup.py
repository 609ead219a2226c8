"""Near-duplicate line removal using an exact set-similarity join.

Each line's words are sorted by ascending frequency. Two similar lines must then share a word in a
short prefix (prefix filter), have similar lengths (length filter), and have enough words left after
the shared one (positional filter); see Xiao et al., 2008. The filters run on compact postings, and
only lines that pass are read again to verify their Jaccard similarity. Lines with identical word
sets are deduplicated first, and candidate pairs are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from odograph.llm.ragged import (
    Words,
    partition_by_weight,
    union_components,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_starts,
    split_words,
)
from odograph.llm.rows import TEXT_KEY, pack_documents, unpack_rows, join_results
from odograph.llm.tasks import (
    WorkerCached,
    repartition_without_coalescing,
    limit_arrow_batch_size,
    text_slices,
    rebatch_by_group,
)
from odograph.operators.joins import lookup_join
from odograph.sources.scratch import Checkpoint, save

# Number of hash buckets for word counts. Collisions are safe: any word order gives the same result.
WORD_COUNT_BUCKETS = 2**20
# A word more frequent than this is a hot key that could skew a bucket, so its postings are salted
# across all buckets and its lines are compared in strips (subgroups of about STRIP_LINES lines).
POSTINGS_PER_BUCKET = 250_000
STRIP_LINES = 1024

_LINE_KEY = [*TEXT_KEY, "line_no"]
_WORD_SET_KEY = ["digest", "check"]
# One posting per word in a line's prefix. Each word of the line flips one bit of its signature
# (``low`` and ``high``), so the Hamming distance is a lower bound on the number of differing words.
_POSTING_DTYPE = np.dtype(
    [(name, "i4") for name in ("word", "size", "place")]
    + [(name, "i8") for name in ("low", "high", "digest")]
)
_LINE_STATS_SCHEMA = pa.schema(
    dict.fromkeys([*_LINE_KEY, *_WORD_SET_KEY, "block"], pa.int64())
    | {"counts": pa.binary()}
)
_COUNTER_BLOCKS = 256
_PAIRS_PER_BATCH = 2**17
_EPSILON = 1e-9


def remove_similar_lines(
    docs: DataFrame,
    *,
    min_jaccard: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove near-duplicate lines, adding or replacing ``removed_lines`` and ``kept_text``.

    A line is removed if its set of lowercased words has a Jaccard similarity of at least
    ``min_jaccard`` with any earlier line, even one that is itself removed. Lines are ordered by
    document id, then by zero-based line number. Text is split into lines on line feeds and into
    words on ASCII whitespace.

    Lines without words are always kept, and null text stays null. Texts and lines are never
    truncated. Duplicate rows count as one document and get the same result; different texts with
    the same id are ordered by hash. Rows with a null id are not compared and keep all their lines.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    limit_arrow_batch_size(docs.sparkSession)
    packed = pack_documents(docs, id_col, text_col).withColumn(
        "lines", F.split("text", "\n")
    )
    removals = _find_lines_to_remove(
        packed.where(F.isnotnull("id")).drop("row"), min_jaccard
    )

    removed_line_nos = F.coalesce("removed", F.array())
    kept_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), removed_line_nos
    )
    kept_text = F.array_join(
        F.transform(kept_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    return unpack_rows(
        join_results(packed, removals),
        removed_lines=removed_line_nos,
        kept_text=F.when(F.isnull("removed"), F.col("row")[text_col]).otherwise(
            kept_text
        ),
    )


class _JoinContext(NamedTuple):
    """Parameters and word counts shared by all tasks of a similarity join."""

    min_jaccard: float
    word_counts: np.ndarray
    buckets: int

    def count_of(self, words: np.ndarray) -> np.ndarray:
        return self.word_counts[words.astype(np.int32) % len(self.word_counts)]


def _find_lines_to_remove(texts: DataFrame, min_jaccard: float) -> Checkpoint:
    """Return the ``TEXT_KEY`` and ``removed`` line numbers of each text with duplicate lines."""
    line_stats = save(
        texts.select(*TEXT_KEY, "text").mapInArrow(
            _compute_line_stats, from_arrow_schema(_LINE_STATS_SCHEMA)
        )
    )
    lines = line_stats.rows.where(F.isnotnull("digest")).select(
        *_LINE_KEY, *_WORD_SET_KEY
    )
    candidates = save(
        _find_candidate_groups(
            texts.select("text"), _collect_word_counts(line_stats.rows), min_jaccard
        )
    )

    # Only the first occurrence of a word set can be another line's earliest match.
    duplicate_digests = (
        lines.groupBy("digest").count().where("count > 1").select("digest")
    )
    relevant_digests = duplicate_digests.union(
        candidates.rows.select("digest")
    ).distinct()
    occurrences = save(lookup_join(lines, relevant_digests, ["digest"], "semi"))
    first_seen = save(
        occurrences.rows.groupBy(*_WORD_SET_KEY).agg(
            F.min(F.struct(*_LINE_KEY)).alias("first")
        )
    )
    lines_to_read = first_seen.rows.join(
        candidates.rows.select("digest").distinct(), "digest", "semi"
    )
    candidate_lines = save(
        _read_lines(texts, lines_to_read).join(candidates.rows, "digest")
    )
    matched = _find_duplicate_word_sets(candidate_lines.rows, min_jaccard).withColumn(
        "matched", F.lit(True)
    )

    annotated = lookup_join(
        occurrences.rows,
        first_seen.rows.join(matched, _WORD_SET_KEY, "left"),
        _WORD_SET_KEY,
    )
    duplicates = annotated.where(
        F.isnotnull("matched") | (F.struct(*_LINE_KEY) != F.col("first"))
    )
    removed_line_nos = F.sort_array(F.collect_set("line_no")).alias("removed")
    result = save(duplicates.groupBy(*TEXT_KEY).agg(removed_line_nos))
    for checkpoint in (
        line_stats,
        candidates,
        occurrences,
        first_seen,
        candidate_lines,
    ):
        checkpoint.free()
    return result


def _collect_word_counts(line_stats: DataFrame) -> np.ndarray:
    partial_counts = line_stats.where(F.isnotnull("block")).select("block", "counts")
    blocks = (
        partial_counts.groupBy("block")
        .applyInArrow(_sum_word_counts, partial_counts.schema)
        .collect()
    )
    counts = np.zeros(
        (_COUNTER_BLOCKS, WORD_COUNT_BUCKETS // _COUNTER_BLOCKS), dtype=np.float32
    )
    for block in blocks:
        counts[block.block] = np.frombuffer(block.counts, np.float32)
    return counts.ravel()


def _find_candidate_groups(
    texts: DataFrame, counts: np.ndarray, min_jaccard: float
) -> DataFrame:
    """Assign candidate postings to a ``group`` so that any two similar lines share a group."""
    estimated_postings = counts.sum(dtype=float) * (1.05 - min_jaccard)
    num_buckets = max(1, math.ceil(estimated_postings / POSTINGS_PER_BUCKET))
    shared = WorkerCached(
        texts.sparkSession, _JoinContext(min_jaccard, counts, num_buckets)
    )
    postings = texts.mapInArrow(
        partial(_emit_prefix_postings, shared), "bucket long, postings binary"
    )
    candidates = (
        repartition_without_coalescing(postings, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _group_candidate_postings(shared.get(), bucket),
            "group long, size int, place int, low long, high long, digest long",
        )
    )
    per_line = candidates.groupBy("group", "digest", "size", "low", "high")
    return per_line.agg(F.min("place").alias("place"))


def _read_lines(texts: DataFrame, lines_to_read: DataFrame) -> DataFrame:
    """Read the ``line`` at each ``first`` position in ``lines_to_read``."""
    requests = lines_to_read.groupBy("first.id", "first.text_hash").agg(
        F.collect_list(F.struct("first.line_no", *_WORD_SET_KEY)).alias("wanted")
    )
    sources = join_results(texts.drop("lines"), save(requests)).where(
        F.isnotnull("wanted")
    )
    exploded = sources.withColumn("lines", F.split("text", "\n")).select(
        "*", F.inline("wanted")
    )
    line = F.col("lines")[F.col("line_no")].alias("line")
    return exploded.select(*_LINE_KEY, *_WORD_SET_KEY, line).distinct()


def _find_duplicate_word_sets(
    candidate_lines: DataFrame, min_jaccard: float
) -> DataFrame:
    """Return the word sets that match an earlier line in any of their candidate groups.

    Large groups are hash-partitioned into strips. In a cluster of near-duplicates almost every line
    matches within its own strip, so only unmatched lines are replicated to the other strips.
    """

    def find_matches(df: DataFrame) -> DataFrame:
        tiles = repartition_without_coalescing(
            df.withColumn("tile", F.xxhash64("group", "strip")), "tile"
        )
        verify = partial(_verify_candidates, min_jaccard)
        return tiles.sortWithinPartitions("tile").mapInArrow(
            verify, "digest long, check long"
        )

    strip_counts = candidate_lines.groupBy("group").agg(
        F.ceil(F.count("*") / STRIP_LINES).alias("strips")
    )
    large_groups = save(strip_counts.where("strips > 1"))
    with_strips = lookup_join(
        candidate_lines, large_groups, ["group"], "left"
    ).withColumns(
        {"strip": F.pmod("check", F.coalesce("strips", F.lit(1))), "asks": F.lit(True)}
    )
    matched = save(
        find_matches(with_strips.withColumn("answers", F.lit(True))).distinct()
    )
    if not large_groups.count:
        return matched.rows

    large_group_lines = with_strips.where(F.isnotnull("strips"))
    other_strips = F.explode(
        F.array_remove(F.sequence(F.lit(0), F.col("strips") - 1), F.col("strip"))
    )
    probes = lookup_join(large_group_lines, matched, _WORD_SET_KEY, "anti").withColumn(
        "strip", other_strips
    )
    cross_strip = probes.unionByName(large_group_lines.withColumn("asks", F.lit(False)))
    return matched.rows.union(
        find_matches(cross_strip.withColumn("answers", ~F.col("asks"))).distinct()
    )


def _tokenize_lines(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the lowercased words of each line and the number of lines in each text."""
    lines = pc.split_pattern(pc.utf8_lower(texts), "\n")
    return split_words(lines.flatten()), lines.value_lengths().to_numpy()


def _build_word_sets(
    words: Words, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each line's sorted distinct word ranks, start offset and line index.

    Lines without words are omitted.
    """
    keys = np.sort(lengths_to_segment_ids(words.per_text) << 32 | ranks[words.codes])
    keys = keys[run_starts(keys)]
    starts = run_starts(keys >> 32)
    return keys & 0xFFFFFFFF, starts, keys[starts] >> 32


def _compute_line_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row of digests per line, followed by the partition's word counts in blocks."""
    counts = np.zeros(WORD_COUNT_BUCKETS)
    for batch in batches:
        for rows in text_slices(batch["text"]):
            words, lines_per_text = _tokenize_lines(batch["text"][rows])
            hashes = words.vocabulary_hashes().view(np.int64)
            frequencies = np.bincount(words.codes, minlength=len(hashes)).astype(float)
            np.add.at(counts, hashes.astype(np.int32) % WORD_COUNT_BUCKETS, frequencies)

            codes, starts, line_idx = _build_word_sets(words, np.arange(len(hashes)))
            hashes, text_idx = (
                hashes[codes],
                lengths_to_segment_ids(lines_per_text)[line_idx],
            )
            yield _build_line_stats_batch(
                **{name: batch[name][rows].take(text_idx) for name in TEXT_KEY},
                line_no=concat_ranges(0, lines_per_text)[line_idx],
                digest=np.add.reduceat(hashes, starts),
                check=np.add.reduceat(hashes * (hashes >> 31), starts),
            )
    blocks = [
        block.tobytes()
        for block in counts.astype(np.float32).reshape(_COUNTER_BLOCKS, -1)
    ]
    yield _build_line_stats_batch(block=np.arange(_COUNTER_BLOCKS), counts=blocks)


def _build_line_stats_batch(**columns: object) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type))
        for field in _LINE_STATS_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_LINE_STATS_SCHEMA)


def _sum_word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(WORD_COUNT_BUCKETS // _COUNTER_BLOCKS)
    for batch in batches:
        for partial_counts in batch["counts"]:
            total += np.frombuffer(partial_counts.as_buffer(), np.float32)
    yield pa.record_batch(
        {"block": batch["block"][:1], "counts": [total.astype("f4").tobytes()]}
    )


def _emit_prefix_postings(
    shared: WorkerCached[_JoinContext], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize the prefix postings of each slice of texts into one binary value per bucket."""
    for batch in batches:
        for rows in text_slices(batch["text"]):
            context = shared.get()
            postings = _build_prefix_postings(
                context, _tokenize_lines(batch["text"][rows])[0]
            )
            is_frequent = context.count_of(postings["word"]) > POSTINGS_PER_BUCKET
            buckets = (
                postings["word"] + is_frequent * postings["digest"]
            ) % context.buckets
            order = np.argsort(buckets)
            starts = run_starts(buckets[order])
            payloads = [
                chunk.tobytes() for chunk in np.split(postings.take(order), starts)[1:]
            ]
            columns = [buckets[order[starts]], pa.array(payloads, pa.binary())]
            yield pa.record_batch(columns, ["bucket", "postings"])


def _build_prefix_postings(context: _JoinContext, words: Words) -> np.ndarray:
    hashes = words.vocabulary_hashes().view(np.int64)
    frequency_order = np.lexsort([hashes, context.count_of(hashes)])
    ranks, starts, _ = _build_word_sets(words, np.argsort(frequency_order))
    hashes = hashes[frequency_order][ranks]

    lines = np.zeros(len(starts), dtype=_POSTING_DTYPE)
    bits = 1 << (hashes >> 32 & 63)
    high_mask = hashes >> 63
    lines["low"] = np.bitwise_xor.reduceat(bits & ~high_mask, starts)
    lines["high"] = np.bitwise_xor.reduceat(bits & high_mask, starts)
    lines["digest"] = np.add.reduceat(hashes, starts)
    lines["size"] = np.diff(starts, append=len(hashes))

    _, unique_idx = np.unique(lines["digest"], return_index=True)
    sizes = lines["size"][unique_idx]
    prefix_lengths = (
        sizes - np.ceil(context.min_jaccard * sizes - _EPSILON).astype(int) + 1
    )
    postings = lines.take(unique_idx.repeat(prefix_lengths))
    postings["place"] = concat_ranges(0, prefix_lengths)
    postings["word"] = hashes[concat_ranges(starts[unique_idx], prefix_lengths)].astype(
        np.int32
    )
    return postings


def _group_candidate_postings(context: _JoinContext, bucket: pa.Table) -> pa.Table:
    """Group each word's postings into connected components of candidate pairs, dropping singletons.

    A group's id is its minimum digest, which merges the groups that near-duplicates form under
    each of their words. All postings of a frequent word form one group without being filtered.
    """
    postings = np.frombuffer(b"".join(bucket["postings"].to_pylist()), _POSTING_DTYPE)
    is_frequent = context.count_of(postings["word"]) > POSTINGS_PER_BUCKET
    frequent = postings[is_frequent]
    rare = postings[~is_frequent]
    rare = rare.take(np.argsort(rare["word"].astype(np.int64) << 32 | rare["size"]))

    labels = np.arange(len(rare))
    digests = rare["digest"]
    for a, b in _generate_candidate_pairs(rare["word"], rare, context.min_jaccard):
        is_distinct = digests[a] != digests[b]
        labels = union_components(labels, a[is_distinct], b[is_distinct])
    is_candidate = np.bincount(labels)[labels] > 1
    min_digests = np.full(len(rare), np.iinfo(np.int64).max)
    np.minimum.at(min_digests, labels[is_candidate], digests[is_candidate])

    candidates = np.concatenate([frequent, rare[is_candidate]])
    group_ids = np.concatenate([frequent["word"], min_digests[labels[is_candidate]]])
    return pa.table(
        {
            "group": group_ids,
            **{name: candidates[name] for name in _POSTING_DTYPE.names[1:]},
        }
    )


def _generate_candidate_pairs(
    list_keys: np.ndarray, postings: np.ndarray | pa.RecordBatch, min_jaccard: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs within each posting list that pass all filters.

    Postings must be sorted by list key and size.
    """
    size, position, low, high = (
        np.array(postings[name], np.int64) for name in _POSTING_DTYPE.names[1:5]
    )
    min_overlap_ratio = min_jaccard / (1 + min_jaccard) - _EPSILON
    # The words from this position onward bound the size of any matching line. At position 0 this
    # is the length filter; at later positions it is the positional filter.
    max_size = np.clip((size - position) / min_overlap_ratio - size, 0, 2**31).astype(
        np.int64
    )

    list_no = (
        lengths_to_segment_ids(np.diff(run_starts(list_keys), append=len(list_keys)))
        << 32
    )
    ends = np.searchsorted(list_no | size, list_no | max_size, "right")
    pair_counts = np.maximum(ends - np.arange(1, len(size) + 1), 0)
    for start, end in pairwise(partition_by_weight(pair_counts, _PAIRS_PER_BATCH)):
        idx = np.arange(start, end)
        a, b = idx.repeat(pair_counts[idx]), concat_ranges(idx + 1, pair_counts[idx])
        hamming = sum(
            np.bitwise_count((half[a] ^ half[b]).view("u8")) for half in (low, high)
        )
        passes_signature = hamming <= (1 - 2 * min_overlap_ratio) * (size[a] + size[b])
        a, b = a[passes_signature], b[passes_signature]
        passes_positional = size[a] <= max_size[b]
        yield a[passes_positional], b[passes_positional]


def _verify_candidates(
    min_jaccard: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the word set keys of lines that are similar to an earlier line in the same tile.

    ``asks`` marks the probe lines, and ``answers`` marks the lines they are compared against.
    """
    for rows in rebatch_by_group(batches, "tile", 4 * STRIP_LINES):
        rows = rows.sort_by([("tile", "ascending"), ("size", "ascending")])
        line_rank = np.argsort(
            np.lexsort([rows[name].to_numpy() for name in reversed(_LINE_KEY)])
        )
        is_probe, is_reference = (
            rows[name].to_numpy(zero_copy_only=False) for name in ("asks", "answers")
        )
        _, codes, sizes = _tokenize_lines(rows["line"])[0]
        word_sets = [
            frozenset(codes[a:b].tolist())
            for a, b in pairwise(lengths_to_offsets(sizes).tolist())
        ]

        matched = set()
        for a, b in _generate_candidate_pairs(
            rows["tile"].to_numpy(), rows, min_jaccard
        ):
            earlier, later = np.where(line_rank[a] < line_rank[b], [a, b], [b, a])
            is_eligible = is_probe[later] & is_reference[earlier]
            for ref, probe in zip(
                earlier[is_eligible].tolist(), later[is_eligible].tolist()
            ):
                if probe not in matched:
                    overlap = len(word_sets[ref] & word_sets[probe])
                    if (
                        overlap
                        / (len(word_sets[ref]) + len(word_sets[probe]) - overlap)
                        >= min_jaccard
                    ):
                        matched.add(probe)
        yield rows.select(_WORD_SET_KEY).take(pa.array(matched, pa.int64()))
