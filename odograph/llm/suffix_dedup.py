"""Removal of long duplicate byte sequences by merging Burrows-Wheeler transforms."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.llm import bwt
from odograph.llm.passages import Matcher, Shard, extract_gaps, with_matched_spans
from odograph.llm.ragged import bytes_of, lengths_to_segment_ids
from odograph.llm.rows import pack_documents, unpack_rows

# Passages with the same anchor are assigned to different transforms, so each suffix sort handles
# few long repeats. The merge step detects them instead.
TRANSFORMS_PER_MERGE = 4


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    min_bytes: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add or overwrite the ``removed_spans`` and ``kept_bytes`` columns.

    A byte of the UTF-8 text is removed if it is part of ``min_bytes`` consecutive bytes that also
    occur at another position in any document. All occurrences are removed, including overlapping
    ones. Spans are maximal runs of removed bytes, from ``start`` (inclusive) to ``end``
    (exclusive), and may split a multi-byte character.

    Null and empty texts yield no bytes, and long texts are not truncated. Each row is a separate
    document, so duplicate rows match each other. Rows with a null id are processed normally.
    """
    matcher = Matcher(
        min_bytes,
        bytes_of,
        _extract_byte_ranges,
        _find_repeated_windows,
        shard_passages=128,
        ordered=False,
    )
    # The id is only used to join spans back to their text, so nulls can be filled with any value.
    spans_df = with_matched_spans(
        pack_documents(docs, id_col, text_col).fillna({"id": 0}), matcher
    )
    spans_df = spans_df.withColumn("data", F.col("text").cast("binary"))
    kept_parts = extract_gaps(F.col("spans"), F.length("data"), F.col("data").substr)
    return unpack_rows(
        spans_df, removed_spans=F.col("spans"), kept_bytes=_concat_bytes(kept_parts)
    )


def _concat_bytes(parts: Column) -> Column:
    """Concatenate byte strings in one pass. The casts neither validate nor modify the bytes."""
    return F.array_join(parts.cast("array<string>"), "").cast("binary")


def _extract_byte_ranges(data: bytes, cuts: Sequence[slice]) -> list[bytes]:
    return [data[byte_range] for byte_range in cuts]


def _find_repeated_windows(shard: Shard, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Flag windows whose interval in the merged suffix array has more than one occurrence."""
    data, offsets = bytes_of(shard.passages)
    lengths = np.diff(offsets)
    text = bwt.add_terminators(data, lengths)
    passage_ids = lengths_to_segment_ids(lengths + 1)

    transforms, suffix_arrays = [], []
    for transform_id in range(min(TRANSFORMS_PER_MERGE, len(lengths))):
        positions = np.flatnonzero(passage_ids % TRANSFORMS_PER_MERGE == transform_id)
        suffix_order = bwt.suffix_array(text[positions])
        transforms.append(text[positions[suffix_order - 1]].astype(np.int16))
        suffix_arrays.append(positions[suffix_order])
    merged_order, lcp = bwt.merge(transforms, window)
    suffix_starts = np.concatenate(suffix_arrays)[merged_order]

    interval_ids = np.cumsum(lcp < window)
    occurrences = np.bincount(interval_ids, shard.copies[passage_ids[suffix_starts]])
    is_duplicate = np.empty(len(text), dtype=bool)
    is_duplicate[suffix_starts] = occurrences[interval_ids] > 1
    is_full_window = np.arange(len(text)) + window < np.cumsum(lengths + 1)[passage_ids]
    return (is_duplicate & is_full_window)[text > 0], lengths
