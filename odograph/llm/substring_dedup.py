"""Deduplication of word sequences against earlier documents, using one FM-index per shard."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.llm import bwt
from odograph.llm.fm_index import FMIndex
from odograph.llm.passages import Matcher, Shard, extract_gaps, with_matched_spans
from odograph.llm.ragged import lengths_to_offsets, split_words
from odograph.llm.rows import pack_documents, unpack_rows

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def remove_repeated_words(
    docs: DataFrame,
    *,
    min_words: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add or overwrite the ``n_words``, ``removed_spans`` and ``kept_text`` columns.

    A word is removed if it is part of ``min_words`` consecutive words that also occur in a document
    with a smaller id. Words are split on ASCII whitespace and compared exactly. Spans are maximal
    runs of removed words, from ``start`` (inclusive) to ``end`` (exclusive); the remaining words
    are joined with single spaces.

    Null and empty texts have no words, and long texts are not truncated. Rows with the same id are
    not deduplicated against each other. Rows with a null id are excluded from matching and keep all
    their words.
    """
    matcher = Matcher(
        min_words,
        _hash_words,
        _extract_word_ranges,
        _find_seen_windows,
        shard_passages=2048,
        ordered=True,
    )
    spans_df = with_matched_spans(pack_documents(docs, id_col, text_col), matcher)
    spans_df = spans_df.withColumn(
        "words", F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)
    )
    kept_parts = extract_gaps(
        F.col("spans"),
        F.size("words"),
        lambda start, length: F.slice("words", start, length),
    )
    return unpack_rows(
        spans_df,
        n_words=F.size("words").cast("long"),
        removed_spans=F.col("spans"),
        kept_text=F.array_join(F.flatten(kept_parts), " "),
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return words.vocabulary_hashes()[words.codes], lengths_to_offsets(words.per_text)


def _extract_word_ranges(data: bytes, cuts: Sequence[slice]) -> list[bytes]:
    words = data.split()
    return [b" ".join(words[word_range]) for word_range in cuts]


def _find_seen_windows(shard: Shard, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Flag windows that occur in an earlier document by querying the shard's FM-index."""
    _, codes, lengths = split_words(shard.passages)
    text = bwt.add_terminators(codes, lengths)
    index = FMIndex(text, shard.holders)
    return (
        index.matching_statistics(text[text > 0], lengths, shard.holders) >= window,
        lengths,
    )
