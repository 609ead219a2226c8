"""Helpers for preserving input columns through an operator, regardless of their names.

An operator packs each input row into a struct, works on its own internal columns, and unpacks the
struct at the end. An input column can therefore only collide with a result column, which
overwrites it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.sources.scratch import Checkpoint

# The hash distinguishes different texts that share an id.
TEXT_KEY = ["id", "text_hash"]


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct and add the given working ``columns``."""
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def pack_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Pack documents into ``row``, ``id``, ``text`` (empty if null) and ``text_hash`` columns."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return pack_rows(
        docs, id=F.col(id_col).cast("long"), text=text, text_hash=F.xxhash64(text)
    )


def unpack_rows(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Restore the input columns and append ``results``, dropping inputs with the same name."""
    temp_names = {uuid.uuid4().hex: name for name in results}
    result_df = packed_df.select(
        "row", *(results[name].alias(temp) for temp, name in temp_names.items())
    )
    return (
        result_df.select("row.*", *temp_names)
        .drop(*results)
        .withColumnsRenamed(temp_names)
    )


def join_results(packed_df: DataFrame, results: Checkpoint) -> DataFrame:
    """Left-join documents to ``results``, which must have at most one row per ``TEXT_KEY``.

    The results are broadcast if their measured size is small, to avoid shuffling the texts.
    """
    return packed_df.join(results.for_join(), TEXT_KEY, "left")


def split_into_chunks(text: Column, chunk_chars: int) -> Column:
    """Split a text every ``chunk_chars`` characters, in one pass. An empty text is one chunk."""
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chunk_chars}}}+"), 0)
    return F.when(F.octet_length(text) > chunk_chars, chunks).otherwise(F.array(text))


def collect_chunks(chunks_df: DataFrame, *fields: str) -> DataFrame:
    """Aggregate chunks back into one row per original row, preserving duplicates.

    Returns ``TEXT_KEY`` and ``chunks``, an array of structs of ``fields`` sorted by ``chunk_no``.
    """
    grouped_df = chunks_df.groupBy(*TEXT_KEY).agg(
        F.sort_array(F.collect_set(F.struct("chunk_no", *fields))).alias("chunks"),
        F.count_if(F.col("chunk_no") == 0).alias("repeats"),
    )
    exploded_df = grouped_df.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "repeats"))
    )
    return exploded_df.select(*TEXT_KEY, "chunks")
