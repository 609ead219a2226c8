"""Jobs that run each corpus operator, given a Spark session and a data directory."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.llm import bpe
from odograph.llm.decontamination import find_contamination
from odograph.llm.embedding_dedup import group_similar_embeddings
from odograph.llm.line_dedup import remove_similar_lines
from odograph.llm.passages import total_span_length
from odograph.llm.simhash import simhash_groups
from odograph.llm.substring_dedup import remove_repeated_words
from odograph.llm.suffix_dedup import remove_repeated_bytes
from odograph.llm.tables import read_corpus_table
from odograph.llm.token_counts import count_tokens
from odograph.llm.toxicity import fit_toxicity, score_toxicity
from odograph.llm.url_filter import ALLOW, BLOCK, classify_urls
from odograph.llm.vocabulary import (
    read_rank_file,
    read_tokenizer_json,
    resolve_tokenizer_path,
)

# Each rule is (verdict, host, path).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.3


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to URL heuristics."""
    rules = [F.struct(*map(F.lit, rule)) for rule in URL_RULES]
    rules_df = (
        spark.range(1).select(F.inline(F.array(*rules))).toDF("verdict", "host", "path")
    )
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules_df
    )
    return classified.drop("url")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those over ``limit`` tokens."""
    vocabulary = read_tokenizer_json(
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    counts = count_tokens(_read_texts(spark, data_dir), vocabulary)
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    vocabulary = read_rank_file(resolve_tokenizer_path(ENCODING_RANKS, tokenizer_dir))
    return bpe.decode(
        bpe.encode(_read_texts(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_hash_token_ids, "string")("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 400-byte substrings that occur more than once and return per-document stats."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        total_span_length(F.col("removed_spans")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and group, linking pairs within a Hamming distance of 3."""
    groups = simhash_groups(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and group at a cosine similarity of at least 0.9."""
    return group_similar_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with matched items and whether any was altered."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        F.col("leaks.item_id").alias("item_ids"),
        F.coalesce(F.array_max("leaks.matched"), F.lit(0)).alias("matched_tokens"),
        F.array_contains("leaks.altered", True).alias("reparameterised"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity model trained without the 25% holdout set's labels."""
    docs = _read_texts(spark, data_dir)
    return score_toxicity(
        docs, fit_toxicity(docs, training_labels(spark, data_dir))
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose word set has a Jaccard similarity of at least 0.8 with an earlier line."""
    return remove_similar_lines(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
        F.col("kept_text").alias("text"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word sequences that occur in earlier documents and return per-document stats."""
    return remove_repeated_words(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        total_span_length(F.col("removed_spans")).alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    packed = (ids.values.to_numpy().astype("<u4") for ids in lists)
    return pa.array([hashlib.sha256(ids).hexdigest() for ids in packed], pa.string())
