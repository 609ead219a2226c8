"""From raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes a session, the previous stage's output, and the data directory, which also contains
``labels`` and ``benchmark``. All but the last preserve their input columns, including any extra
ones. Empty input produces empty output, and null text is treated as empty. Identical rows are kept
or dropped together, and rows with a null id are never treated as duplicates.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.llm import bpe
from odograph.llm.decontamination import find_contamination
from odograph.llm.line_dedup import remove_similar_lines
from odograph.llm.queries import ENCODING_RANKS, TOXICITY_THRESHOLD, training_labels
from odograph.llm.rows import pack_rows, unpack_rows
from odograph.llm.simhash import drop_near_duplicates
from odograph.llm.tables import read_corpus_table
from odograph.llm.toxicity import fit_toxicity, score_toxicity
from odograph.llm.vocabulary import read_rank_file, resolve_tokenizer_path
from odograph.session import build_session
from odograph.sources.scratch import checkpoint_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop documents scoring 0.3 or more."""
    model = fit_toxicity(docs, training_labels(spark, sf_dir))
    return unpack_rows(
        score_toxicity(_pack_docs(docs), model).filter(
            F.col("score") < TOXICITY_THRESHOLD
        )
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines. Documents are kept even if they become empty."""
    row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("removed_lines") > 0, F.length("kept_text"))
        row = row.withField("n_chars", F.coalesce(n_chars, "row.n_chars"))
    return unpack_rows(remove_similar_lines(_pack_docs(docs)).withColumn("row", row))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each SimHash cluster. All empty documents form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item, verbatim or with numbers and names changed."""
    flagged_df = find_contamination(
        _pack_docs(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return unpack_rows(flagged_df.filter(~F.col("contaminated")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids and flag whether they round-trip to the original text."""
    vocabulary = read_rank_file(resolve_tokenizer_path(ENCODING_RANKS))
    return bpe.encode(docs, vocabulary, decode_again=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.xxhash64("decoded") == F.col("text_hash")).alias("round_trip"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = checkpoint_result(spark, partial(stage, spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.free()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs


def _pack_docs(docs: DataFrame) -> DataFrame:
    """Pack the input columns into a struct so that operator outputs cannot overwrite them."""
    return pack_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("output", help="the new Parquet table to write")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
