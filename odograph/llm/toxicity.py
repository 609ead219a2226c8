"""Toxicity scoring with a subword classifier trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.llm import subwords
from odograph.llm.ragged import lengths_to_offsets, lengths_to_segment_ids
from odograph.llm.rows import pack_rows, pack_documents, unpack_rows
from odograph.llm.subwords import SparseMatrix, SubwordClassifier
from odograph.llm.tasks import WorkerCached, limit_arrow_batch_size, text_slices
from odograph.operators.joins import lookup_join
from odograph.sources.scratch import save, scratch_scope

# Additive smoothing: roughly how often an n-gram must occur before its label counts are trusted.
_SMOOTHING = 30
# An n-gram's learning rate is scaled by its normalised log-odds raised to this power. N-grams below
# the minimum scale are not trained.
_PACE_POWER, _LEAST_PACE = 4, 1e-3


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_label: int = 5000,
    max_buckets: int = 16_384,
    steps: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> SubwordClassifier:
    """Train a classifier on the documents labelled 0 or 1 in ``labels``.

    At most ``rows_per_label`` documents per label are sampled by id hash, then reweighted to the
    original class proportions. Texts are deduplicated and used in full. Up to ``max_buckets``
    n-gram embeddings are trained, with higher learning rates for those more associated with toxic
    texts. This keeps a few insults from being diluted in a long text or offset by polite words.

    Other label values, null ids and labels without a document are ignored, and an id with both
    labels is toxic. A model trained on only one label, or none, gives every text the same score.
    """
    texts_df = pack_documents(docs, id_col, text_col).select("id", "text")
    label = F.col(label_col).cast("int").alias("label")
    valid_labels_df = labels.select(
        F.col(id_col).cast("long").alias("id"), label
    ).filter("label IN (0, 1)")
    deduped_labels_df = valid_labels_df.groupBy("id").agg(F.max("label").alias("label"))
    with scratch_scope():
        matched_labels = save(
            deduped_labels_df.join(texts_df, "id", "semi"),
            toxic=F.count_if(F.col("label") == 1),
        )
        class_counts = np.array(
            [
                matched_labels.count - matched_labels.metrics["toxic"],
                matched_labels.metrics["toxic"],
            ]
        )
        clean_df, toxic_df = (
            matched_labels.rows.filter(F.col("label") == value)
            .orderBy(F.xxhash64("id"))
            .limit(rows_per_label)
            for value in (0, 1)
        )
        sample = save(
            lookup_join(texts_df, clean_df.union(toxic_df), ["id"])
            .drop("id")
            .distinct()
        )
        train_df = sample.rows.repartition(
            docs.sparkSession.sparkContext.defaultParallelism
        )
        buckets, lr_scales = _select_informative_buckets(train_df, max_buckets)
        features, train_labels = _build_features(train_df, buckets)
    priors = (
        (class_counts + 0.5) / (class_counts.sum() + 1)
        if matched_labels.count
        else np.array([0.99, 0.01])
    )
    return SubwordClassifier(
        buckets, *subwords.train(features, train_labels, priors, lr_scales, steps)
    )


def score_toxicity(
    docs: DataFrame, model: SubwordClassifier, *, text_col: str = "text"
) -> DataFrame:
    """Add or overwrite the ``score`` column with the probability that the full text is toxic.

    The score depends only on the text, so duplicate rows score the same. Null and empty texts get
    the same score as a text with no informative words.
    """
    limit_arrow_batch_size(docs.sparkSession)
    cached_model = WorkerCached(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        scores = [
            cached_model.get().probabilities(texts[row_slice])[:, 1]
            for row_slice in text_slices(texts)
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    packed_df = pack_rows(
        docs, text=F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    )
    return unpack_rows(packed_df, score=score_udf("text"))


def _select_informative_buckets(
    train_df: DataFrame, max_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram buckets to train and their learning rate scales."""
    partial_counts_df = train_df.mapInArrow(
        _count_ngrams, "bucket long, clean double, toxic double"
    )
    table = (
        partial_counts_df.groupBy("bucket")
        .sum("clean", "toxic")
        .toArrow()
        .sort_by("bucket")
    )
    buckets, clean_counts, toxic_counts = (
        column.to_numpy() for column in table.columns
    )
    if not (clean_counts.any() and toxic_counts.any()):
        return buckets[:0], np.empty(0)
    toxic_fraction = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
    log_odds = np.log(
        (toxic_counts / toxic_fraction + _SMOOTHING)
        / (clean_counts / (1 - toxic_fraction) + _SMOOTHING)
    )
    clipped_log_odds = np.maximum(log_odds, 0)
    lr_scales = (clipped_log_odds / (clipped_log_odds.max() or 1)) ** _PACE_POWER
    top_idx = np.argsort(-lr_scales, kind="stable")[
        : min(max_buckets, np.sum(lr_scales >= _LEAST_PACE))
    ]
    return buckets[top_idx], lr_scales[top_idx]


def _build_features(
    train_df: DataFrame, buckets: np.ndarray
) -> tuple[SparseMatrix, np.ndarray]:
    """Return each example's bucket counts, normalised by its word count, and the labels."""
    schema = "text_hash long, label int, columns array<int>, values array<float>"
    keyed_df = train_df.withColumn("text_hash", F.xxhash64("text", "label"))
    table = (
        keyed_df.mapInArrow(partial(_featurise_batches, buckets), schema)
        .toArrow()
        .sort_by("text_hash")
    )
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    rows = lengths_to_segment_ids(columns.value_lengths().to_numpy())
    shape = (len(table), len(buckets))
    columns = columns.flatten().to_numpy().astype(int)
    values = values.flatten().to_numpy()
    return SparseMatrix(rows, columns, values, shape), table["label"].to_numpy()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams by label. Each distinct word is counted once per text."""
    counts = np.zeros((subwords.NUM_BUCKETS, 2))
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            term_freqs, ngrams = subwords.featurise_texts(batch["text"][row_slice])
            word_presence = term_freqs._replace(
                values=np.ones(len(term_freqs.values))
            ).transposed()
            one_hot_labels = np.eye(2)[batch["label"][row_slice].to_numpy()]
            counts += ngrams.transposed().times_matrix(
                word_presence.times_matrix(one_hot_labels)
            )
    seen_buckets = np.flatnonzero(counts.any(axis=1))
    yield pa.record_batch(
        {
            "bucket": seen_buckets,
            "clean": counts[seen_buckets, 0],
            "toxic": counts[seen_buckets, 1],
        }
    )


def _featurise_batches(
    buckets: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            term_freqs, ngrams = subwords.featurise_texts(batch["text"][row_slice])
            features = term_freqs.times_sparse(ngrams.only_columns(buckets))
            offsets = lengths_to_offsets(
                np.bincount(features.rows, minlength=features.shape[0])
            )
            to_list_array = partial(pa.ListArray.from_arrays, offsets)
            yield (
                batch[row_slice]
                .select(["text_hash", "label"])
                .append_column(
                    "columns", to_list_array(features.columns.astype(np.int32))
                )
                .append_column(
                    "values", to_list_array(features.values.astype(np.float32))
                )
            )
