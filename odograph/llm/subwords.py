"""A linear softmax text classifier over averaged subword embeddings (Joulin et al., 2017).

Each word is a bag of character n-grams, hashed into a fixed-size embedding table, so an unseen
misspelling shares most of its embeddings with the correctly spelled word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from odograph.llm.ragged import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    split_words,
)

NUM_BUCKETS = 2**20
EMBEDDING_DIM = 8
NGRAM_SIZES = range(3, 7)

_OUTER_PUNCTUATION = r"^[^\p{L}\p{N}]+|[^\p{L}\p{M}\p{N}]+$"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Learning rates for the embeddings, output layer and bias, and decay rates for Adam's moments.
_LEARNING_RATES = 3.0, 0.015, 0.05
_ADAM_BETAS = 0.9, 0.99


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * vector.take(self.columns), self.shape[0]
        )

    def times_matrix(self, matrix: np.ndarray) -> np.ndarray:
        return np.column_stack([self.times(column) for column in matrix.T])

    def times_sparse(self, other: SparseMatrix) -> SparseMatrix:
        row_nnz = np.bincount(other.rows, minlength=other.shape[0])
        left_idx = lengths_to_segment_ids(row_nnz[self.columns])
        right_idx = np.argsort(other.rows)[
            concat_ranges(
                lengths_to_offsets(row_nnz)[self.columns], row_nnz[self.columns]
            )
        ]
        keys, output_idx = np.unique(
            self.rows[left_idx] << 32 | other.columns[right_idx], return_inverse=True
        )
        values = np.bincount(
            output_idx, self.values[left_idx] * other.values[right_idx]
        )
        return SparseMatrix(
            keys >> 32, keys & 0xFFFFFFFF, values, (self.shape[0], other.shape[1])
        )

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def only_columns(self, columns: np.ndarray) -> SparseMatrix:
        new_columns = np.full(self.shape[1], -1)
        new_columns[columns] = np.arange(len(columns))
        new_columns = new_columns.take(self.columns)
        keep_idx = np.flatnonzero(new_columns >= 0)
        shape = self.shape[0], len(columns)
        return SparseMatrix(
            self.rows[keep_idx], new_columns[keep_idx], self.values[keep_idx], shape
        )


class SubwordClassifier(NamedTuple):
    """A trained model: ``embeddings`` for ``buckets`` (all others are zero) and an output layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict class probabilities, with one row per text and one column per class."""
        term_freqs, ngrams = featurise_texts(texts)
        # Averaging is linear, so the output layer can be applied to the embedding table first.
        word_logits = ngrams.only_columns(self.buckets).times_matrix(
            self.embeddings @ self.output
        )
        return _softmax(term_freqs.times_matrix(word_logits) + self.bias)


def featurise_texts(texts: pa.Array) -> tuple[SparseMatrix, SparseMatrix]:
    """Return the relative term frequencies of each text and the n-gram buckets of each word."""
    raw_words, codes, word_counts = split_words(pc.utf8_lower(texts))
    stripped_words = pc.replace_substring_regex(
        raw_words, _OUTER_PUNCTUATION, ""
    ).dictionary_encode()
    words = stripped_words.dictionary
    codes = stripped_words.indices.to_numpy()[codes]
    pairs, counts = np.unique(
        lengths_to_segment_ids(word_counts) << 32 | codes, return_counts=True
    )
    text_ids = pairs >> 32
    term_freqs = SparseMatrix(
        text_ids,
        pairs & 0xFFFFFFFF,
        counts / word_counts[text_ids],
        (len(texts), len(words)),
    )
    return term_freqs, _hash_ngrams(words)


def train(
    features: SparseMatrix,
    labels: np.ndarray,
    priors: np.ndarray,
    lr_scales: np.ndarray,
    steps: int,
) -> list[np.ndarray]:
    """Jointly fit the embeddings, output layer and bias with Adam on the cross-entropy loss.

    The sample weights of each class sum to its prior. ``lr_scales`` scales the learning rate of
    each embedding.
    """
    sample_weights = (priors[labels] / np.bincount(labels)[labels])[:, None]
    targets = np.eye(len(priors))[labels]
    parameters = embeddings, output, bias = [
        np.zeros((features.shape[1], EMBEDDING_DIM)),
        np.random.default_rng(0).normal(scale=0.25, size=(EMBEDDING_DIM, len(priors))),
        np.log(priors),
    ]
    learning_rates = _LEARNING_RATES[0] * lr_scales[:, None], *_LEARNING_RATES[1:]
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, steps + 1):
        logit_grads = (
            _softmax(features.times_matrix(embeddings @ output) + bias) - targets
        ) * sample_weights
        bucket_grads = features.transposed().times_matrix(logit_grads)
        gradients = (
            bucket_grads @ output.T,
            embeddings.T @ bucket_grads,
            logit_grads.sum(axis=0),
        )
        for parameter, gradient, (mean, mean_sq), lr in zip(
            parameters, gradients, moments, learning_rates
        ):
            mean += (
                (gradient - mean) * (1 - _ADAM_BETAS[0]) / (1 - _ADAM_BETAS[0] ** step)
            )
            mean_sq += (
                (gradient**2 - mean_sq)
                * (1 - _ADAM_BETAS[1])
                / (1 - _ADAM_BETAS[1] ** step)
            )
            parameter -= lr * mean / (np.sqrt(mean_sq) + 1e-12)
    return parameters


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _hash_ngrams(words: pa.Array) -> SparseMatrix:
    chars = np.frombuffer(
        f"<{'><'.join(words.to_pylist())}>".encode("utf-32-le"), np.uint32
    )
    word_ids = lengths_to_segment_ids(pc.utf8_length(words).to_numpy() + 2)
    hashes = np.zeros(len(word_ids) + 1, dtype=np.uint64)
    rows = []
    columns = []
    for size in range(1, NGRAM_SIZES.stop):
        hashes = (hashes[:-1] + chars[size - 1 : len(word_ids)]) * _HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            within_word = word_ids[: len(hashes)] == word_ids[size - 1 :]
            rows.append(word_ids[: len(hashes)][within_word])
            columns.append(hashes[within_word] >> 32 & NUM_BUCKETS - 1)
    rows = np.concatenate(rows)
    columns = np.concatenate(columns).view(np.int64)
    return SparseMatrix(
        rows, columns, np.ones(len(rows), np.float32), (len(words), NUM_BUCKETS)
    )
