"""Ragged array utilities: variable-length sequences stored as a flat NumPy array with offsets."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def partition_by_weight(weights: np.ndarray, limit: int) -> np.ndarray:
    """Split items into contiguous partitions by weight and return the boundaries.

    Each partition's total weight, excluding its last item, is less than ``limit``.
    """
    return np.append(
        run_starts(lengths_to_offsets(weights)[:-1] // limit), len(weights)
    )


def union_components(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge connected components along edges ``(a, b)``, labeling each by its smallest element."""
    while (disconnected := labels[a] != labels[b]).any():
        a = labels[a[disconnected]]
        b = labels[b[disconnected]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots := labels[labels], labels):
            labels = roots
    return labels


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, where ``codes`` index into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    per_text: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace (space, and tab through carriage return)."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    words_per_text = np.diff(lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()])
    return Words(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], words_per_text
    )
