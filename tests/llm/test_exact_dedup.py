"""Tests for byte- and word-level deduplication and their indexes against brute-force references."""

import hashlib
import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest

from odograph.llm import bwt, passages, queries
from odograph.llm.fm_index import FMIndex, WaveletTree
from odograph.llm.substring_dedup import remove_repeated_words
from odograph.llm.suffix_dedup import remove_repeated_bytes
from odograph.sources import scratch
from tests.llm.support import (
    create_documents_df,
    mutate_text,
    prose,
    read_sample_column,
)
from tests.support import assert_same_rows, collect_rows

SHARED_TEXT = prose(1, 40)
EDGE_CASE_ROWS = [
    *[(1, None), (2, ""), (3, " \n\t "), (4, "short"), (None, SHARED_TEXT)],
    *[
        (5, prose(2, 60)),
        (5, prose(2, 60)),
        (6, prose(3, 60)),
        (6, mutate_text(prose(3, 60), 1, 1)),
    ],
    *[
        (7, "a" * 31),
        (8, "ab " * 300),
        (9, "ab\n" * 12),
        (-10, f"{prose(4, 20)} x {prose(4, 20)}"),
    ],
    *[(11, f"é{prose(5, 20)}é"), (12, f"©{prose(5, 20)}è"), (13, "\0" * 50)],
    *[(14, prose(6, 150_000)), (15, prose(6, 150_000)[-150_000:])],
    *(
        (
            n,
            f"{prose(n, n % 15)} {mutate_text(SHARED_TEXT, n, n % 2)} {prose(n + 500, 9)}",
        )
        for n in range(100, 160)
    ),
]


def _remove_covered_spans(items, starts, window_size):
    """Return the merged spans covered by the windows, and the items outside those spans."""
    deltas = np.zeros(len(items) + 1, dtype=int)
    deltas[starts] += 1
    deltas[[start + window_size for start in starts]] -= 1
    covered = (np.cumsum(deltas) > 0).tolist()
    runs = (
        list(run)
        for is_covered, run in groupby(range(len(items)), covered.__getitem__)
        if is_covered
    )
    return [(run[0], run[-1] + 1) for run in runs], [
        x for x, is_covered in zip(items, covered) if not is_covered
    ]


def reference_dedup_bytes(rows, window_size):
    def hash_windows(data):
        return [
            hash(data[pos : pos + window_size])
            for pos in range(len(data) - window_size + 1)
        ]

    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    hash_counts = Counter(
        window_hash for _, data in texts for window_hash in hash_windows(data)
    )
    for doc_id, data in texts:
        starts = [
            pos
            for pos, window_hash in enumerate(hash_windows(data))
            if hash_counts[window_hash] > 1
        ]
        spans, kept_bytes = _remove_covered_spans(data, starts, window_size)
        yield doc_id, len(data), spans, bytes(kept_bytes)


def reference_dedup_words(rows, window_size):
    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: row[0] or 0):
        words = (text or "").encode().split()
        positions = range(len(words) - window_size + 1) if doc_id is not None else []
        starts = [
            pos
            for pos in positions
            if first_doc_ids.setdefault(tuple(words[pos : pos + window_size]), doc_id)
            < doc_id
        ]
        spans, kept_words = _remove_covered_spans(words, starts, window_size)
        yield doc_id, len(words), spans, b" ".join(kept_words)


def _collect_with_span_tuples(df):
    return [
        (*row[:2], [tuple(span.values()) for span in row[2]], row[3])
        for row in collect_rows(df)
    ]


@pytest.fixture(params=["roomy", "crowded"])
def shards(request, monkeypatch):
    """Run once with default limits and once with anchor overflow and broadcasting disabled."""
    if request.param == "crowded":
        monkeypatch.setattr(passages, "MAX_PASSAGES_PER_ANCHOR", 2)
        monkeypatch.setattr(scratch, "BROADCAST_MAX_ROWS", 0)


def _generate_sequences(rng):
    return [
        rng.choices([0, 0, 1, 2], k=rng.randrange(1, 25))
        for _ in range(rng.randrange(1, 6))
    ]


def _concat_with_terminators(strings):
    return bwt.add_terminators(
        np.concatenate(strings), np.array([len(string) for string in strings])
    )


def test_bwt_merge_returns_suffix_order_and_lcp_array():
    rng = random.Random(0)
    for _ in range(150):
        depth, transforms, suffixes = rng.randrange(1, 14), [], []
        for text in (
            _concat_with_terminators(_generate_sequences(rng))
            for _ in range(rng.randrange(1, 4))
        ):
            order = bwt.suffix_array(text)
            assert order.tolist() == sorted(
                range(len(text)), key=lambda pos: text[pos:].tolist()
            )
            transforms.append(text[order - 1])
            suffixes += [
                bytes(text[pos : pos + depth].tolist()).partition(b"\0")[0]
                for pos in order
            ]

        rows, lcp_array = bwt.merge(transforms, depth)
        merged = [suffixes[row] for row in rows]
        assert merged == sorted(suffixes)
        for lcp, pair in zip(lcp_array[1:], zip(merged, merged[1:])):
            exact_lcp = len(commonprefix(pair))
            assert lcp == exact_lcp or (
                exact_lcp < depth and exact_lcp / 2 < lcp < exact_lcp
            )


def test_wavelet_tree_rank_matches_brute_force():
    symbols = np.random.default_rng(0).integers(0, 37, 256)
    query_symbols, positions = np.divmod(np.arange(37 * 257), 257)
    expected = [
        np.sum(symbols[:position] == symbol)
        for symbol, position in zip(query_symbols, positions)
    ]
    assert WaveletTree(symbols).rank(query_symbols, positions).tolist() == expected


def test_matching_statistics_consider_only_earlier_documents():
    rng = random.Random(1)
    for _ in range(150):
        strings, patterns = _generate_sequences(rng), [
            *_generate_sequences(rng),
            [1, 9, 0],
        ]
        doc_ids, limits = (
            [rng.randrange(4) for _ in sequences] for sequences in (strings, patterns)
        )
        expected = [
            max(
                len(commonprefix([pattern[pos:], string[start:]])) * (doc_id < limit)
                for string, doc_id in zip(strings, doc_ids)
                for start in range(len(string))
            )
            for pattern, limit in zip(patterns, limits)
            for pos in range(len(pattern))
        ]
        index = FMIndex(_concat_with_terminators(strings), np.array(doc_ids))
        lengths = np.array([len(pattern) for pattern in patterns])
        actual = index.matching_statistics(
            np.concatenate(patterns) + 1, lengths, np.array(limits)
        )
        assert actual.tolist() == expected


def test_removes_repeated_bytes_from_edge_case_rows(spark, shards):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS, "id", "spans", "kept_bytes")
    result_df = remove_repeated_bytes(docs_df, min_bytes=30)
    assert result_df.columns == [
        "doc_id",
        "text",
        "id",
        "spans",
        "removed_spans",
        "kept_bytes",
    ]
    actual_df = result_df.selectExpr(
        "doc_id", "nvl(octet_length(text), 0)", "removed_spans", "kept_bytes"
    )
    assert_same_rows(
        _collect_with_span_tuples(actual_df), reference_dedup_bytes(EDGE_CASE_ROWS, 30)
    )


def test_removes_repeated_words_from_edge_case_rows(spark, shards):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS, "words", "row", "N_WORDS")
    result_df = remove_repeated_words(docs_df, min_words=8)
    assert result_df.columns[2:] == [
        "words",
        "row",
        "n_words",
        "removed_spans",
        "kept_text",
    ]
    actual_df = result_df.selectExpr(
        "doc_id", "n_words", "removed_spans", "binary(kept_text)"
    )
    assert_same_rows(
        _collect_with_span_tuples(actual_df), reference_dedup_words(EDGE_CASE_ROWS, 8)
    )


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(spark, operator):
    assert collect_rows(operator(create_documents_df(spark, []))) == []


def _summarize_results(results):
    for doc_id, length, spans, kept_bytes in results:
        num_removed = sum(end - start for start, end in spans)
        yield doc_id, length, num_removed, len(spans), hashlib.sha256(
            kept_bytes
        ).hexdigest()


def test_repeated_bytes_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = read_sample_column(sample_dir, "documents", "text").items()
    expected = _summarize_results(reference_dedup_bytes(rows, 400))
    assert_same_rows(collect_rows(queries.repeated_bytes(spark, sample_dir)), expected)


def test_repeated_words_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = read_sample_column(sample_dir, "documents", "text").items()
    expected = [
        (*row[:3], row[4])
        for row in _summarize_results(reference_dedup_words(rows, 50))
    ]
    assert_same_rows(collect_rows(queries.repeated_words(spark, sample_dir)), expected)
