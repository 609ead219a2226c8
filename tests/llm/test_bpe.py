"""Tests for BPE encoding and decoding, using tiktoken as the reference."""

import hashlib
import struct

import pyarrow as pa
import pytest
import tiktoken

from odograph.llm import bpe, queries
from odograph.llm.vocabulary import (
    SPLIT_PATTERN,
    read_rank_file,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    awkward_text,
    create_documents_df,
    prose,
    read_sample_column,
)
from tests.support import assert_same_rows, create_df, collect_rows


@pytest.fixture(scope="module")
def vocabulary():
    return read_rank_file(resolve_tokenizer_path(queries.ENCODING_RANKS))


@pytest.fixture(scope="module")
def true_ids(vocabulary):
    reference_encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: reference_encoding.encode_ordinary(text or "")


def test_token_bytes_merge_into_single_token(vocabulary):
    assert all(vocabulary.merge(token) == [token] for token in vocabulary.ranks)


@pytest.mark.parametrize("leaf_size", [1, 3, 7, 40])
def test_tree_codec_matches_tiktoken_for_any_leaf_size(vocabulary, true_ids, leaf_size):
    codec = bpe.TreeCodec(vocabulary, leaf_size)
    for text in map(awkward_text, range(leaf_size * 1000, leaf_size * 1000 + 150)):
        assert list(codec.encode(text)) == true_ids(text), repr(text)
        assert codec.decode(pa.array(true_ids(text), pa.int32())) == text.encode()


@pytest.mark.parametrize("run", ["a", "ha", " ", "0", "-", "😀"])
def test_join_retokenizes_long_runs_across_chunk_boundary(vocabulary, true_ids, run):
    codec = bpe.TreeCodec(vocabulary)
    joined = codec.join(codec.encode(run * 201), codec.encode(run * 700 + "x"))
    assert list(joined) == true_ids(run * 901 + "x")


def test_round_trips_edge_case_rows(spark, vocabulary, true_ids):
    long_text = prose(1, 40_000)
    rows = [
        *((n, awkward_text(n)) for n in range(10, 60)),
        *[
            (1, None),
            (2, ""),
            (None, long_text),
            (3, long_text),
            (3, long_text),
            (3, "other"),
            (3, "other"),
        ],
    ]
    docs_df = create_documents_df(spark, rows, "id", "token_ids", "chunk_no")
    encoded_df = bpe.encode(docs_df, vocabulary, leaf_size=50, subtree_chars=150)
    result_df = bpe.decode(encoded_df, vocabulary).drop("text_hash")
    expected = [
        (doc_id, true_ids(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert_same_rows(collect_rows(result_df), expected)
    assert (
        collect_rows(
            bpe.decode(
                bpe.encode(create_documents_df(spark, []), vocabulary), vocabulary
            )
        )
        == []
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [None, [5, None], [len(vocabulary.ranks)], [-1], []]
    df = create_df(
        spark,
        [(ids, "old") for ids in token_id_lists],
        "token_ids array<int>, decoded string",
    )
    assert collect_rows(bpe.decode(df, vocabulary)) == list(
        zip(token_id_lists, [None] * 4 + [b""])
    )


def test_query_matches_tiktoken_on_sample_data(spark, sample_dir, true_ids):
    def make_expected_row(doc_id, text):
        ids = true_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(x).hexdigest() for x in (packed, text.encode())),
        )

    expected = [
        make_expected_row(*item)
        for item in read_sample_column(sample_dir, "documents", "text").items()
    ]
    assert_same_rows(collect_rows(queries.bpe_round_trip(spark, sample_dir)), expected)
