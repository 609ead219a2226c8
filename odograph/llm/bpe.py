"""Byte-level BPE encoding and decoding as a tree reduction over a monoid.

The encoding of two concatenated texts can be derived from their separate encodings by re-encoding
only a window around the boundary. A text is therefore split into short leaves, whose encodings are
merged up a binary tree. For long texts, Spark distributes the subtrees across tasks.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from operator import concat
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.llm.ragged import bytes_of, lengths_to_offsets
from odograph.llm.rows import (
    TEXT_KEY,
    collect_chunks,
    pack_rows,
    pack_documents,
    split_into_chunks,
    unpack_rows,
)
from odograph.llm.tasks import WorkerCached, limit_arrow_batch_size, text_slices
from odograph.llm.vocabulary import SPLIT_PATTERN, Vocabulary, compile_pattern

T = TypeVar("T")

# A pre-tokenization boundary depends on three characters on either side. This many tokens cover
# those characters, even when a multi-byte character is split across tokens.
PATTERN_CONTEXT_LENGTH = 16
MAX_CACHED_PIECES = 500_000

_PRETOKENIZE_REGEX = compile_pattern(SPLIT_PATTERN)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    decode_again: bool = False,
    leaf_size: int = 2048,
    subtree_chars: int = 65_536,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``text_hash`` and ``token_ids`` (token ranks) for each input row.

    ``decode_again`` adds ``decoded`` as ``decode`` would, but without a second Python worker per
    task. The round trip can be verified against ``text_hash``, the ``xxhash64`` of the text.

    Special tokens are encoded as ordinary text. Null and empty texts produce no tokens. Texts
    longer than ``subtree_chars`` are split across tasks; no other rows are shuffled. Neither
    ``leaf_size`` nor ``subtree_chars`` affects the result. Null ids, duplicate ids and duplicate
    rows are all preserved. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    codec = WorkerCached(docs.sparkSession, TreeCodec(vocabulary, leaf_size))

    def encode_last_column(
        df: DataFrame, encode_rows: Callable, is_final: bool = True
    ) -> DataFrame:
        """Replace the last column with its encoding."""
        should_decode = decode_again and is_final
        key_ddl = df.drop(df.columns[-1]).schema.toDDL()
        schema = f"{key_ddl}, token_ids array<int>" + ", decoded binary" * should_decode
        return df.mapInArrow(
            partial(_encode_batches, codec, encode_rows, should_decode), schema
        )

    texts = pack_documents(docs, id_col, text_col).select(*TEXT_KEY, "text")
    is_long = F.octet_length("text") > subtree_chars
    chunks = F.posexplode(split_into_chunks(F.col("text"), subtree_chars)).alias(
        "chunk_no", "text"
    )
    rebalanced = (
        texts.filter(is_long)
        .select(*TEXT_KEY, chunks)
        .hint("rebalance", *TEXT_KEY, "chunk_no")
    )
    subtrees = collect_chunks(
        encode_last_column(rebalanced, _encode_texts, is_final=False), "token_ids"
    )
    encoded_long = encode_last_column(
        subtrees.select(*TEXT_KEY, "chunks.token_ids"), _merge_subtrees
    )
    return (
        encode_last_column(texts.filter(~is_long), _encode_texts)
        .union(encoded_long)
        .withColumnRenamed("id", id_col)
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids to bytes, adding or replacing the ``decoded`` column.

    The result is null if the list is null or contains a null or an out-of-vocabulary id.
    """
    limit_arrow_batch_size(encoded.sparkSession)
    codec = WorkerCached(encoded.sparkSession, TreeCodec(vocabulary))

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode_lists(codec.get(), id_lists)

    return unpack_rows(
        pack_rows(encoded, ids=F.col(ids_col).cast("array<int>")),
        decoded=decode_udf("ids"),
    )


class TreeCodec:
    """Encodes and decodes individual texts."""

    def __init__(self, vocabulary: Vocabulary, leaf_size: int = 2048):
        self._tokens = sorted(vocabulary.ranks, key=vocabulary.ranks.get)
        if vocabulary.ranks[self._tokens[-1]] != len(self._tokens) - 1:
            raise ValueError("the ranks must run from 0 without a gap")
        self._token_column = pa.array(self._tokens, pa.large_binary())
        self._pieces = _PieceCache(vocabulary)
        self._leaf_size = leaf_size

    def encode(self, text: str) -> array:
        def encode_leaf(leaf: str) -> array:
            return array(
                "i",
                b"".join(
                    map(self._pieces.__getitem__, _PRETOKENIZE_REGEX.findall(leaf))
                ),
            )

        return reduce_tree(
            [encode_leaf(leaf) for leaf in self._leaves(text)], self.join
        )

    def decode(self, ids: pa.Array | None) -> bytes | None:
        if ids is None or ids.null_count:
            return None
        try:
            leaves = [
                bytes_of(self._token_column.take(leaf))[0] for leaf in self._leaves(ids)
            ]
        except pa.ArrowIndexError:
            return None
        return reduce_tree([leaf.tobytes() for leaf in leaves], concat)

    def join(self, left: array, right: array) -> array:
        """Merge the encodings of two texts into the encoding of their concatenation.

        Within a piece, a token sequence is a valid encoding if and only if every adjacent pair is
        unchanged when re-encoded on its own. If re-encoding the window preserves its first and last
        tokens, every adjacent pair in the result comes from one of three valid encodings, so the
        result is valid too. Otherwise the window doubles on the side that changed.
        """
        ids, boundary = left + right, len(left)
        lookbehind = lookahead = PATTERN_CONTEXT_LENGTH
        while left and right:
            start = max(boundary - lookbehind, 0)
            end = min(boundary + lookahead, len(ids))
            window = self._encode_again(ids, start, end)
            if start > 0 and window[0] != ids[start]:
                lookbehind *= 2
            elif end < len(ids) and window[-1] != ids[end - 1]:
                lookahead *= 2
            else:
                ids[start:end] = window
                break
        return ids

    def _leaves(self, sequence: Sequence) -> Iterator[Sequence]:
        size = self._leaf_size
        return (
            sequence[start : start + size]
            for start in range(0, len(sequence) or 1, size)
        )

    def _encode_again(self, ids: array, start: int, end: int) -> array:
        """Re-encode the bytes of ``ids[start:end]``, pre-tokenizing with the surrounding context."""
        bounds = (
            max(start - PATTERN_CONTEXT_LENGTH, 0),
            start,
            end,
            end + PATTERN_CONTEXT_LENGTH,
        )
        prefix, window_bytes, suffix = (
            b"".join(map(self._tokens.__getitem__, ids[low:high]))
            for low, high in pairwise(bounds)
        )
        window, offset = array("i"), -len(prefix)
        for piece in _PRETOKENIZE_REGEX.findall(
            _as_text(prefix + window_bytes + suffix)
        ):
            size = len(_as_bytes(piece))
            window.frombytes(
                self._pieces[
                    _as_text(window_bytes[max(offset, 0) : max(offset + size, 0)])
                ]
            )
            offset += size
        return window


def reduce_tree(leaves: Sequence[T], combine: Callable[[T, T], T]) -> T:
    """Reduce a non-empty sequence by recursively reducing each half and combining the results."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    return combine(
        reduce_tree(leaves[:middle], combine), reduce_tree(leaves[middle:], combine)
    )


class _PieceCache(dict):
    """Maps each piece to its token ids as packed integers. Only word-length pieces are cached."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        tokens = self._vocabulary.merge(_as_bytes(piece))
        ids = array("i", map(self._vocabulary.ranks.__getitem__, tokens)).tobytes()
        if len(self) >= MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= 32:
            self[piece] = ids
        return ids


def _as_text(data: bytes) -> str:
    """Decode UTF-8. Tokens may split a character, so escape its bytes for ``_as_bytes`` to restore."""
    return data.decode("utf-8", "surrogateescape")


def _as_bytes(text: str) -> bytes:
    return text.encode("utf-8", "surrogateescape")


def _to_id_list_array(encodings: Sequence[array]) -> pa.Array:
    offsets = lengths_to_offsets(np.array([len(ids) for ids in encodings]))
    return pa.ListArray.from_arrays(
        offsets, np.frombuffer(b"".join(encodings), np.int32)
    )


def _decode_lists(codec: TreeCodec, id_lists: pa.Array) -> pa.Array:
    return pa.array([codec.decode(ids.values) for ids in id_lists], pa.binary())


def _encode_batches(
    codec: WorkerCached[TreeCodec],
    encode_rows: Callable[[TreeCodec, pa.Array], Iterator[tuple[slice, list[array]]]],
    decode_again: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.select(batch.schema.names[:-1])
        for row_slice, encodings in encode_rows(codec.get(), batch.columns[-1]):
            ids = _to_id_list_array(encodings)
            result = keys[row_slice].append_column("token_ids", ids)
            if decode_again:
                result = result.append_column(
                    "decoded", _decode_lists(codec.get(), ids)
                )
            yield result


def _encode_texts(
    codec: TreeCodec, texts: pa.Array
) -> Iterator[tuple[slice, list[array]]]:
    for row_slice in text_slices(texts):
        yield row_slice, [codec.encode(text) for text in texts[row_slice].to_pylist()]


def _merge_subtrees(
    codec: TreeCodec, texts: pa.Array
) -> Iterator[tuple[slice, list[array]]]:
    for row, subtrees in enumerate(texts):
        encodings = [array("i", ids.values.to_numpy().tobytes()) for ids in subtrees]
        yield slice(row, row + 1), [reduce_tree(encodings, codec.join)]
