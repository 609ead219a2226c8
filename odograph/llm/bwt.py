"""Multi-string Burrows-Wheeler transforms (BWTs), and merging them without re-sorting.

Strings are arrays of positive integers, concatenated with a zero terminator after each.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from odograph.llm.ragged import lengths_to_offsets


def add_terminators(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Shift zero-based symbols up by one and append a zero terminator to each string."""
    return np.insert(symbols.astype(np.int64) + 1, np.cumsum(lengths), 0)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes still tied."""
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    depth = 62 // symbol_bits
    keys = np.zeros(size, dtype=np.int64)
    padded = np.append(text, np.zeros(depth, dtype=np.int64))
    for offset in range(depth):
        keys = keys << symbol_bits | padded[offset : offset + size]

    suffixes, tied = np.arange(size), np.arange(size)
    # Ranks past the end of the text are negative and decreasing, so shorter suffixes sort first.
    ranks = -np.arange(2 * size + depth)
    while len(tied):
        order = np.argsort(keys)
        keys, starts = keys[order], suffixes[tied[order]]
        is_new_key = np.append(True, keys[1:] != keys[:-1])
        suffixes[tied], ranks[starts] = starts, np.maximum.accumulate(tied * is_new_key)
        still_tied = ~(is_new_key & np.append(is_new_key[1:], True))
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = (ranks[starts] << 32) + ranks.take(starts + depth, mode="clip")
        depth *= 2
    return suffixes


def merge(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs by the first ``depth`` symbols of their suffixes.

    Rows are numbered consecutively across all transforms. Returns the row indices in merged order
    and each row's longest common prefix (LCP) length with the previous row. The reported LCP is
    exactly ``depth`` if the true LCP is at least that long, and otherwise more than half of it.

    The interleave is initially correct to one symbol and is refined in passes (Holt and McMillan,
    2014). Rows that are still tied form a block, and the pass in which a block splits gives their
    LCP (Egidi and Manzini, 2017). Here each pass looks ahead by the depth already sorted, so the
    depth doubles. The rows of each transform stay in order, so a pass only merges sorted runs.
    """
    first_symbols, next_rows = map(np.concatenate, zip(*_first_columns(transforms)))
    # Give each terminator a unique key so that no two compare equal.
    keys = np.where(
        first_symbols == 0,
        np.arange(len(first_symbols)) - len(first_symbols),
        first_symbols,
    )
    order, blocks, is_tied = _merge_sorted_runs(keys)
    lcp = is_tied.astype(np.int32)

    sorted_depth = 1
    prefix_end_rows = np.arange(len(first_symbols))
    for passes_left in reversed(range((depth - 1).bit_length())):
        target_depth = -(-depth >> passes_left)
        lookahead_rows = (
            next_rows.take(prefix_end_rows)
            if target_depth == 2 * sorted_depth
            else prefix_end_rows
        )
        order, blocks, is_tied = _merge_sorted_runs(
            blocks << 32 | blocks.take(lookahead_rows)
        )
        sorted_depth = target_depth
        prefix_end_rows = prefix_end_rows.take(lookahead_rows)
        np.putmask(lcp, is_tied, sorted_depth)
    return order, lcp


def _first_columns(
    transforms: Sequence[np.ndarray],
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each row's first symbol and next-suffix row. Terminator rows map to themselves."""
    columns = []
    for bwt, offset in zip(
        transforms, lengths_to_offsets([len(bwt) for bwt in transforms])
    ):
        next_rows = np.argsort(bwt, kind="stable")
        first_symbols = bwt[next_rows]
        columns.append(
            (
                first_symbols,
                offset + np.where(first_symbols == 0, np.arange(len(bwt)), next_rows),
            )
        )
    return columns


def _merge_sorted_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted runs of keys. Return the order, each row's block id and a duplicate-key mask."""
    # For 64-bit keys this is Timsort, which finds the runs and merges them.
    order = np.argsort(keys, kind="stable")
    keys = keys.take(order)
    is_tied = np.append(False, keys[1:] == keys[:-1])
    blocks = np.empty_like(order)
    blocks[order] = np.cumsum(~is_tied)
    return order, blocks, is_tied
