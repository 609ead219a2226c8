"""FM-index backed by a wavelet tree, with vectorized backward search."""

from __future__ import annotations

import numpy as np

from odograph.llm import bwt
from odograph.llm.ragged import lengths_to_offsets


class WaveletTree:
    """A sequence stored as one bit per symbol per level, with a small rank directory.

    Uses the wavelet matrix layout: the nodes of each level form one bit vector, zeros first.
    """

    def __init__(self, symbols: np.ndarray):
        alphabet = np.arange(symbols.max() + 1)
        self._levels = []
        for level in range(int(alphabet[-1]).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            padded = np.pad(bits, (0, 64 - len(bits) % 64))
            words = np.packbits(padded, bitorder="little").view("<u8")
            self._levels.append(
                (words, lengths_to_offsets(np.bitwise_count(words)), np.sum(~bits))
            )
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self._leaf_starts = self._descend(alphabet, np.zeros_like(alphabet))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for level, (words, word_ranks, num_zeros) in enumerate(self._levels):
            word_idx = positions >> 6
            low_mask = ~(-1 << (positions & 63)).view(np.uint64)
            rank1 = word_ranks.take(word_idx) + np.bitwise_count(
                words.take(word_idx) & low_mask
            )
            positions = np.where(
                symbols >> level & 1, num_zeros + rank1, positions - rank1
            )
        return positions


class FMIndex:
    """FM-index over strings concatenated by ``bwt.add_terminators``, each with a document id."""

    def __init__(self, text: np.ndarray, doc_ids: np.ndarray):
        suffixes = bwt.suffix_array(text)
        last_column = text[suffixes - 1]
        self._size = len(text)
        self._tree = WaveletTree(last_column)
        self._rows_before = lengths_to_offsets(np.bincount(text))
        self._common = _RangeMin(
            np.append(_build_lcp_array(text, suffixes, last_column), 0)
        )
        self._ids, doc_ranks = np.unique(doc_ids, return_inverse=True)
        self._holders = _RangeMin(doc_ranks[lengths_to_offsets(text == 0)[suffixes]])

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, id_limits: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of each query.

        A query only matches documents whose id is less than its entry in ``id_limits``.

        All queries are scanned right to left in lockstep. Each tracks the suffix array interval of
        its current match and prepends the next symbol with a backward step. If no earlier document
        contains the result, the match is first shortened from the right (Ohlebusch, Gog and
        Kügel, 2010).
        """
        statistics = np.zeros(len(symbols), dtype=np.int32)
        offsets = lengths_to_offsets(lengths)
        starts = offsets[:-1]
        pos = offsets[1:] - 1
        id_limits = np.searchsorted(self._ids, id_limits)
        match_len = np.zeros_like(pos)
        intervals = np.stack([match_len, match_len + self._size])
        while (active := pos >= starts).any():
            starts = starts[active]
            pos = pos[active]
            id_limits = id_limits[active]
            match_len = match_len[active]
            intervals = intervals[:, active]
            extended = self._backward_step(symbols[pos], intervals)
            can_extend = extended[0] < extended[1]
            can_extend[can_extend] = (
                self._holders.least(*extended[:, can_extend]) < id_limits[can_extend]
            )
            shorten = ~can_extend & (match_len > 0)

            intervals = np.where(can_extend, extended, intervals)
            match_len = match_len + can_extend
            statistics[pos] = match_len
            intervals[:, shorten], match_len[shorten] = self._enclosing(
                *intervals[:, shorten]
            )
            pos = pos - ~shorten
        return statistics

    def _backward_step(self, symbols: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        in_alphabet = symbols < len(self._rows_before) - 1
        symbols = symbols * in_alphabet
        return (
            self._rows_before[symbols] + self._tree.rank(symbols, intervals)
        ) * in_alphabet

    def _enclosing(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP interval of each match and its prefix length.

        The parent represents the longest prefix that occurs more often than the match itself.
        """
        length = np.maximum(self._common.values[low], self._common.values[high])
        low, high = self._common.widen(low + 1, high, length)
        return np.stack([np.maximum(low - 1, 0), np.minimum(high, self._size)]), length


class _RangeMin:
    """Sparse table for range minimum queries, storing the minimum of each power-of-two range."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self._table = np.full(
            (len(values).bit_length(), len(values) + 1), -1, dtype=np.int32
        )
        self._table[0, :-1] = values
        for level in range(1, len(self._table)):
            prev_mins = self._table[level - 1]
            half = 1 << level - 1
            self._table[level, :-half] = np.minimum(prev_mins[:-half], prev_mins[half:])

    def least(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level = np.log2(high - low).astype(int)
        return np.minimum(
            self._table[level, low], self._table[level, high - (1 << level)]
        )

    def widen(
        self, low: np.ndarray, high: np.ndarray, threshold: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each range in both directions while values are at least ``threshold``."""
        for level in reversed(range(len(self._table))):
            mins, step = self._table[level], 1 << level
            low = low - step * (mins.take(np.maximum(low - step, -1)) >= threshold)
            high = high + step * (mins.take(high) >= threshold)
        return low, high


def _build_lcp_array(
    text: np.ndarray, suffixes: np.ndarray, last_column: np.ndarray
) -> np.ndarray:
    """Build the longest common prefix (LCP) array, stopping at string terminators.

    If adjacent suffixes are preceded by the same symbol, their common prefix ends where that of the
    suffix one text position earlier does. Only the remaining (irreducible) values need a direct
    comparison (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    rows = np.flatnonzero(
        (last_column[1:] != last_column[:-1]) | (last_column[1:] == 0)
    )
    ends = np.arange(len(text))
    starts = suffixes[rows + 1]
    prev_pos = suffixes[rows]
    while len(starts):
        is_match = (text[ends[starts]] == text[prev_pos]) & (text[prev_pos] > 0)
        starts = starts[is_match]
        prev_pos = prev_pos[is_match] + 1
        ends[starts] += 1
    return np.maximum.accumulate(ends)[suffixes] - suffixes
