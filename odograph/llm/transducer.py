"""A byte-level BPE tokenizer implemented as a deterministic transducer that emits token counts.

Three state machines are chained: one matches special strings, one pre-tokenizes the remaining text
into pieces as ``SPLIT_PATTERN`` does, and one tracks BPE merges within a piece. Each has bounded
memory, so their product is finite. It is too large to enumerate, so it is compiled lazily.
"""

from __future__ import annotations

import marshal
from collections.abc import Sequence
from itertools import pairwise, permutations

import numpy as np

from odograph.llm.ragged import lengths_to_offsets
from odograph.llm.vocabulary import Vocabulary, compile_pattern

# Each candidate is a possible partial token: its bytes so far, the previous token, and the number
# of tokens up to that one that have not been emitted yet.
Candidates = tuple[tuple[bytes, bytes, int], ...]
# Serialised by ``_encode_state``, so states are portable across tasks.
State = bytes

_NEW_PIECE: Candidates = ((b"", b"", 0),)

# Suffixes that ``SPLIT_PATTERN`` splits into separate pieces.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_CHAR_CLASS_REGEX = compile_pattern(
    r"(?P<space>\s)|(?P<letter>\p{L})|(?P<number>\p{N})|(?P<other>.)"
)

MAX_COMPILED_TRANSITIONS = 1_200_000
# Size (a prime) of the hash table that caches transitions for vectorised NumPy lookups.
_HASH_TABLE_SIZE = 4_194_301
# A transition maps (state, character) to (state, count). Each pair is packed into one integer, with
# the second element in this many low bits.
_LOW_BITS = 21
_LOW_MASK = 2**_LOW_BITS - 1
_HASH_MULTIPLIER = 2_654_435_761


def _encode_state(
    special_prefix: str, kind: str, buffered: str, candidates: Candidates
) -> State:
    """Serialise a state: a partially matched special string, the current piece's character class,
    the buffered characters that need lookahead to be assigned to a piece, and the candidates.
    """
    # Marshal version 2 has no back references, so equal states serialise to equal bytes.
    return marshal.dumps((special_prefix, kind, buffered, candidates), 2)


START_STATE = _encode_state("", "", "", _NEW_PIECE)


class CountingTransducer:
    """A transducer that reads characters and emits the number of newly finalised tokens."""

    def __init__(self, vocabulary: Vocabulary):
        specials = vocabulary.special_strings
        if any(a in b for a, b in permutations(specials, 2)):
            raise ValueError("no special string may contain another")
        self._vocabulary = vocabulary
        self._special_chars = set("".join(specials))
        self._special_starts = {""} | {
            s[:n] for s in specials for n in range(len(s) + 1)
        }
        self._token_starts = {t[:n] for t in vocabulary.ranks for n in range(1, len(t))}
        self._forget()

    def run(self, state: State, text: str) -> tuple[State, int]:
        """Consume ``text`` and return the final state and the number of tokens emitted."""
        state_ids, total = [self._number(state)], 0
        for char in text:
            self._make_room(state_ids)
            transition = self._transition(state_ids[0] << _LOW_BITS | ord(char))
            state_ids[0], total = transition >> _LOW_BITS, total + (
                transition & _LOW_MASK
            )
        return self._states[state_ids[0]], total

    def run_abreast(
        self, states: Sequence[State], texts: Sequence[str]
    ) -> list[tuple[State, int]]:
        """Apply a vectorised ``run`` to many texts, advancing all by one character per step."""
        lengths = np.array([len(text) for text in texts], dtype=np.int64)
        chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.int32)
        longest_first = np.argsort(-lengths)
        starts = lengths_to_offsets(lengths)[longest_first]
        state_ids = np.array(
            [self._number(states[i]) for i in longest_first], dtype=np.int64
        )
        totals = np.zeros_like(state_ids)

        active_counts = len(texts) - np.cumsum(np.bincount(lengths))[:-1]
        for step, n_active in enumerate(active_counts.tolist()):
            self._make_room(state_ids)
            keys = state_ids[:n_active] << _LOW_BITS | chars[starts[:n_active] + step]
            transitions = self._transitions(keys)
            state_ids[:n_active] = transitions >> _LOW_BITS
            totals[:n_active] += transitions & _LOW_MASK
        return [
            (self._states[state_ids[i]], int(totals[i]))
            for i in np.argsort(longest_first)
        ]

    def finish(self, state: State) -> int:
        """Return the number of tokens left to emit if the text ends in ``state``."""
        special_prefix, kind, buffered, candidates = marshal.loads(state)
        (_, _, candidates), emitted = self._read(
            kind, buffered + special_prefix, candidates, at_end=True
        )
        return emitted + candidates[-1][2]

    def synchronising_length(self, text: str) -> int | None:
        """Return the prefix length after which the state no longer depends on the entry state.

        This holds once a new piece is guaranteed to have started. Returns None if ``text`` has no
        such position.
        """
        for length, (prev_char, char) in enumerate(pairwise(text), start=2):
            is_ambiguous = "'" in (prev_char, char) or prev_char in self._special_chars
            if not is_ambiguous and char not in self._special_starts:
                if _classify_char(char) not in ("space", _classify_char(prev_char)):
                    return length
        return None

    def _forget(self) -> None:
        self._states: list[State] = []
        self._numbers: dict[State, int] = {}
        self._table: dict[int, int] = {}
        self._slots: np.ndarray | None = None
        self._may_follow: dict[int, bool] = {}

    def _make_room(self, state_ids: list[int] | np.ndarray) -> None:
        """If the transition table is full, clear the caches and reassign ``state_ids`` in place."""
        if len(self._table) >= MAX_COMPILED_TRANSITIONS:
            states = [self._states[state_id] for state_id in state_ids]
            self._forget()
            state_ids[:] = [self._number(state) for state in states]

    def _number(self, state: State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _transitions(self, keys: np.ndarray) -> np.ndarray:
        if self._slots is None:
            self._slots = np.full((_HASH_TABLE_SIZE, 2), -1)
        slot_idx = (
            (keys >> _LOW_BITS) + (keys & _LOW_MASK) * _HASH_MULTIPLIER
        ) % _HASH_TABLE_SIZE
        entries = self._slots.take(slot_idx, axis=0)
        (cache_misses,) = (entries[:, 0] != keys).nonzero()
        if len(cache_misses):
            entries[cache_misses] = [
                (key, self._transition(key)) for key in keys[cache_misses].tolist()
            ]
            self._slots[slot_idx[cache_misses]] = entries[cache_misses]
        return entries[:, 1]

    def _transition(self, key: int) -> int:
        if key not in self._table:
            next_state, emitted = self._step(
                self._states[key >> _LOW_BITS], chr(key & _LOW_MASK)
            )
            self._table[key] = self._number(next_state) << _LOW_BITS | emitted
        return self._table[key]

    def _step(self, state: State, char: str) -> tuple[State, int]:
        special_prefix, kind, buffered, candidates = marshal.loads(state)
        special_prefix += char
        while special_prefix not in self._special_starts:
            buffered = buffered + special_prefix[0]
            special_prefix = special_prefix[1:]
        if special_prefix in self._vocabulary.special_strings:
            return (
                START_STATE,
                self.finish(_encode_state("", kind, buffered, candidates)) + 1,
            )
        piece_state, emitted = self._read(kind, buffered, candidates, at_end=False)
        return _encode_state(special_prefix, *piece_state), emitted

    def _read(
        self, kind: str, text: str, candidates: Candidates, at_end: bool
    ) -> tuple[tuple[str, str, Candidates], int]:
        total = 0
        while text and (boundary := _find_piece_boundary(kind, text, at_end)):
            length, starts_new_piece, kind = boundary
            if starts_new_piece:
                total = total + candidates[-1][2]
                candidates = _NEW_PIECE
            for byte in text[:length].encode():
                candidates, emitted = self._merge_byte(candidates, bytes([byte]))
                total += emitted
            text = text[length:]
        if text and _classify_char(text[0]) != kind:
            # The current piece has ended regardless of what follows. Flushing it now collapses
            # many equivalent states.
            return ("", text, _NEW_PIECE), total + candidates[-1][2]
        return (kind, text, candidates), total

    def _merge_byte(
        self, candidates: Candidates, byte: bytes
    ) -> tuple[Candidates, int]:
        """Extend the candidates by one byte and return them with the number of finalised tokens.

        A token sequence is a valid encoding if and only if every adjacent pair is unchanged when
        encoded on its own. So exactly one token ending with this byte can follow its predecessor.
        """
        extended = [
            (prefix + byte, prev_token, n_pending)
            for prefix, prev_token, n_pending in candidates
        ]
        last_token, _, n_pending = next(
            c for c in extended if self._ends_encoding(c[1], c[0])
        )
        viable = [
            *(c for c in extended if c[0] in self._token_starts),
            (b"", last_token, n_pending + 1),
        ]
        emitted = min(n_pending for _, _, n_pending in viable)
        return (
            tuple(
                (prefix, prev_token, n_pending - emitted)
                for prefix, prev_token, n_pending in viable
            ),
            emitted,
        )

    def _ends_encoding(self, prev_token: bytes, token: bytes) -> bool:
        ranks = self._vocabulary.ranks
        if not prev_token or token not in ranks:
            return token in ranks
        pair_key = ranks[prev_token] * len(ranks) + ranks[token]
        if pair_key not in self._may_follow:
            self._may_follow[pair_key] = (
                self._vocabulary.merge(prev_token + token)[-1] == token
            )
        return self._may_follow[pair_key]


def _classify_char(char: str) -> str:
    return _CHAR_CLASS_REGEX.match(char).lastgroup


def _find_piece_boundary(
    current_kind: str, text: str, at_end: bool
) -> tuple[int, bool, str] | None:
    """Assign the start of ``text`` to a piece.

    Returns the number of characters consumed, whether they start a new piece, and the character
    class that may extend it, or None if more lookahead is needed.
    """
    kind = _classify_char(text[0])
    if kind == "space":
        if len(text) > 1 and (next_kind := _classify_char(text[1])) != "space":
            return (2, True, next_kind) if text[0] == " " else (1, True, "")
        if len(text) == 1 and not at_end:
            return None
    elif text[0] == "'" and current_kind != "other":
        for contraction in _CONTRACTIONS:
            if text.startswith(contraction):
                return len(contraction), True, ""
            if contraction.startswith(text) and not at_end:
                return None
    return 1, kind != current_kind, kind
