"""Fuzzy name matching. These functions run on executors, once per name or candidate pair.

This module is pickled by value, so executors do not need the package installed.
"""

from __future__ import annotations

import re
import sys
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, combinations, count
from os.path import commonprefix

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAME_LETTERS = "same_letters"
QUALIFIED = "qualified"
MISSPELLED = "misspelled"
# An edit is a deletion, insertion, substitution or adjacent transposition.
MAX_EDIT_DISTANCE = 2

# Letters are hashed into this many buckets, which bounds the signature count for any alphabet.
_LETTER_CLASSES = 32


def plain_words(name: str) -> str:
    """Normalize a name to lowercase, unaccented words separated by single spaces."""
    normalized = unicodedata.normalize("NFKD", name).casefold()
    unaccented = (char for char in normalized if not unicodedata.combining(char))
    return " ".join(
        "".join(char if char.isalnum() else " " for char in unaccented).split()
    )


def relation(alias: str, name: str) -> str | None:
    """Classify how a normalized alias matches a normalized name, or return None for no match.

    Numbers distinguish places: "zone 12" is neither a misspelling of "zone 11" nor a qualified form
    of "zone". One edit is always allowed, and two if the alias shares most of the name's
    characters, so "bonn" does not match "bern".
    """
    alias_chars = alias.replace(" ", "")
    name_chars = name.replace(" ", "")
    if alias.startswith(f"{name} ") and not alias_chars[len(name_chars) :].isdecimal():
        return QUALIFIED
    if re.findall(r"\d+", alias) != re.findall(r"\d+", name):
        return None
    if alias_chars == name_chars:
        return SAME_LETTERS
    n_shared = (Counter(alias_chars) & Counter(name_chars)).total()
    max_edits = MAX_EDIT_DISTANCE if 2 * n_shared > len(name_chars) else 1
    return (
        MISSPELLED
        if _within_edit_distance(alias_chars, name_chars, max_edits)
        else None
    )


def signatures(words: str) -> list[int]:
    """Return the blocking keys of a name.

    Each hashes the name's numbers in order and its letters in any order, with up to two letters
    deleted. Names within two edits of each other share at least one key.
    """
    total_weight = sum(_word_weights(words))
    deletable = Counter(_letter_weights(words.replace(" ", "")))
    deletable = [
        weight
        for weight, freq in deletable.items()
        for _ in range(min(freq, MAX_EDIT_DISTANCE))
    ]
    return list(
        {
            total_weight - sum(deleted)
            for n in range(MAX_EDIT_DISTANCE + 1)
            for deleted in combinations(deletable, n)
        }
    )


def signatures_sought(words: str) -> list[int]:
    """Return the blocking keys to probe: the name's own, plus one for each whole-word prefix."""
    return list({*signatures(words), *accumulate(_word_weights(words))})


def _word_weights(words: str) -> Iterator[int]:
    positions = count()
    for word in words.split():
        number_weights = (
            _hash_weight(f"number {next(positions)} {digits}")
            for digits in re.findall(r"\d+", word)
        )
        yield sum(_letter_weights(word)) + sum(number_weights)


def _letter_weights(word: str) -> Iterator[int]:
    letters = (char for char in word if not char.isdecimal())
    return (_hash_weight(f"letter {ord(char) % _LETTER_CLASSES}") for char in letters)


def _hash_weight(feature: str) -> int:
    return zlib.crc32(feature.encode()) ** 2 >> 24


def _within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    prefix_len = len(commonprefix([left, right]))
    left = left[prefix_len:]
    right = right[prefix_len:]
    if left == right or not max_edits:
        return left == right
    edited_pairs = (
        (left[1:], right),
        (left, right[1:]),
        (left[1:], right[1:]),
        (left[1::-1] + left[2:], right),
    )
    return any(_within_edit_distance(*pair, max_edits - 1) for pair in edited_pairs)
