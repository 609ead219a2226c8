"""Load byte-level BPE vocabularies and apply their merges to pre-tokenized text."""

from __future__ import annotations

import base64
import json
import os
import sys
import unicodedata
from dataclasses import dataclass
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import groupby
from pathlib import Path

import regex

# Pre-tokenization pattern of byte-level tokenizers. Each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added in Unicode 16, which Python only supports from version 3.14.
_ADDED_IN_UNICODE_16 = """
    1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D40-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B
    1138E 11390-113B5 113B7 113D1 113D3 116D0-116E3 11BC0-11BE0 11BF0-11BF9 13460-143FA 16100-1611D
    16130-16139 16D40-16D6C 16D70-16D79 18CFF 1CCF0-1CCF9 1E5D0-1E5ED 1E5F0-1E5FA
"""


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks (lowest merges first) and special strings that always encode as one token.

    As in any trained vocabulary, merging a token's bytes must produce that token.
    """

    ranks: dict[bytes, int]
    special_strings: tuple[str, ...] = ()

    def merge(self, piece: bytes) -> list[bytes]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no merge applies."""
        get_rank, size = self.ranks.get, len(piece)
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        pairs = ((get_rank(piece[i : i + 2]), i, i + 2) for i in range(size - 1))
        heap = [pair for pair in pairs if pair[0] is not None]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heappush(heap, (rank, start, ends[end]))
            if (
                start
                and (rank := get_rank(piece[prev_starts[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_starts[start], end))
        return [piece[start:end] for start, end in enumerate(ends) if end]


def compile_pattern(pattern: str) -> regex.Pattern:
    """Compile a pattern, restricting letters and numbers to Unicode 16 to match the tokenizers."""
    restricted = regex.sub(
        r"\\p\{[LN]\}", rf"[\g<0>--{_post_unicode_16_chars()}]", pattern
    )
    return regex.compile(restricted, regex.V1)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def read_rank_file(path: str | Path) -> Vocabulary:
    """Read a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in lines})


def read_tokenizer_json(path: str | Path) -> Vocabulary:
    """Read a plain byte-level BPE tokenizer in the ``tokenizers`` library's JSON format."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added = spec["added_tokens"]
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(token[key] for token in added for key in ("single_word", "lstrip", "rstrip")),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    byte_decoder = _unicode_to_bytes()
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merged = ("".join(pair).translate(byte_decoder).encode("latin-1") for pair in pairs)
    tokens = [*(bytes([byte]) for byte in range(256)), *merged]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return Vocabulary(ranks, tuple(token["content"] for token in added))


def _unicode_to_bytes() -> dict[int, int]:
    """Map placeholder code points (U+0100 onwards) back to the space and non-printable bytes."""
    escaped_bytes = (
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    )
    return dict(enumerate(escaped_bytes, start=256))


@cache
def _post_unicode_16_chars() -> str:
    """Build a character class of the post-Unicode 16 letters and numbers ``regex`` supports."""
    spans = (
        [int(bound, 16) for bound in span.split("-")]
        for span in _ADDED_IN_UNICODE_16.split()
    )
    added_in_16 = {
        codepoint for bounds in spans for codepoint in range(bounds[0], bounds[-1] + 1)
    }
    supported = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode))))
    newer = {
        ord(char) for char in supported if unicodedata.category(char) == "Cn"
    } - added_in_16
    codepoints = [*sorted(newer), sys.maxunicode]
    runs = (
        list(run)
        for _, run in groupby(enumerate(codepoints), lambda item: item[1] - item[0])
    )
    ranges = "".join(f"{chr(run[0][1])}-{chr(run[-1][1])}" for run in runs)
    # The leading range check short-circuits for most characters.
    return f"[{chr(codepoints[0])}-{chr(codepoints[-1])}&&[{ranges}]]"
