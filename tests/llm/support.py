"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

Document = tuple[int | None, str | None]

_SYLLABLES = "ka lo mi nu pe ra si to vu ze ön ça 日本".split()
# Tokenizer edge cases: contractions, whitespace variants, multibyte characters and special tokens.
_FRAGMENTS = [
    *"' s re l ll v e a aaaa the 1 23 . ===== é 日本 😀 < <| endoftext |> <|endoftext|>".split(),
    *" \n\t\0\x1c\x85\xa0\u2003",
]


def generate_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, count: int) -> str:
    return " ".join(generate_words(seed, count))


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for replacement in generate_words(seed, num_edits):
        words[rng.randrange(len(words))] = replacement
    return " ".join(words)


def awkward_text(seed: int) -> str:
    rng = random.Random(seed)
    fragments = rng.choices(_FRAGMENTS, k=rng.randrange(25))
    return "".join(fragment * rng.choice([1, 1, 1, 1, 2, 30]) for fragment in fragments)


def create_documents_df(
    spark: SparkSession, rows: Iterable[Document], *extra_columns: str
) -> DataFrame:
    """Create a multi-partition documents DataFrame, filling each extra column with its name."""
    df = create_df(spark, list(rows), "doc_id bigint, text string").repartition(3)
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in extra_columns))


def read_sample_column(data_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a sample table into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column].to_pylist()))


def find_connected_components(
    ids: Sequence[int], has_edge: Callable[[int, int], bool]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component by checking all pairs."""
    component_ids = {node: node for node in ids}
    for src, dst in combinations(ids, 2):
        if component_ids[src] != component_ids[dst] and has_edge(src, dst):
            min_id, max_id = sorted([component_ids[src], component_ids[dst]])
            component_ids = {
                key: min_id if value == max_id else value
                for key, value in component_ids.items()
            }
    return component_ids
