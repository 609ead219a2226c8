"""Tests for line deduplication against a reference that compares each line to all earlier ones."""

import random

import pytest

from odograph.llm import line_dedup
from odograph.llm.line_dedup import remove_similar_lines
from odograph.sources import scratch
from tests.llm.support import create_documents_df, mutate_text, prose, generate_words
from tests.support import assert_same_rows, collect_rows


def reference_dedup_lines(rows, min_jaccard):
    seen_word_sets = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for line_no, line in enumerate(lines):
            if words := frozenset(line.lower().encode().split()):
                if any(
                    len(words & other) / len(words | other) >= min_jaccard
                    for other in seen_word_sets
                ):
                    removed.append(line_no)
                seen_word_sets.add(words)
        yield doc_id, removed, "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )


def generate_lines_near_threshold():
    rng = random.Random(0)
    vocabulary = sorted(set(generate_words(0, 150)))
    lines = [rng.sample(vocabulary, size) for size in (1, 2, 4, 5, 9, 10, 20, 40, 80)]
    for _ in range(900):
        line = rng.choice(lines)
        line = rng.sample(line, max(len(line) - rng.randrange(3), 0))
        lines.append(line + rng.choices(vocabulary, k=rng.randrange(4)))
    rng.shuffle(lines)
    return [(n - 50, "\n".join(map(" ".join, lines[n::150]))) for n in range(150)]


@pytest.mark.parametrize(
    ("min_jaccard", "crowded"), [(0.8, False), (0.8, True), (0.5, False)]
)
def test_removes_only_near_duplicates_of_earlier_lines(
    spark, monkeypatch, min_jaccard, crowded
):
    if crowded:
        monkeypatch.setattr(line_dedup, "POSTINGS_PER_BUCKET", 120)
        monkeypatch.setattr(line_dedup, "STRIP_LINES", 16)
        monkeypatch.setattr(scratch, "BROADCAST_MAX_ROWS", 0)
    rows = generate_lines_near_threshold()
    result_df = remove_similar_lines(
        create_documents_df(spark, rows), min_jaccard=min_jaccard
    )
    assert_same_rows(
        collect_rows(result_df.drop("text")), reference_dedup_lines(rows, min_jaccard)
    )


def test_handles_edge_case_rows(spark):
    long_line = prose(1, 60_000)
    repeated_lines = "same again\n" * 20_000
    cases = [
        (1, None, [], None),
        (2, "", [], ""),
        (3, "a b c d\n\n \n\nA B\tC D E\r\na b c", [4], "a b c d\n\n \n\na b c"),
        (None, "a b c d", [], "a b c d"),
        *[(4, "twice here\nd c b a", [1], "twice here")] * 2,
        (4, "same id", [], "same id"),
        (5, long_line, [], long_line),
        (6, mutate_text(long_line, 2, 50), [0], ""),
        (7, repeated_lines, list(range(1, 20_000)), "same again\n"),
    ]
    docs_df = create_documents_df(
        spark, [case[:2] for case in cases], "lines", "removed", "kept_text"
    )
    result_df = remove_similar_lines(docs_df)
    assert result_df.columns[2:] == ["lines", "removed", "removed_lines", "kept_text"]
    assert_same_rows(collect_rows(result_df.drop("lines", "removed")), cases)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_similar_lines(create_documents_df(spark, []))) == []
