"""Tests for benchmark contamination detection. The questions are synthetic."""

import random
import re
from collections import defaultdict
from itertools import product

import pytest

from odograph.llm import decontamination, queries
from odograph.llm.decontamination import NUMBER_WORDS, UNIT_WORDS, find_contamination
from odograph.sources import scratch
from tests.llm.support import (
    create_documents_df,
    mutate_text,
    prose,
    read_sample_column,
)
from tests.support import assert_same_rows, create_df, collect_rows

QUESTION_TEMPLATE = (
    "{a} walks {n} {u} to the market and buys {m} baskets of pears from {b}, who lives {n} {u}"
    " further down the road. How many baskets does {c} carry home?"
)
DEFAULT_SLOTS = {
    "a": "Alice",
    "b": "Bob",
    "c": "Alice",
    "n": "3",
    "m": "12",
    "u": "miles",
}


def make_question(**overrides):
    return QUESTION_TEMPLATE.format(**DEFAULT_SLOTS | overrides)


def create_benchmark_df(spark, items):
    return create_df(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_detects_verbatim_and_reparameterized_items(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(scratch, "BROADCAST_MAX_ROWS", broadcast_rows)
    number_sequence = " ".join(map(str, range(20)))
    items = [
        (1, make_question()),
        (1, make_question()),
        (2, "What is the tallest moss?"),
        (3, number_sequence),
    ]
    cases = [
        (1, f"{prose(1, 30)} {make_question()} {prose(2, 30)}", [(1, False)]),
        *[
            (
                2,
                make_question(a="Zoë", c="Zoë", b="Omar", n="4.5", m="seven", u="km"),
                [(1, True)],
            )
        ]
        * 2,
        (3, make_question().upper().replace(" ", "!!\n"), [(1, False)]),
        (4, " ".join(make_question().split()[4:19]), [(1, False)]),
        (
            5,
            f"{prose(3, 80_000)} what is the tallest moss {make_question()}",
            [(1, False), (2, False)],
        ),
        (None, number_sequence, [(3, False)]),
        # Inconsistent substitutions: one name maps to two, then two names map to one.
        (6, make_question(a="Zoë", c="Mia", b="Omar", n="5", m="9"), []),
        (7, make_question(a="Zoë", c="Zoë", b="Zoë", n="5", m="9"), []),
        (8, " ".join(make_question().split()[4:14]), []),
        (9, " ".join(map(str, range(100, 140))), []),
        (10, "What is the tallest tree?", []),
        (11, None, []),
        (12, "", []),
    ]
    docs_df = create_documents_df(
        spark, [case[:2] for case in cases], "window", "item_id", "leaks"
    )
    result_df = find_contamination(
        docs_df, create_benchmark_df(spark, [*items, (4, None), (None, ""), (5, "is")])
    )
    assert result_df.columns[2:] == ["window", "item_id", "contaminated", "leaks"]
    actual = [
        (doc_id, contaminated, [(leak["item_id"], leak["altered"]) for leak in leaks])
        for doc_id, *_, contaminated, leaks in collect_rows(result_df)
    ]
    assert_same_rows(
        actual, [(doc_id, bool(leaks), leaks) for doc_id, _, leaks in cases]
    )


def assert_leaks(spark, items, cases):
    """Assert that leaks match ``cases``, a map of text to ``[(item index, matched, altered)]``."""
    docs_df = create_documents_df(spark, enumerate(cases))
    result_df = find_contamination(
        docs_df, create_benchmark_df(spark, list(enumerate(items)))
    )
    actual = {
        text: [(leak["item_id"], leak["matched"], leak["altered"]) for leak in leaks]
        for text, leaks in collect_rows(result_df.select("text", "leaks"))
    }
    assert actual == cases


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_detects_altered_slot_heavy_items(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(scratch, "BROADCAST_MAX_ROWS", broadcast_rows)

    def format_range(start, count):
        return ", ".join(map(str, range(start, start + count)))

    items = [
        "Tom runs 5 km in 20 minutes. How many km in 3 hours?",
        f"{format_range(1, 12)} are merged with {format_range(21, 12)}",
        "Ann 3 kg, Bob 4 kg and Eve 5 kg, Joe 6 kg or Sue 7 kg, Tim 8 kg each",
        "What is 12 times 7?",
        "Rank them by age: Ann 3, Bob 4, Eve 5, Joe 6, Sue 7",
    ]
    cases = {
        "Mia runs 8 km in 45 minutes. How many km in 2 hours?": [(0, 13, True)],
        "Mia runs 8 km in 45 minutes. How many miles in 2 hours?": [],
        f"{format_range(101, 30)} are merged with {format_range(201, 30)}": [
            (1, 27, True)
        ],
        f"{format_range(101, 9)} are merged with {format_range(201, 10)} or so": [
            (1, 22, True)
        ],
        format_range(101, 60): [],
        "Al 9 g, Bo 1 g and Cy 2 g, Di 3 g or Ed 4 g, Flo 5 g each": [(2, 21, True)],
        "Al 9 g, Bo 1 g and Cy 2 g, Di 3 g": [],
        "What is 9 times 4?": [(3, 5, True)],
        "Mia is 9 times 4.": [],
        "Rank them by age: Al 9, Bo 1, Cy 2, Di 3, Ed 4": [(4, 14, True)],
        "Rank them by age: Al 9, Bo 1, Cy 2, Di 3, Al 4": [],
    }
    assert_leaks(spark, items, cases)


def test_detects_items_without_spaces_or_with_few_long_words(spark):
    items = [
        "一列火车每小时行驶80公里，它从山脚到海边需要多长时间？",
        "この町でいちばん高いタワーはどれですか",
        "ภูเขาลูกใดสูงที่สุดในโลก",
        "Explain Brownian thermodynamics",
        "火车",
    ]
    cases = {
        f"请回答{items[0]}谢谢": [(0, 25, False)],
        f"请回答{items[0].replace('80', '95')}": [(0, 25, True)],
        f"quiz{items[1]}と聞かれた": [(1, 19, False)],
        f"ถามว่า{items[2]}ครับ": [(2, 18, False)],
        "Task: Explain Brownian thermodynamics, briefly.": [(3, 3, False)],
        "Discuss Newtonian thermodynamics": [],
        "一列火车停在山脚，海边没有人。": [],
    }
    assert_leaks(spark, items, cases)


def _tokenize_with_types(text):
    """Return a ``(type, value)`` pair per token. Non-slot tokens use the word as their type."""

    def get_token_type(word):
        if word.isdigit() or word.lower() in NUMBER_WORDS:
            return "#number"
        if word.lower() in UNIT_WORDS:
            return "#unit"
        return "#name" if word[0].isupper() and word[1:2].islower() else word.lower()

    segmented_text = re.sub(r"([\u4e00-\u9fff])", r" \1 ", text)
    return [
        (get_token_type(word), word.lower())
        for word in re.findall(r"\w+", segmented_text)
    ]


def _find_matched_positions(item, text):
    """Yield the item's matched token positions by comparing all pairs of windows."""
    tokenizations, text = [
        _tokenize_with_types(item),
        _tokenize_with_types(item.lower()),
    ], _tokenize_with_types(text)
    alignments = defaultdict(list)
    for tokens, item_pos, text_pos in product(
        tokenizations, range(len(tokenizations[0]) - 7), range(len(text) - 7)
    ):
        item_ngram, text_ngram = (
            tokens[item_pos : item_pos + 8],
            text[text_pos : text_pos + 8],
        )
        types_match = all(a[0] == b[0] for a, b in zip(item_ngram, text_ngram))
        if item_ngram == text_ngram or (
            types_match
            and sum(token_type[0] != "#" for token_type, _ in item_ngram) >= 3
        ):
            alignments[text_pos - item_pos] += [
                (*token, item_ngram == text_ngram)
                for token in enumerate(item_ngram, item_pos)
            ]
    for offset, matches in alignments.items():
        slots = {
            (*token, text[pos + offset][1])
            for pos, token, _ in matches
            if token[0][0] == "#"
        }
        has_conflict = any(
            a != b and (a[1] == b[1] or (a[0] == b[0] == "#name" and a[2] == b[2]))
            for a, b in product(slots, slots)
        )
        yield from (pos for pos, _, verbatim in matches if verbatim or not has_conflict)


def test_random_variants_match_brute_force(spark):
    rng = random.Random(0)
    names = ["Alice", "Bob", "Mia"]
    items = [
        (1, make_question()),
        (2, make_question(c="Bob", m="3")),
        (3, "1 2 3 4 5 6 7 8 9 " * 2),
    ]
    texts = [None, "", items[2][1] * 2, "9 8 7 6 5 4 3 2 1 " * 3]
    for seed in range(80):
        slots = {slot: rng.choice(names) for slot in "abc"} | {
            "m": rng.choice(["3", "12"])
        }
        variant = mutate_text(make_question(**slots), seed, rng.randrange(4))
        texts.append(f"{prose(seed, seed % 7)} {variant} " * rng.choice([1, 1, 2]))

    expected = []
    for (doc_id, text), (item_id, item) in product(enumerate(texts), items):
        positions = set(_find_matched_positions(item, text or ""))
        if len(positions) >= 13:
            expected.append((doc_id, item_id, len(positions)))
    result_df = find_contamination(
        create_documents_df(spark, enumerate(texts)), create_benchmark_df(spark, items)
    )
    actual_df = result_df.selectExpr("doc_id", "inline(leaks)").select(
        "doc_id", "item_id", "matched"
    )
    assert 20 < len(expected) < 160
    assert_same_rows(collect_rows(actual_df), expected)


def test_shared_instructions_and_numeric_tables_do_not_inflate_hit_count(
    spark, monkeypatch
):
    hit_counts = []
    original_leaks = decontamination._leaks

    def spy_on_leaks(hits, min_tokens):
        hit_counts.append(hits.count())
        return original_leaks(hits, min_tokens)

    monkeypatch.setattr(decontamination, "_leaks", spy_on_leaks)
    instruction = "choose the best answer to the question below"
    items = [(n, f"{instruction} {prose(n, 12)} {f'{n} ' * 10}") for n in range(50)]
    texts = [
        (n, f"{prose(n + 100, n % 9)} {instruction} {'777 ' * 40}") for n in range(200)
    ]
    result_df = find_contamination(
        create_documents_df(spark, [*texts, items[7]]),
        create_benchmark_df(spark, items),
    )
    assert collect_rows(
        result_df.filter("contaminated").select("doc_id", "leaks.item_id")
    ) == [(7, [7])]
    assert hit_counts[0] < 3 * len(items)


def test_handles_empty_inputs(spark):
    assert (
        collect_rows(
            find_contamination(
                create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a b")])
            )
        )
        == []
    )
    result_df = find_contamination(
        create_documents_df(spark, [(1, make_question())]),
        create_benchmark_df(spark, []),
    )
    assert collect_rows(result_df) == [(1, make_question(), False, [])]


def test_query_finds_verbatim_leaks_in_sample_data_with_few_extra_matches(
    spark, sample_dir
):
    texts = read_sample_column(sample_dir, "documents", "text")
    items = read_sample_column(sample_dir, "benchmark", "text")
    verbatim = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    rows = collect_rows(queries.benchmark_leaks(spark, sample_dir))
    detected = {
        (doc_id, item_id) for doc_id, _, item_ids, *_ in rows for item_id in item_ids
    }
    assert len(rows) == len(texts)
    assert verbatim and verbatim <= detected and len(detected) <= 1.2 * len(verbatim)
