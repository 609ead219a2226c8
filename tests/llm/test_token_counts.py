"""Test token counts against the tokenizers library."""

import json
from functools import partial
from itertools import accumulate
from operator import concat

import pytest
from tokenizers import Tokenizer

from odograph.llm import queries, transducer
from odograph.llm.token_counts import (
    StateMap,
    compose,
    count_tokens,
    prefix_scan,
    build_state_maps,
)
from odograph.llm.transducer import START_STATE, CountingTransducer
from odograph.llm.vocabulary import read_tokenizer_json, resolve_tokenizer_path
from tests.llm.support import (
    awkward_text,
    create_documents_df,
    prose,
    read_sample_column,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def vocabulary():
    return read_tokenizer_json(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def true_count():
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("chunk_chars", [1, 2, 5, 11])
def test_composed_state_maps_count_exactly_for_any_chunk_size(
    vocabulary, true_count, chunk_chars
):
    counter = CountingTransducer(vocabulary)
    for text in map(awkward_text, range(chunk_chars * 1000, chunk_chars * 1000 + 300)):
        chunks = [text[i : i + chunk_chars] for i in range(0, len(text), chunk_chars)]
        state_maps = [StateMap("", START_STATE), *build_state_maps(counter, chunks)]
        composed = prefix_scan(state_maps, partial(compose, counter))[-1]
        assert composed.emitted + counter.finish(composed.exit) == true_count(
            text
        ), repr(text)


def test_character_classes_match_reference_tokenizer(vocabulary, true_count):
    counter = CountingTransducer(vocabulary)
    code_points = [
        *range(0x800),
        *range(0x800, 0xD800, 23),
        *range(0xE000, 0x32000, 101),
    ]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    for text, (state, emitted) in zip(
        texts, counter.run_abreast([START_STATE] * len(texts), texts)
    ):
        assert emitted + counter.finish(state) == true_count(text), ascii(text)


def test_resetting_full_transition_table_preserves_counts(
    vocabulary, true_count, monkeypatch
):
    monkeypatch.setattr(transducer, "MAX_COMPILED_TRANSITIONS", 300)
    counter = CountingTransducer(vocabulary)
    texts = [prose(seed, 60) for seed in range(8)]
    batch_results = counter.run_abreast([START_STATE] * len(texts), texts)
    assert batch_results == [counter.run(START_STATE, text) for text in texts]
    assert [n + counter.finish(state) for state, n in batch_results] == list(
        map(true_count, texts)
    )


def test_prefix_scan_returns_every_prefix():
    for length in range(20):
        letters = [chr(97 + n) for n in range(length)]
        assert prefix_scan(letters, concat) == list(accumulate(letters))


def test_count_tokens_handles_edge_cases(spark, vocabulary, true_count):
    rows = [
        *((n, awkward_text(n)) for n in range(10, 60)),
        *[
            (1, None),
            (2, ""),
            (None, "no id"),
            (3, prose(1, 40)),
            (3, prose(1, 40)),
            (3, "other"),
        ],
        *[(4, prose(2, 50_000)), (5, "b" + "a" * 20_000)],
    ]
    docs = create_documents_df(spark, rows, "id", "lead", "n_tokens", "chunks")
    counts = count_tokens(docs, vocabulary, chunk_chars=64).drop("running_tokens")
    expected = [
        (key, len((text or "").encode()), true_count(text)) for key, text in rows
    ]
    assert_same_rows(collect_rows(counts), expected)
    assert collect_rows(count_tokens(create_documents_df(spark, []), vocabulary)) == []


def test_running_counts_match_prefix_counts_at_chunk_boundaries(
    spark, vocabulary, true_count
):
    text = prose(3, 50)
    ((*_, running_counts),) = collect_rows(
        count_tokens(create_documents_df(spark, [(1, text)]), vocabulary, chunk_chars=9)
    )
    assert running_counts == [true_count(text[: i + 9]) for i in range(0, len(text), 9)]


def test_rejects_unsupported_tokenizer(tmp_path):
    spec = json.loads(
        resolve_tokenizer_path(queries.COUNTING_TOKENIZER).read_text(encoding="utf-8")
    )
    (tmp_path / "lower.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_tokenizer_json(tmp_path / "lower.json")


def test_query_matches_reference_on_sample_data(spark, sample_dir, true_count):
    texts = read_sample_column(sample_dir, "documents", "text").items()
    expected = [
        (key, len(text.encode()), n := true_count(text), n > 512) for key, text in texts
    ]
    assert_same_rows(collect_rows(queries.token_counts(spark, sample_dir)), expected)
