"""Test SimHash grouping against a brute-force Python reference implementation."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from odograph.llm import queries, simhash
from odograph.sources import scratch
from tests.llm.support import (
    find_connected_components,
    create_documents_df,
    mutate_text,
    prose,
    read_sample_column,
)
from tests.support import assert_same_rows, create_df, collect_rows


def compute_expected_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    bit_counts = [column.count("1") for column in zip(*hashes)]
    return sum(
        1 << bit
        for bit, count in enumerate(reversed(bit_counts))
        if 2 * count > len(hashes)
    )


def compute_expected_groups(texts):
    fingerprints = {
        key: compute_expected_fingerprint(text) for key, text in texts.items()
    }
    groups = find_connected_components(
        list(texts), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    return [(key, fingerprints[key], groups[key]) for key in texts]


@pytest.mark.parametrize(("max_distance", "segments"), [(3, 2), (3, 4), (7, 3)])
def test_hamming_edges_connect_all_fingerprints_within_max_distance(
    spark, monkeypatch, max_distance, segments
):
    monkeypatch.setattr(simhash, "PAGE_SIZE", 3)
    monkeypatch.setattr(scratch, "BROADCAST_MAX_ROWS", 0)
    rng = random.Random(segments)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(5))]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 1))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    signed_values = sorted({(value + 2**63) % 2**64 - 2**63 for value in values})

    fingerprints_df = create_df(
        spark, [(value,) for value in signed_values], "fingerprint bigint"
    )
    edges = set(
        map(
            frozenset,
            collect_rows(
                simhash.find_hamming_edges(fingerprints_df, max_distance, segments)
            ),
        )
    )
    expected = find_connected_components(
        signed_values, lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    assert (
        find_connected_components(
            signed_values, lambda a, b: frozenset((a, b)) in edges
        )
        == expected
    )


def test_grouping_and_deduplication_handle_edge_cases(spark):
    texts = {
        **{1: None, 2: "", 3: " \r\n", 4: "One", 5: "oNE"},
        **{6: "É two", 7: "é\vtwo", 8: "a\xa0b c d"},
        **{-9: prose(1, 70_000), 10: mutate_text(prose(1, 70_000), 1, 5)},
        **{n: mutate_text(prose(2, 300), n, n % 4) for n in range(100, 160)},
    }
    expected = compute_expected_groups(texts)
    docs = create_documents_df(
        spark, [*texts.items(), (5, "oNE"), (None, "one")], "id", "fingerprint"
    )
    signed_rows = collect_rows(simhash.simhash_groups(docs))
    actual = [(key, value % 2**64, group) for key, value, group in signed_rows]
    shared_fingerprint = compute_expected_fingerprint("one")
    assert_same_rows(
        actual, [*expected, (5, shared_fingerprint, 4), (None, shared_fingerprint, 4)]
    )

    expected_deduplicated = [
        (key, texts[key]) for key, _, group in expected if key == group
    ] + [(None, "one")]
    deduplicated = collect_rows(simhash.drop_near_duplicates(docs))
    assert_same_rows(
        deduplicated, [(*row, "id", "fingerprint") for row in expected_deduplicated]
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(simhash.simhash_groups(create_documents_df(spark, []))) == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    groups = compute_expected_groups(
        read_sample_column(sample_dir, "documents", "text")
    )
    expected = [(key, f"{value:016x}", group) for key, value, group in groups]
    assert_same_rows(
        collect_rows(queries.simhash_near_duplicates(spark, sample_dir)), expected
    )
