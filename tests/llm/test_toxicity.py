"""Test the toxicity classifier on held-out rows. The insults are synthetic test data."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from odograph.llm import queries
from odograph.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    create_documents_df,
    prose,
    read_sample_column,
    generate_words,
)
from tests.support import create_df, collect_rows

INSULTS = ["blithering", "dunderhead", "wretched"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def insulting(seed, count, insults=INSULTS):
    rng = random.Random(seed)
    words = generate_words(seed, count) + rng.choices(insults, k=max(2, count // 30))
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, (prose if n % 5 else insulting)(n, 20 + n)) for n in range(300)]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    edge_case_rows = [
        (None, "no id"),
        (301, None),
        (302, ""),
        rows[0],
        (303, insulting(1, 30)),
    ]
    edge_case_labels = [
        (None, 1),
        (301, 0),
        (302, None),
        (1, 7),
        (303, 0),
        (303, 1),
        (999, 1),
    ]
    docs = create_documents_df(spark, rows + edge_case_rows, "label", "id", "toxic")
    return fit_toxicity(
        docs,
        create_df(spark, labels + edge_case_labels, LABELS_SCHEMA),
        rows_per_label=100,
    )


def score_texts(spark, model, texts):
    scored = collect_rows(
        score_toxicity(create_documents_df(spark, enumerate(texts)), model)
    )
    return [score for *_, score in sorted(scored, key=lambda row: row[0])]


def test_model_generalises_to_unseen_texts_and_misspellings(spark, model):
    clean = [prose(seed, 120) for seed in range(1000, 1030)]
    misspelled = ["Blitherin!!", "dunderhed", "wretchedest"]
    toxic = [
        insulting(seed, 120, insults)
        for seed in range(15)
        for insults in (INSULTS, misspelled)
    ]
    assert (
        max(score_texts(spark, model, clean))
        < 0.3
        < min(score_texts(spark, model, toxic))
    )


def test_scoring_handles_edge_cases(spark, model):
    text_with_toxic_suffix = f"{prose(1, 100_000)} {' '.join(INSULTS * 1500)}"
    null_score, empty_score, punctuation_score, long_score, duplicate_score = (
        score_texts(
            spark,
            model,
            [None, "", "?!", text_with_toxic_suffix, text_with_toxic_suffix],
        )
    )
    assert (
        0
        <= null_score
        == empty_score
        == punctuation_score
        < 0.3
        < long_score
        == duplicate_score
        <= 1
    )
    name_collision_df = score_toxicity(
        create_documents_df(spark, [(None, "x")], "score", "row"), model
    )
    assert (
        name_collision_df.columns == ["doc_id", "text", "row", "score"]
        and name_collision_df.count() == 1
    )
    assert collect_rows(score_toxicity(create_documents_df(spark, []), model)) == []


@pytest.mark.parametrize(
    ("labels", "toxic"), [([], False), ([(0, 0), (1, 0)], False), ([(0, 1)], True)]
)
def test_scores_are_constant_when_training_data_lacks_a_class(spark, labels, toxic):
    texts = [prose(1, 30), insulting(2, 30)]
    model = fit_toxicity(
        create_documents_df(spark, enumerate(texts)),
        create_df(spark, labels, LABELS_SCHEMA),
    )
    first_score, second_score = score_texts(spark, model, texts)
    assert first_score == second_score and (first_score >= 0.3) == toxic


def test_query_meets_f1_threshold_on_held_out_labels(spark, large_sample_dir):
    labels = read_sample_column(large_sample_dir, "labels", "toxic")
    rows = collect_rows(queries.toxicity_scores(spark, large_sample_dir))
    assert all(predicted == (score >= 0.3) for *_, score, predicted in rows)
    outcomes = [
        (labels[key], predicted)
        for key, is_held_out, _, predicted in rows
        if is_held_out and key in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert (
        2
        * true_positives
        / (2 * true_positives + outcomes.count((0, 1)) + outcomes.count((1, 0)))
        > 0.9
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels = read_sample_column(sample_dir, "labels", "toxic")
    held_out = {key: zlib.crc32(str(key).encode()) % 4 == 2 for key in labels}
    flipped_labels = {
        "doc_id": list(labels),
        "toxic": [labels[key] ^ held_out[key] for key in labels],
    }
    pq.write_table(pa.table(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    rows = sorted(collect_rows(queries.toxicity_scores(spark, sample_dir)))
    assert rows == sorted(collect_rows(queries.toxicity_scores(spark, str(tmp_path))))
    assert all(
        is_held_out == held_out.get(key, is_held_out) for key, is_held_out, *_ in rows
    )
