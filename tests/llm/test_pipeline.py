"""Tests for the corpus pipeline: per stage on edge-case rows, and end to end on sample data."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from odograph.llm.bpe import TreeCodec
from odograph.llm.queries import ENCODING_RANKS
from odograph.llm.vocabulary import read_rank_file, resolve_tokenizer_path
from tests.llm.support import create_documents_df, prose, read_sample_column
from tests.llm.test_toxicity import insulting
from tests.support import collect_rows

CLEAN, TOXIC = range(100, 300), range(300, 350)
BENCHMARK_ITEM = prose(1, 30)


def make_decoder():
    codec = TreeCodec(read_rank_file(resolve_tokenizer_path(ENCODING_RANKS)))
    return lambda ids: codec.decode(pa.array(ids, pa.int32())).decode()


@pytest.fixture
def side_tables(tmp_path):
    labels = {"doc_id": [*CLEAN, *TOXIC], "toxic": [0] * len(CLEAN) + [1] * len(TOXIC)}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, side_tables):
    long_text = prose(2, 30_000)
    rewrapped = "\n".join(
        " ".join(long_text.split()[pos : pos + 500]) for pos in range(0, 30_000, 500)
    )
    rows = [
        *((n, prose(n, 80)) for n in CLEAN),
        *((n, insulting(n, 80)) for n in TOXIC),
        *[
            (1, None),
            (2, ""),
            (3, long_text),
            (4, rewrapped),
            (5, f"{prose(5, 90)} {BENCHMARK_ITEM}"),
        ],
        *[(6, prose(6, 80)), (6, prose(6, 80)), (None, prose(7, 80))],
        (400, f"{prose(100, 80)}\n{prose(8, 80)}"),
    ]
    docs_df = create_documents_df(
        spark, rows, "score", "row", "kept_text", "component_id", "contaminated"
    )
    docs_df = docs_df.selectExpr(
        "*", "bigint(length(text)) AS n_chars", "string(NULL) AS lang"
    )
    remaining_ids, dropped_by_stage = {doc_id for doc_id, _ in rows}, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = spark.createDataFrame(stage(spark, docs_df, side_tables).toArrow())
        assert output_df.dtypes == docs_df.dtypes
        dropped_by_stage.append(
            remaining_ids - {row[0] for row in collect_rows(output_df)}
        )
        docs_df, remaining_ids = output_df, remaining_ids - dropped_by_stage[-1]
    assert dropped_by_stage == [set(TOXIC), set(), {2, 4}, {5}]
    assert (
        docs_df.filter("n_chars <=> length(text) AND score = 'score'").count()
        == len(remaining_ids) + 1
    )

    encoded = collect_rows(corpus_pipeline.tokenize(spark, docs_df, side_tables))
    decode = make_decoder()
    assert all(
        round_trip and count == len(tokens) for _, count, tokens, round_trip in encoded
    )
    expected = {
        doc_id: text or "" for doc_id, text in rows if doc_id in remaining_ids
    } | {400: prose(8, 80)}
    assert {doc_id: decode(tokens) for doc_id, _, tokens, _ in encoded} == expected


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_returns_no_rows(spark, side_tables, stage):
    assert collect_rows(stage(spark, create_documents_df(spark, []), side_tables)) == []


def test_pipeline_cleans_sample_data(spark, sample_dir):
    decode = make_decoder()
    output_texts = {
        doc_id: decode(ids)
        for doc_id, _, ids, _ in collect_rows(corpus_pipeline.run(spark, sample_dir))
    }
    items = read_sample_column(sample_dir, "benchmark", "text").values()
    assert not any(item in text for item in items for text in output_texts.values())
    lines = [
        line
        for text in output_texts.values()
        for line in text.split("\n")
        if line.strip()
    ]
    assert len(lines) == len(set(lines))

    labels = read_sample_column(sample_dir, "labels", "toxic")
    clean_retained, toxic_retained = (
        [doc_id in output_texts for doc_id in labels if labels[doc_id] == label]
        for label in (0, 1)
    )
    assert (
        sum(toxic_retained) / len(toxic_retained) < 0.2
        and sum(clean_retained) / len(clean_retained) > 0.75
    )
