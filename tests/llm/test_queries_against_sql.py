"""Tests that corpus jobs with a SQL equivalent match it when run through the CLI."""

import duckdb
import pyarrow.parquet as pq
import pytest

from odograph import cli
from odograph.llm import queries, queries_sql
from tests.support import assert_same_rows, collect_rows

REFERENCE_SQL = {
    queries.similar_lines: queries_sql.SIMILAR_LINES,
    queries.repeated_words: queries_sql.REPEATED_WORDS,
}


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, sample_dir, tmp_path, job):
    cli.main(
        [job.__name__, sample_dir, "--to-parquet", f"{tmp_path}/result"],
        modules=[queries],
    )
    result = pq.read_table(tmp_path / "result")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(REFERENCE_SQL[job])
        assert result.schema.names == expected.columns
        assert_same_rows(collect_rows(result), expected.fetchall())
