"""Compare jobs that have a SQL equivalent against their reference queries, run in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from tallyward.llm import jobs
from tallyward.statements import load_sql
from tests.support.compare import assert_tables_equal


@pytest.mark.parametrize("job", [jobs.benchmark_neighbours, jobs.top_collocations])
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.execute(load_sql(job.__name__)).to_arrow_table()
    assert expected.num_rows
    assert_tables_equal(job(spark, sample_dir), expected)
