"""Test that jobs with a SQL equivalent return the same results as DuckDB."""

from collections import Counter

import duckdb
import pytest

from marketgraph.llm import jobs
from tests.llm import corpora


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.archived_pages, "pages"),
        (jobs.exact_copy_groups, "documents"),
        (jobs.nearest_embeddings, "embeddings"),
    ],
)
def test_job_matches_reference_sql(spark, job, table):
    data_dir = corpora.get_stored_tables_dir()
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        sql_result = conn.sql(getattr(jobs, f"{job.__name__.upper()}_SQL"))
        columns = sql_result.columns
        expected = Counter(sql_result.fetchall())
    result = job(spark, data_dir)
    assert result.columns == columns
    assert Counter(map(tuple, result.collect())) == expected
