"""Check corpus queries that have a SQL equivalent against DuckDB on the sample tables."""

import duckdb
import pytest

from frostdock.llm import queries, sql
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement", "finding"),
    [
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP, "n_hit"),
        (queries.similar_documents, sql.SIMILAR_DOCUMENTS, "n_links"),
    ],
    ids=["benchmark overlap", "similar documents"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement, finding):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(statement).to_arrow_table()
    actual = query(spark, sample_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    assert any(actual[finding].to_pylist())
