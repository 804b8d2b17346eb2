"""Compare queries that can be expressed in SQL with their reference SQL, run in DuckDB."""

import duckdb
import pytest

from shelfmill.llm.queries import benchmark_contamination, nearest_vectors, url_verdicts
from tests.support import STATEMENTS, assert_same_rows


@pytest.mark.parametrize(
    "query", [benchmark_contamination, nearest_vectors, url_verdicts]
)
def test_query_matches_reference_sql(spark, tiny_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{tiny_dir}/{name}.parquet'"
            )
        expected = connection.sql(STATEMENTS.sql(query.__name__)).to_arrow_table()
    assert_same_rows(query(spark, tiny_dir), expected)
