"""Check queries that have an equivalent SQL statement against DuckDB's result for that statement."""

import duckdb
import pytest

from hourlake.llm import queries
from hourlake.statements import read_statements
from tests.support import assert_same_rows


@pytest.mark.parametrize("name", ["repeated_passages", "top_inner_products"])
def test_query_matches_reference_sql(spark, data_root, name):
    data_dir = data_root / "sf0.001"
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(read_statements()[name]).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, str(data_dir)), expected)
