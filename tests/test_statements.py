"""Check each query against its reference SQL statement, if it has one, run in DuckDB."""

import pytest

from hourlake.cli import registered_queries
from hourlake.statements import read_statements
from tests.support import assert_same_rows, run_sql

QUERIES = registered_queries()
STATEMENTS = read_statements()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & STATEMENTS.keys())

# Queries with a separate code path for skewed keys.
SKEW_AWARE_QUERIES = [
    "actor_sessions",
    "approx_similar_repos",
    "collaboration_components",
    "contribution_funnel",
    "fork_lineage",
    "issue_first_response",
    "merge_events_by_id",
    "related_repos",
    "repo_influence_rank",
    "repo_name_history",
]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(STATEMENTS[name], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_skew_handling_preserves_results(spark, awkward_dir, hot_keys, name):
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), run_sql(STATEMENTS[name], awkward_dir)
    )


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in STATEMENTS:
        assert_same_rows(result_df, run_sql(STATEMENTS[name], empty_dir))
    else:
        assert result_df.count() == {"hourly_forecast": 168, "data_dictionary": 44}.get(
            name, 0
        )
