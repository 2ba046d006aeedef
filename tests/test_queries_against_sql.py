"""Check every built-in query that has a SQL equivalent against the DuckDB result."""

import pytest

from fare_engine.queries.catalog import all_queries, sql_of
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if sql_of(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, small_tables, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, small_tables),
        sql_of(QUERIES_WITH_SQL[name]),
        small_tables,
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, odd_tables, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, odd_tables),
        sql_of(QUERIES_WITH_SQL[name]),
        odd_tables,
    )


@pytest.mark.parametrize(
    "name",
    [
        "quarantine_malformed_csv_lines",
        "season_by_available_date_column",
        "potential_duplicate_groups",
        "load_files_with_evolving_schema",
        "monthly_route_trend",
        "route_fare_outliers",
        "baseline_fare_errors",
    ],
)
def test_matches_sql_with_broadcast_disabled(spark, odd_tables, no_broadcast, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, odd_tables),
        sql_of(QUERIES_WITH_SQL[name]),
        odd_tables,
    )
