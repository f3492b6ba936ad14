"""Check that every query with reference SQL matches it exactly, including on edge-case rows."""

import pytest

from salesmart.queries.catalog import get_all_queries
from salesmart.queries.expected import get_expected_sql, list_sql_names
from tests.support.frames import assert_same_rows, connect_duckdb

QUERIES_WITH_SQL = [name for name in get_all_queries() if name in list_sql_names()]


def run_expected_sql(name, data_dir):
    return connect_duckdb(data_dir).sql(get_expected_sql(name)).to_arrow_table()


def assert_matches_sql(spark, name, data_dir):
    assert_same_rows(
        get_all_queries()[name](spark, data_dir).toArrow(),
        run_expected_sql(name, data_dir),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(arrow_result, odd_dir, name):
    assert_same_rows(arrow_result(name), run_expected_sql(name, odd_dir))
    assert arrow_result(name).num_rows > 0


@pytest.mark.parametrize(
    "name",
    ["sales_view", "incremental_load", "customer_history", "association_rules"],
)
def test_query_matches_sql_without_broadcast_joins(spark, odd_dir, as_if_large, name):
    assert_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "run_etl",
        "raw_column_profile",
        "coercion_losses",
        "order_year_distribution",
        "calendar_location_rollup",
        "market_basket_analysis",
        "stream_daily_sales",
    ],
)
def test_query_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(spark, name, empty_dir)
