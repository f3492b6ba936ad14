"""Tests for warehouse loads whose expected output is not defined by a single SQL file."""

import pyarrow as pa

from salesmart.queries.expected import expand_references
from tests.support.frames import assert_same_rows, connect_duckdb


def test_lenient_date_parsing_matches_load_of_normalized_dates(arrow_result, odd_dir):
    connection = connect_duckdb(odd_dir)
    normalized_orders = connection.sql(r"""
        SELECT * EXCLUDE (cell) REPLACE (coalesce(CASE
            WHEN regexp_full_match(cell, '\d{4}/\d\d/\d\d') THEN replace(cell, '/', '-')
            WHEN regexp_full_match(cell, '(1[3-9]|[23]\d)/\d\d?/\d{4}')
            THEN regexp_replace(cell, '(\d+)/(\d+)', '\2/\1')
        END, order_date) AS order_date)
        FROM (SELECT *, trim(order_date, e' \t\r\n') AS cell FROM raw_orders)
    """).to_arrow_table()
    connection.from_arrow(normalized_orders).create_view("raw_orders")
    expected_sql = "SELECT f.*, full_date FROM $build_fact_sales f JOIN $build_dim_date USING (date_id)"
    expected = connection.sql(expand_references(expected_sql)).to_arrow_table()
    assert_same_rows(arrow_result("refresh_with_date_formats"), expected)
    assert expected.num_rows > arrow_result("build_fact_sales").num_rows
