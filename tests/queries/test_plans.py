"""Check query plans for column pruning, predicate pushdown and unnecessary shuffles."""

import re

import pytest

from salesmart.operators import joins
from salesmart.queries.catalog import get_all_queries
from salesmart.runtime.session import session_settings
from tests.support.frames import get_query_plan

FOREIGN_KEYS = "date_id customer_sk product_sk location_id"


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_query_plan(
        get_all_queries()[name](spark, sample_dir), "formatted"
    )


def get_scanned_columns(plan_text):
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    return {
        column for schema in read_schemas for column in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("sales_by_year", "date_id sales_amount cal_year"),
        ("order_year_distribution", "line_no order_date"),
        ("order_baskets", f"order_id quantity coffee_type {FOREIGN_KEYS}"),
    ],
)
def test_scans_prune_unused_columns(plan, name, columns):
    assert get_scanned_columns(plan(name)) == set(columns.split())


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("sales_view", 0),
        ("view_attrition", 1),
        ("clean_orders", 1),
        ("conform_order_lines", 1),
        ("order_baskets", 1),
    ],
)
def test_shuffle_count(plan, name, shuffles):
    plan_text = plan(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE)) == shuffles
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_text)


def test_null_foreign_key_filters_are_pushed_down(plan):
    pushed_filters = max(re.findall("PushedFilters: .*", plan("sales_view")), key=len)
    assert set(re.findall(r"IsNotNull\((\w+)\)", pushed_filters)) == set(
        FOREIGN_KEYS.split()
    )


def test_customer_shuffle_join_precedes_broadcast_joins(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(
        joins, "is_small", lambda dim_df: "customer_sk" not in dim_df.columns
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_text = get_query_plan(
            get_all_queries()["sales_view"](spark, sample_dir), "formatted"
        )
    shuffle_inputs = " ".join(
        re.findall(r"^\(\d+\) Exchange\n(.*)", plan_text, re.MULTILINE)
    )
    assert "sales_amount" in shuffle_inputs
    assert not re.search("coffee_type|cal_year", shuffle_inputs)
