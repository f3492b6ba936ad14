"""Tests for load behavior on reruns, interruptions and invalid input."""

import os
from decimal import Decimal
from itertools import count

import pytest

from salesmart.plans.loading import (
    gate,
    integrity,
    ledger,
)
from salesmart.plans.reporting.summaries import (
    update_monthly_sales,
    rebuild_monthly_sales,
)
from salesmart.schemas import STAR
from salesmart.sources.order_files import list_folder
from salesmart.sources.tables import TableFolder
from tests.support.frames import rows, values, write_tables
from tests.support.records import customer, order, product


@pytest.fixture
def extracts(spark, tmp_path):
    batch_ids = count()

    def write_batch(orders, customers=(customer(1, "C1"),)):
        tables = {
            "raw_orders": orders,
            "raw_customers": list(customers),
            "raw_products": [product(1, "P1")],
        }
        return TableFolder(
            spark, write_tables(tmp_path / f"delivery-{next(batch_ids)}", tables)
        )

    return write_batch


def read_store_contents(store):
    table_names = [*[table.name for table in STAR], ledger.REJECTED_ROWS]
    return {name: rows(store.snapshot().read(name)) for name in table_names}


def stop(*_):
    raise InterruptedError


def test_strict_load_writes_only_when_validation_passes(store, extracts):
    conflicting_batch = extracts(
        [order(1)], [customer(1, "C1"), customer(2, "C1", city="Cobh")]
    )
    validation_df = gate.strict_load(conflicting_batch, store).filter("violations > 0")
    assert rows(validation_df) == [("customers", "conflicting_id", 1, False)]
    assert store.snapshot().version == 0

    validation_df = gate.strict_load(
        extracts([order(1), order(2, order_date=None)]), store
    )
    assert values(validation_df, "load_allowed") == [True] * 8
    assert store.snapshot().read("fact_sales").count() == 1


def test_constraint_violation_reports_duplicate_natural_key(spark, odd_dir):
    expected_message = "customer_id TWIN does not identify one row of dim_customer"
    with pytest.raises(integrity.ConstraintViolation, match=expected_message):
        integrity.enforce_unique_keys(TableFolder(spark, odd_dir), STAR)


def test_update_monthly_sales_is_idempotent(spark, store, sample_dir, extracts):
    rebuild_monthly_sales(TableFolder(spark, sample_dir), store)
    orders_df = extracts([order(1, order_date="2023-12-31"), order(2)]).read(
        "raw_orders"
    )
    first_run_df = update_monthly_sales(orders_df, store)
    rerun_df = update_monthly_sales(orders_df, store)
    changed_months = rows(
        first_run_df.filter("added_rows > 0"), "cal_year", "cal_month", "outcome"
    )
    assert changed_months == [(2023, 12, "restated"), (2024, 3, "inserted")]
    assert set(values(rerun_df, "outcome")) == {"unchanged"}
    assert values(rerun_df.filter("cal_year = 2024"), "total_sales") == [Decimal(10)]

    rebuild_monthly_sales(TableFolder(spark, sample_dir), store)
    assert rows(update_monthly_sales(orders_df, store)) == rows(first_run_df)
