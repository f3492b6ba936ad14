"""Data quality gate that blocks the entire load if any extract fails validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from salesmart.functions.dates import DATE_FORMATS
from salesmart.operators import cleaning
from salesmart.operators.conform import OUT_OF_RANGE, REJECTION, TOO_LONG, rejected_rows
from salesmart.operators.constraints import check_unique
from salesmart.operators.frames import with_labels, literal_table, union_all
from salesmart.plans.loading import staging
from salesmart.plans.loading.refresh import refresh_warehouse
from salesmart.schemas import CUSTOMERS, ORDERS, PRODUCTS
from salesmart.sources.parquet_store import ParquetStore
from salesmart.sources.tables import Tables

CONFLICTING_ID = "conflicting_id"

# Order lines without a date are simply dropped, so they do not block a load.
_BLOCKING_REASONS = {
    ORDERS.name: (TOO_LONG, OUT_OF_RANGE),
    CUSTOMERS.name: (TOO_LONG, CONFLICTING_ID),
    PRODUCTS.name: (TOO_LONG, staging.NOT_A_NUMBER, OUT_OF_RANGE, CONFLICTING_ID),
}


def strict_load(
    extracts: Tables,
    warehouse: ParquetStore,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Refresh the warehouse only if validation passes; return violation counts and load status.

    A regular refresh quarantines invalid records and keeps the latest record per ID. A strict load
    treats two different records with the same ID as an error, like a database unique constraint.
    """
    counts = count_violations(extracts, date_formats)
    load_allowed = not any(counts.values())
    if load_allowed:
        refresh_warehouse(extracts, warehouse, date_formats=date_formats)
    rows = [
        (source, reason, count, load_allowed)
        for (source, reason), count in counts.items()
    ]
    schema = (
        "source_name string, reason string, violations bigint, load_allowed boolean"
    )
    return literal_table(extracts.spark, rows, schema)


def count_violations(
    extracts: Tables, date_formats: Sequence[str]
) -> dict[tuple[str, str], int]:
    """Count the invalid records or conflicting IDs per extract and blocking reason."""
    orders = staging.stage_orders(extracts.read(ORDERS.table_name), date_formats)
    customers = staging.stage_customers(extracts.read(CUSTOMERS.table_name))
    # Compare unrounded prices: different values conflict even if they round to the same cent.
    unrounded = {f"exact_{name}": col(name) for name in staging.PRODUCT_NUMBERS}
    raw_products = extracts.read(PRODUCTS.table_name).withColumns(unrounded)
    products = staging.stage_products(cleaning.coerce_numeric(raw_products, unrounded))

    violations_by_source = {
        ORDERS.name: _get_rejection_reasons(orders),
        CUSTOMERS.name: _get_rejection_reasons(customers).union(
            _find_id_conflicts(customers, "customer_id")
        ),
        PRODUCTS.name: _get_rejection_reasons(products).union(
            _find_id_conflicts(products, "product_id")
        ),
    }
    violations = union_all(
        with_labels(df, source_name=name) for name, df in violations_by_source.items()
    )
    counts = {
        row[:2]: row[2]
        for row in violations.groupBy("source_name", "reason").count().collect()
    }
    return {
        (source, reason): counts.get((source, reason), 0)
        for source, reasons in _BLOCKING_REASONS.items()
        for reason in reasons
    }


def _get_rejection_reasons(staged: DataFrame) -> DataFrame:
    return (
        rejected_rows(staged)
        .select("line_no", f"{REJECTION}.reason")
        .distinct()
        .select("reason")
    )


def _find_id_conflicts(staged: DataFrame, natural_key: str) -> DataFrame:
    records = staging.valid_records(staged).drop("line_no", "received_at").distinct()
    return check_unique(records, natural_key).select(
        lit(CONFLICTING_ID).alias("reason")
    )
