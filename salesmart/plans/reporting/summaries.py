"""Pre-aggregated monthly summaries that serve queries without scanning the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from salesmart.functions.dates import month_label
from salesmart.functions.numbers import total
from salesmart.plans.loading import ledger, staging
from salesmart.plans.reporting.view import join_facts_to_dimensions
from salesmart.runtime.parallel import run_concurrently
from salesmart.runtime.scratch import materialize
from salesmart.schemas import DIM_DATE, ORIGIN_COLUMNS
from salesmart.sources.parquet_store import ParquetStore
from salesmart.sources.tables import Tables
from salesmart.sources.updates import UpsertTable

_MONTH_COLUMNS = ("cal_year", "cal_month")
MONTHLY_SALES = UpsertTable("monthly_sales", _MONTH_COLUMNS)
MONTHLY_SKETCHES = "monthly_sketches"

# 2^14 registers: 16 KiB per sketch and a standard error of 0.8%.
_SKETCH_BITS = 14


def rebuild_monthly_sales(warehouse: Tables, store: ParquetStore) -> None:
    """Rebuild the monthly sales summary from the fact table and reset the ledger of seen lines."""
    with store.change() as change:
        change.drop(MONTHLY_SALES.name)
        change.drop(ledger.SEEN_LINES)
        MONTHLY_SALES.upsert(
            change, _aggregate_by_month(join_facts_to_dimensions(warehouse, DIM_DATE))
        )


def update_monthly_sales(raw_orders: DataFrame, store: ParquetStore) -> DataFrame:
    """Idempotently add order lines to the monthly summary and return the totals before and after.

    The summary needs a dedicated store, since the store's ledger tracks the lines already counted.
    """
    before = store.snapshot()
    incoming = ledger.with_origin_columns(raw_orders)
    lines = staging.valid_order_lines(
        incoming, [*ORIGIN_COLUMNS, "order_date", "sales_amount"]
    ).select(
        *ORIGIN_COLUMNS,
        F.year("order_date").alias("cal_year"),
        F.month("order_date").alias("cal_month"),
        "sales_amount",
    )
    with store.change() as change:
        new_lines = materialize(
            ledger.filter_new_lines(change, raw_orders, lines), "new-lines"
        )
        run_concurrently(
            store.spark,
            lambda: MONTHLY_SALES.add(change, _aggregate_by_month(new_lines)),
            lambda: ledger.record_seen(change, new_lines),
        )

    previous_totals = MONTHLY_SALES.read(before).toDF(
        *_MONTH_COLUMNS, "stored_rows", "stored_sales"
    )
    added_rows = col("total_rows") - col("stored_rows")
    outcome = (
        when(col("stored_rows") == 0, "inserted")
        .when(added_rows > 0, "restated")
        .otherwise("unchanged")
    )
    comparison = MONTHLY_SALES.read(change).join(
        previous_totals, list(_MONTH_COLUMNS), "left"
    )
    return comparison.fillna({"stored_rows": 0}).select(
        *_MONTH_COLUMNS,
        "stored_rows",
        added_rows.alias("added_rows"),
        "stored_sales",
        "total_sales",
        outcome.alias("outcome"),
    )


def write_monthly_sketches(warehouse: Tables, store: ParquetStore) -> None:
    """Store each month's line count and HyperLogLog sketches of its customers and orders."""

    def build_sketch(column: str) -> Column:
        # Hash first, because a sketch would ignore an empty-string id.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_agg(hashed, _SKETCH_BITS)

    monthly_sketches = (
        join_facts_to_dimensions(warehouse, DIM_DATE)
        .groupBy(*_MONTH_COLUMNS)
        .agg(
            count("*").alias("total_rows"),
            build_sketch("customer_sk").alias("customers"),
            build_sketch("order_id").alias("orders"),
        )
    )
    store.replace({MONTHLY_SKETCHES: monthly_sketches})


def estimate_distinct_counts(summaries: Tables) -> DataFrame:
    """Estimate distinct customers and orders per month, per year and overall."""
    year, month = map(col, _MONTH_COLUMNS)
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("customers", "orders")
    ]
    periods = (
        summaries.read(MONTHLY_SKETCHES)
        .rollup(*_MONTH_COLUMNS)
        .agg(F.sum("total_rows").alias("total_rows"), *estimates)
    )
    period_name = coalesce(month_label(year, month), year.cast("string"), lit("all"))
    return periods.select(period_name.alias("period_name"), "*").drop(*_MONTH_COLUMNS)


def _aggregate_by_month(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*_MONTH_COLUMNS).agg(
        count("*").alias("total_rows"), total("sales_amount").alias("total_sales")
    )
