"""Streaming jobs over facts as they are appended to the warehouse.

Running totals per customer and order must never be evicted, so they stay in Spark's state store
without a watermark. Each micro-batch updates and emits only the keys it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays, when
from pyspark.sql.streaming import StreamingQuery

from salesmart.operators.joins import join_dimensions, prefilter_by_keys
from salesmart.operators.mining import baskets
from salesmart.plans.mining import customers
from salesmart.plans.mining.market_basket import type_baskets
from salesmart.runtime.scratch import materialize, inline_or_materialize
from salesmart.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT_SALES,
    Table,
)
from salesmart.sources.parquet_store import Transaction, Snapshot
from salesmart.sources.tables import Tables
from salesmart.sources.updates import UpsertTable
from salesmart.streaming.runner import StreamSink

ACCOUNT_TOTALS = UpsertTable("account_totals", (DIM_CUSTOMER.key,))
TYPE_PAIRS = UpsertTable("type_pairs", ("item_a", "item_b"))


def track_customers(
    facts: DataFrame, warehouse: Tables, sink: StreamSink
) -> StreamingQuery:
    """Maintain each customer's running spend and line count; see :func:`get_customer_values`.

    Lines are pre-aggregated per account, so a hot key is a single row in the customer join.
    """
    key = DIM_CUSTOMER.key
    lines = _join_stream_to_dimensions(
        facts, warehouse, DIM_DATE, DIM_LOCATION, DIM_PRODUCT
    )
    customer_ids = warehouse.read(DIM_CUSTOMER.name).select(key, "customer_id").dropna()

    def apply_batch(txn: Transaction, totals: DataFrame) -> None:
        updates = materialize(totals, "accounts")
        ACCOUNT_TOTALS.upsert(
            txn, updates.join(prefilter_by_keys(customer_ids, updates, key), key)
        )

    return sink.start(
        customers.spending(lines, [key]), apply_batch, output_mode="update"
    )


def get_customer_values(snapshot: Snapshot) -> DataFrame:
    """Return each customer's current totals, average line amount and value label."""
    label = customers.value_label(col("total_spent"), col("total_orders"))
    totals = customers.add_spending(ACCOUNT_TOTALS.read(snapshot), ["customer_id"])
    return customers.with_average(totals).withColumn("label", label).drop("amounts")


def track_pairs(
    facts: DataFrame, warehouse: Tables, sink: StreamSink
) -> StreamingQuery:
    """Maintain the order count for each pair of coffee types; see :func:`get_current_pairs`.

    Each batch retracts the previous pairs of its orders and adds their current pairs, so a late
    return decrements a count without recomputing other orders. An order's state holds one quantity
    per coffee type in the product dimension, so adding a type requires a new checkpoint.
    """
    products = warehouse.read(DIM_PRODUCT.name)
    product_types = products.select(DIM_PRODUCT.key, "coffee_type").dropna()
    types_oldest_first = (
        product_types.groupBy("coffee_type")
        .agg(F.min(DIM_PRODUCT.key).alias("key"))
        .sort("key")
    )
    types = [row.coffee_type for row in types_oldest_first.collect()]
    matched = _join_stream_to_dimensions(
        facts, warehouse, DIM_DATE, DIM_LOCATION, DIM_CUSTOMER
    )
    lines = matched.join(product_types, DIM_PRODUCT.key).dropna(
        subset=["order_id", "quantity"]
    )

    sums = [F.sum(when(col("coffee_type") == name, col("quantity"))) for name in types]
    net_quantities = (
        map_from_arrays(lit(types), array(*sums))
        .cast("map<string,bigint>")
        .alias("nets")
    )
    per_order = lines.groupBy("order_id").agg(net_quantities)
    totals = per_order.select(
        "order_id", explode("nets").alias("coffee_type", "net")
    ).dropna()

    # Derive each order's previous totals by subtracting this batch's lines from its new totals.
    changelog = totals.selectExpr(
        "order_id", "coffee_type", "explode(array(-1, 1)) AS orders", "net AS quantity"
    ).union(lines.selectExpr("order_id", "coffee_type", "-1", "-bigint(quantity)"))

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        basket_deltas = type_baskets(
            materialize(batch_df, "quantities"), products, by=["orders"]
        )
        TYPE_PAIRS.add(
            txn, inline_or_materialize(baskets.pair_counts(basket_deltas), "pair-moves")
        )

    return sink.start(changelog, apply_batch, output_mode="update")


def get_current_pairs(snapshot: Snapshot) -> DataFrame:
    """Return the pairs of coffee types that co-occur in at least one order."""
    pairs = TYPE_PAIRS.read(snapshot).filter(col("basket_count") > 0)
    return pairs.withColumnsRenamed({"item_a": "type_a", "item_b": "type_b"})


def _join_stream_to_dimensions(
    facts: DataFrame, warehouse: Tables, *dimensions: Table
) -> DataFrame:
    """Semi-join the stream to the dimensions, using the stored facts to detect skewed join keys."""
    keys = {
        table.key: warehouse.read(table.name).select(table.key) for table in dimensions
    }
    historical_facts = warehouse.read(FACT_SALES.name)
    return join_dimensions(
        facts, keys, [FACT_SALES.key], "left_semi", skewed_like=historical_facts
    )
