"""Streaming jobs over incoming order lines.

Duplicate and late lines can arrive at any time, so the deduplication keys of all lines stay in
Spark's state store without a watermark. Each micro-batch looks up only its own keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, datediff, greatest, month, when
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.dates import parse_date, to_utc_date
from salesmart.functions.numbers import to_number, sum_or_zero
from salesmart.functions.text import all_not_null
from salesmart.operators.cleaning import nullify
from salesmart.operators.joins import join_dimensions, build_key_lookup
from salesmart.plans.loading import ledger, shop_files, staging, star
from salesmart.plans.mining.regression import SalesModel
from salesmart.runtime.parallel import run_concurrently
from salesmart.runtime.scratch import materialize
from salesmart.schemas import (
    INGESTION_METADATA_TYPES,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    MEASURES,
    ORDERS,
)
from salesmart.sources import order_files
from salesmart.sources.parquet_store import Transaction
from salesmart.sources.tables import Tables
from salesmart.sources.updates import UpsertTable
from salesmart.streaming.runner import StreamSink
from salesmart.vocabulary import LOCATIONS

FILE_LINES = "file_lines"
STREAMED_SALES = "streamed_sales"
SCORED_LINES = "scored_lines"
DAILY_SALES = UpsertTable("daily_sales", ("order_date",))
FEED_QUALITY = UpsertTable("feed_quality", ("arrival_day",))


def load_order_files(listing: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Clean and cast each incoming file, and quarantine invalid records with their file name."""
    columns = [
        "file_name",
        "order_id",
        "order_date",
        "customer_id",
        "product_id",
        "country",
    ]

    def apply_batch(txn: Transaction, new_files: DataFrame) -> None:
        records = materialize(
            staging.stage_orders(order_files.read_records(new_files)), "records"
        )
        staged = shop_files.well_formed_records(records)
        rejects = shop_files.get_rejected_records(records)
        run_concurrently(
            txn.spark,
            lambda: txn.append(
                FILE_LINES, staging.valid_records(staged).select(*columns, *MEASURES)
            ),
            lambda: txn.append(shop_files.REJECTED_RECORDS, rejects),
        )

    return sink.start(listing, apply_batch)


def load_facts(
    raw_orders: DataFrame, warehouse: Tables, sink: StreamSink
) -> StreamingQuery:
    """Append deduplicated order lines with surrogate keys from the warehouse dimensions."""

    def append_facts(txn: Transaction, lines: DataFrame) -> None:
        txn.append(
            STREAMED_SALES, star.build_fact_rows(lines, warehouse, row_id="line_no")
        )

    return _process_new_lines(raw_orders, sink, append_facts)


def track_daily_sales(
    raw_orders: DataFrame, sink: StreamSink, late_after_days: int = 7
) -> StreamingQuery:
    """Maintain line counts and sales per order date, split into on-time and late arrivals.

    Lateness compares each line's arrival date with its order date. With a watermark, a mistyped
    year could advance event time and make other lines late.
    """
    is_late = datediff(to_utc_date(col("received_at")), "order_date") > late_after_days
    agg_exprs = []
    for name, condition in {"timely": ~is_late, "late": is_late}.items():
        sales = sum_or_zero(when(condition, col("sales_amount")))
        agg_exprs += [
            count_if(condition).alias(f"{name}_lines"),
            sales.alias(f"{name}_sales"),
        ]

    def update_daily_totals(txn: Transaction, lines: DataFrame) -> None:
        DAILY_SALES.add(txn, lines.groupBy("order_date").agg(*agg_exprs))

    return _process_new_lines(raw_orders, sink, update_daily_totals)


def score_sales(
    raw_orders: DataFrame, warehouse: Tables, model: SalesModel, sink: StreamSink
) -> StreamingQuery:
    """Append deduplicated order lines with their predicted sales amount and residual."""
    product_features = ["coffee_type", "roast_type", "size_kg", "price_per_100g"]
    dimension_features = (
        (DIM_PRODUCT, product_features),
        (DIM_CUSTOMER, ["loyalty_card"]),
    )

    def append_scores(txn: Transaction, lines: DataFrame) -> None:
        lookups = {
            dim.natural_key: build_key_lookup(
                warehouse.read(dim.name), lines, dim.natural_key, dim.key, attributes
            )
            for dim, attributes in dimension_features
        }
        enriched = join_dimensions(lines, lookups, spread_by=["line_no"], how="left")
        scored = model.score(enriched.withColumn("cal_month", month("order_date")))
        predictions = scored.select("line_no", "sales_amount", "predicted", "residual")
        txn.append(SCORED_LINES, predictions)

    return _process_new_lines(raw_orders, sink, append_scores)


def monitor_quality(raw_orders: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Count data quality violations per arrival date. The state is one row per day."""
    id_columns = ["order_id", "customer_id", "product_id"]
    is_known_country = col("country").isin([country for country, _, _ in LOCATIONS])
    violations: dict[str, Column] = {
        "bad_dates": parse_date(col("order_date")).isNull(),
        "bad_amounts": to_number(col("sales_amount")).isNull(),
        "missing_ids": ~all_not_null(id_columns),
        "unlisted_countries": ~is_known_country.eqNullSafe(True),
    }
    counts = (
        nullify(raw_orders, id_columns)
        .withColumns(violations)
        .groupBy(to_utc_date(col("received_at")).alias("arrival_day"))
        .agg(
            count("*").alias("total_rows"),
            *[count_if(name).alias(name) for name in violations],
            count_if(~greatest(*violations)).alias("sound_rows"),
        )
    )
    return sink.start(counts, FEED_QUALITY.upsert, output_mode="update")


def _process_new_lines(
    raw_orders: DataFrame,
    sink: StreamSink,
    process_lines: Callable[[Transaction, DataFrame], None],
) -> StreamingQuery:
    """Deduplicate across batches, pass valid lines to ``process_lines`` and quarantine rejects."""

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        lines = materialize(staging.stage_orders(batch_df), "new-lines")
        run_concurrently(
            txn.spark,
            lambda: process_lines(txn, staging.valid_records(lines)),
            lambda: txn.append(ledger.REJECTED_ROWS, staging.rejects(lines, ORDERS)),
        )

    return sink.start(
        ledger.with_origin_columns(
            raw_orders.dropDuplicates(list(INGESTION_METADATA_TYPES))
        ),
        apply_batch,
    )
