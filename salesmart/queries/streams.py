"""Streaming jobs backfilled from stored tables. Each query returns its final output table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salesmart.plans.mining.features import EncodedLines
from salesmart.plans.mining.regression import SalesModel
from salesmart.queries.workspace import new_store, open_tables
from salesmart.schemas import CUSTOMERS, FACT_SALES, ORDER_FILES, ORDERS
from salesmart.sources.parquet_store import ParquetStore, Snapshot
from salesmart.sources.tables import Tables
from salesmart.streaming import customers, orders, sales
from salesmart.streaming.feeds import ReplaySource, replay
from salesmart.streaming.runner import StreamSink


def stream_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse files arriving in a landing directory into typed order lines."""
    output = _backfill(
        open_tables(spark, data_dir), [ORDER_FILES], orders.load_order_files
    )
    return output.read(orders.FILE_LINES)


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming order lines and look up their dimension keys."""
    source = open_tables(spark, data_dir)
    job = partial(orders.load_facts, warehouse=source)
    return _backfill(source, [ORDERS.table_name], job).read(orders.STREAMED_SALES)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line counts and sales by order date, reporting late arrivals separately."""
    output = _backfill(
        open_tables(spark, data_dir), [ORDERS.table_name], orders.track_daily_sales
    )
    return orders.DAILY_SALES.read(output)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid dates, invalid amounts, missing IDs and unknown countries per arrival date."""
    output = _backfill(
        open_tables(spark, data_dir), [ORDERS.table_name], orders.monitor_quality
    )
    return orders.FEED_QUALITY.read(output)


def stream_sales_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming order lines with the saved model and return actual and predicted sales."""
    source = open_tables(spark, data_dir)
    model_store = new_store(spark, "models")
    SalesModel.fit(EncodedLines.from_warehouse(source)).save(model_store)
    job = partial(
        orders.score_sales,
        warehouse=source,
        model=SalesModel.load(model_store.snapshot()),
    )
    return _backfill(source, [ORDERS.table_name], job).read(orders.SCORED_LINES)


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order changes and return the latest record for each customer."""
    source = open_tables(spark, data_dir)
    output = _backfill(source, [CUSTOMERS.table_name], customers.upsert_customers)
    return customers.CURRENT_CUSTOMERS.read(output)


def stream_late_customer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label new customers' order lines by when their record arrived: first, in time or never."""
    source = open_tables(spark, data_dir)
    job = partial(customers.match_late_customers, warehouse=source)
    output = _backfill(source, [ORDERS.table_name, CUSTOMERS.table_name], job)
    return customers.finalize_matches(ParquetStore(spark, output.root))


def stream_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each customer's running spend, line count and value label as facts are appended."""
    source = open_tables(spark, data_dir)
    job = partial(sales.track_customers, warehouse=source)
    return sales.get_customer_values(_backfill(source, [FACT_SALES.name], job))


def stream_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders containing each pair of coffee types as order lines and returns arrive."""
    source = open_tables(spark, data_dir)
    job = partial(sales.track_pairs, warehouse=source)
    return sales.get_current_pairs(_backfill(source, [FACT_SALES.name], job))


def _backfill(
    source: Tables, names: Sequence[str], job: Callable[..., StreamingQuery]
) -> Snapshot:
    sink = StreamSink(new_store(source.spark, "stream"))
    replay([ReplaySource.of(source, name) for name in names], partial(job, sink=sink))
    return sink.store.snapshot()
