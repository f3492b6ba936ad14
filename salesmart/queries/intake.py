"""Queries that ingest, clean and profile source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

from salesmart.operators.cleaning import nullify
from salesmart.operators.frames import prevent_filter_pushdown, union_all
from salesmart.operators.profiling import frequent_values
from salesmart.plans.loading import gate, ledger, shop_files, staging, star
from salesmart.plans.reporting import quality
from salesmart.queries.workspace import new_store, open_tables
from salesmart.runtime.scratch import scratch_path
from salesmart.schemas import MEASURES, ORDER_FILES, ORDERS, ORIGIN_COLUMNS
from salesmart.sources import order_files
from salesmart.sources.extracts import read_csv, write_csv

_LOOKUP_COLUMNS = ("customer_id", "product_id", "country")


def orders_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the order extract through CSV, converting missing values to null."""
    path = scratch_path(spark, "orders")
    write_csv(open_tables(spark, data_dir).read(ORDERS.table_name), path, ORDERS)
    return nullify(read_csv(spark, path, ORDERS), ORDERS.cells)


def read_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived shop files as string columns, parsing each file with its own header."""
    archive = open_tables(spark, data_dir).read(ORDER_FILES)
    folder = scratch_path(spark, "drop")
    order_files.unpack_archive(archive, folder)
    listing = order_files.restore_archive_metadata(
        order_files.list_folder(spark, folder), archive
    )
    return shop_files.read_order_cells(
        listing, quarantine=new_store(spark, "quarantine")
    )


def order_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit shop files for record counts, missing or extra columns, ragged rows and duplicates."""
    return shop_files.audit_files(open_tables(spark, data_dir).read(ORDER_FILES))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated order lines that have a valid date, parsed but not yet rounded."""
    raw = open_tables(spark, data_dir).read(ORDERS.table_name)
    numeric_columns = (
        "quantity",
        "size_kg",
        "unit_price",
        "sales_amount",
        "profit",
        "profit_margin",
    )
    doubles = [col(name).cast("double") for name in numeric_columns]
    cleaned = prevent_filter_pushdown(
        staging.clean_orders(raw, DoubleType()), "order_date"
    )
    lines = cleaned.select(
        "line_no", "order_id", "order_date", *_LOOKUP_COLUMNS, "email", *doubles
    )
    return staging.deduplicate_records(lines.dropna(subset="order_date"))


def conform_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid order lines, cast to the fact table's types."""
    columns = ["order_id", "order_date", "date_id", *_LOOKUP_COLUMNS, *MEASURES]
    return staging.valid_order_lines(
        open_tables(spark, data_dir).read(ORDERS.table_name), columns
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records a load quarantines, with the failing column, raw value and reason."""
    extracts = open_tables(spark, data_dir)
    order_rejects = staging.rejects(
        staging.stage_orders(extracts.read(ORDERS.table_name)), ORDERS
    )
    dim_rejects = [
        staging.rejects(spec.staged(extracts), spec.extract)
        for spec in star.MASTER_DATA_SPECS
    ]
    with new_store(spark, "quarantine").change() as change:
        ledger.quarantine(change, union_all([order_rejects, *dim_rejects]))
    return change.read(ledger.REJECTED_ROWS).drop(
        "received_at", "record", *ORIGIN_COLUMNS
    )


def validate_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report constraint violations per extract and reason, and load only if there are none."""
    return gate.strict_load(open_tables(spark, data_dir), new_store(spark, "warehouse"))


def order_year_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming order lines per year, and those without a valid date."""
    return quality.count_lines_by_year(
        open_tables(spark, data_dir).read(ORDERS.table_name)
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each extract column: missing values, distinct values and longest value."""
    return quality.profile_columns(open_tables(spark, data_dir))


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the numeric order values that cleaning silently coerces to null or 0."""
    return quality.coercion_losses(open_tables(spark, data_dir).read(ORDERS.table_name))


def distinct_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct order lines, distinguishing redeliveries from duplicate entries."""
    return quality.count_line_duplicates(
        open_tables(spark, data_dir).read(ORDERS.table_name)
    )


def lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids and countries that would fail a dimension lookup, with the affected sales."""
    return quality.find_lookup_misses(open_tables(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, products and countries that each make up 1% or more of the order extract."""
    raw = open_tables(spark, data_dir).read(ORDERS.table_name)
    return frequent_values(
        nullify(raw, _LOOKUP_COLUMNS), _LOOKUP_COLUMNS, min_share=0.01
    )
