"""Full refreshes, incremental loads and integrity checks for the star schema."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesmart.operators.cleaning import nullify, parse_dates
from salesmart.operators.frames import with_labels, union_all
from salesmart.operators.joins import join_dimensions
from salesmart.operators.profiling import describe_columns
from salesmart.plans import jobs
from salesmart.plans.loading import (
    backfill,
    incremental,
    integrity,
    ledger,
    refresh,
    shop_files,
    staging,
    star,
)
from salesmart.plans.reporting import summaries
from salesmart.queries.workspace import (
    export_to_csv,
    new_store,
    open_tables,
    create_working_copy,
)
from salesmart.runtime.scratch import scratch_path
from salesmart.schemas import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    ORDER_FILES,
    ORDERS,
    REPLICA_SALES,
    STAR,
)
from salesmart.sources import order_files
from salesmart.sources.tables import Tables
from salesmart.streaming.orders import STREAMED_SALES

# Tried in order: year-first, the default formats, then day-first if month-first is not a valid date.
LENIENT_DATE_FORMATS = (
    "yyyy/MM/dd",
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "M/d/yyyy",
    "d/M/yyyy",
)

# Archived shop files are loaded in two runs: files received before this cutoff, then all files.
_FIRST_RUN = datetime(2025, 1, 1, tzinfo=UTC)


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse and replica from CSV extracts; return row counts and yearly sales."""
    extracts = export_to_csv(open_tables(spark, data_dir))
    return jobs.run_etl(
        extracts, new_store(spark, "warehouse"), new_store(spark, "replica")
    )


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the five star schema tables, load them from the source and describe their columns."""
    source = open_tables(spark, data_dir)
    warehouse = new_store(spark, "warehouse")
    refresh.create_warehouse(warehouse)
    refresh.append_keyed_rows(
        warehouse, {table.name: source.read(table.name) for table in STAR}
    )
    snapshot = warehouse.snapshot()
    return union_all(
        with_labels(describe_columns(snapshot.read(table.name)), table_name=table.name)
        for table in STAR
    ).drop("null_rows")


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: the latest record per ID, with surrogate keys in load order."""
    return _build_dimension(open_tables(spark, data_dir), star.CUSTOMER_DATA)


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, casting prices and mapping codes to names."""
    return _build_dimension(open_tables(spark, data_dir), star.PRODUCT_DATA)


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension with one row per distinct order date."""
    orders = parse_dates(
        open_tables(spark, data_dir).read(ORDERS.table_name), "order_date"
    )
    with new_store(spark, "warehouse").change() as txn:
        return txn.replace(DIM_DATE.name, star.dim_date(orders))


def build_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table in a full refresh. Rows with a failed lookup get a null foreign key."""
    warehouse = new_store(spark, "warehouse")
    refresh.refresh_warehouse(open_tables(spark, data_dir), warehouse)
    return warehouse.snapshot().read(FACT_SALES.name)


def refresh_with_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh that also parses year-first and day-first dates; return facts with dates."""
    extracts = export_to_csv(open_tables(spark, data_dir))
    warehouse = new_store(spark, "warehouse")
    jobs.run_etl(extracts, warehouse, date_formats=LENIENT_DATE_FORMATS)
    snapshot = warehouse.snapshot()
    date_lookup = {
        DIM_DATE.key: snapshot.read(DIM_DATE.name).select(DIM_DATE.key, "full_date")
    }
    joined_df = join_dimensions(
        snapshot.read(FACT_SALES.name), date_lookup, [FACT_SALES.key]
    )
    return joined_df.select(*FACT_SALES.columns, "full_date")


def upsert_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer extract, marking each dimension row inserted, updated or unchanged."""
    source = open_tables(spark, data_dir)
    warehouse = create_working_copy(source, [DIM_CUSTOMER])
    return incremental.upsert_dimension(source, warehouse, star.CUSTOMER_DATA)


def upsert_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product extract and return each product with its current and previous price."""
    source = open_tables(spark, data_dir)
    warehouse = create_working_copy(source, [DIM_PRODUCT])
    merged_df = incremental.upsert_dimension(source, warehouse, star.PRODUCT_DATA)
    old_price = col("unit_price").alias("old_unit_price")
    old_prices_df = source.read(DIM_PRODUCT.name).select(DIM_PRODUCT.key, old_price)
    joined_df = merged_df.join(old_prices_df, DIM_PRODUCT.key, "left")
    return joined_df.select(*DIM_PRODUCT.columns, "old_unit_price", "outcome")


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the new extracts and return the updated fact table."""
    source = open_tables(spark, data_dir)
    warehouse = create_working_copy(source, STAR)
    incremental.load_increment(source, warehouse)
    return warehouse.snapshot().read(FACT_SALES.name)


def append_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the shop files and return the new facts with their source file and record number."""
    source = open_tables(spark, data_dir)
    landing_dir = scratch_path(spark, "drop")
    archive = source.read(ORDER_FILES)
    warehouse = create_working_copy(source, STAR)
    is_first_batch = col("received_at") < _FIRST_RUN
    for batch_filter in (is_first_batch, ~is_first_batch):
        order_files.unpack_archive(archive.filter(batch_filter), landing_dir)
        listing = order_files.restore_archive_metadata(
            order_files.list_folder(spark, landing_dir), archive
        )
        shop_files.append_files(listing, warehouse)
    snapshot = warehouse.snapshot()
    lineage_df = snapshot.read(shop_files.SALE_SOURCES)
    joined_df = lineage_df.join(snapshot.read(FACT_SALES.name), FACT_SALES.key)
    return joined_df.select(*lineage_df.columns, *FACT_SALES.attributes)


def backfill_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing foreign keys for facts loaded before the dimensions were upserted."""
    source = open_tables(spark, data_dir)
    raw_df = source.read(ORDERS.table_name)
    store = create_working_copy(source, star.LOOKUP_DIMENSIONS)
    order_lines = staging.valid_order_lines(raw_df, star.LINE_COLUMNS)
    store.replace(
        {
            STREAMED_SALES: star.build_fact_rows(
                order_lines, source, "line_no", raw_orders=raw_df
            )
        }
    )
    for spec in star.MASTER_DATA_SPECS:
        incremental.upsert_dimension(source, store, spec)
    backfill.backfill_keys(store, STREAMED_SALES, raw_df)
    return backfill.with_backfill_status(store.snapshot(), STREAMED_SALES)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history, with a validity period for each version."""
    raw_df = open_tables(spark, data_dir).read(CUSTOMERS.table_name)
    with new_store(spark, "history").change() as txn:
        return txn.replace("customer_history", incremental.customer_history(raw_df))


def restate_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales before and after applying new and late-arriving order lines."""
    source = open_tables(spark, data_dir)
    store = new_store(spark, "summary")
    summaries.rebuild_monthly_sales(source, store)
    return summaries.update_monthly_sales(source.read(ORDERS.table_name), store)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the warehouse, the replica and the extracts' distinct records."""
    source = open_tables(spark, data_dir)
    keys = [
        (table.name, key) for table in STAR for key in integrity.unique_columns(table)
    ]
    keys.append((REPLICA_SALES, FACT_SALES.key))
    tables = {name: source.read(name) for name, _ in keys}
    for spec in star.MASTER_DATA_SPECS:
        name, columns = spec.extract.table_name, spec.extract.cells
        tables[name] = nullify(source.read(name), columns).select(*columns).distinct()
        keys.append((name, spec.table.natural_key))
    return integrity.audit_unique_keys(tables, keys)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the fact table and its replica."""
    source = open_tables(spark, data_dir)
    return union_all(
        with_labels(
            integrity.find_orphan_keys(source.read(name), source), table_name=name
        )
        for name in (FACT_SALES.name, REPLICA_SALES)
    )


def _build_dimension(extracts: Tables, spec: star.MasterData) -> DataFrame:
    with new_store(extracts.spark, "warehouse").change() as txn:
        ledger.quarantine(txn, refresh.write_dimension(txn, spec, extracts))
    return txn.read(spec.table.name)
