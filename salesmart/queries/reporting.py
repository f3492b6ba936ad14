"""Reporting queries over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import profiling
from salesmart.plans.mining import customers
from salesmart.plans.reporting import reports, summaries, view
from salesmart.queries.workspace import new_store, open_tables
from salesmart.schemas import EXTRACTS, FACT_SALES, STAR
from salesmart.sources.tables import run_query

WEEKDAY_SALES = """
    SELECT d.cal_year, d.weekday_name, d.is_weekend,
           count(DISTINCT f.date_id) AS trading_days,
           count(*) AS total_rows,
           count(DISTINCT f.order_id) AS order_count,
           CAST(sum(f.sales_amount) AS DECIMAL(20, 2)) AS total_sales,
           CAST(total_sales AS DOUBLE) / trading_days AS sales_per_day
    FROM fact_sales f
    JOIN dim_date d USING (date_id)
    GROUP BY d.cal_year, d.weekday_name, d.is_weekend
"""


def sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse's order lines and sales per year."""
    return reports.sales_by_year(open_tables(spark, data_dir))


def sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema into one wide table of order lines."""
    return view.sales_view(open_tables(spark, data_dir))


def view_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines and sales each dimension join drops from the sales view, per year."""
    return view.summarize_excluded_lines(open_tables(spark, data_dir))


def weekday_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by year and weekday with a SQL query over the warehouse tables."""
    return run_query(
        open_tables(spark, data_dir), [table.name for table in STAR], WEEKDAY_SALES
    )


def calendar_location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, profit and customer counts over the date and location hierarchies."""
    return reports.calendar_location_rollup(open_tables(spark, data_dir))


def product_mix_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of quantity, sales, profit and margin by coffee type, roast and size."""
    return reports.product_mix_cube(open_tables(spark, data_dir))


def top_customers_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers per year and shipping country."""
    return reports.top_customers_by_location(open_tables(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and orders per month, year and overall from monthly sketches."""
    store = new_store(spark, "sketches")
    summaries.write_monthly_sketches(open_tables(spark, data_dir), store)
    return summaries.estimate_distinct_counts(store.snapshot())


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of customer spend by loyalty card status."""
    return customers.spend_quantiles(
        customers.account_spending(open_tables(spark, data_dir))
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the extracts, the warehouse tables and the sales view."""
    source = open_tables(spark, data_dir)
    table_names = [
        *[extract.table_name for extract in EXTRACTS],
        *[table.name for table in STAR],
    ]
    tables = {name: source.read(name) for name in table_names}
    return profiling.table_counts({**tables, "sales_view": view.sales_view(source)})


def view_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per year in the sales view used for mining."""
    return profiling.value_counts(
        view.sales_view(open_tables(spark, data_dir)), "cal_year"
    )


def fact_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per fact table column, which indicate failed lookups or unparseable measures."""
    profile_df = profiling.describe_columns(
        open_tables(spark, data_dir).read(FACT_SALES.name)
    )
    return profile_df.select("column_name", "total_rows", "null_rows")
