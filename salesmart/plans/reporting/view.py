"""Denormalize the star schema into order lines, the input to all mining jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from salesmart.functions.numbers import sum_or_zero
from salesmart.operators.joins import join_dimensions
from salesmart.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_SALES,
    Table,
)
from salesmart.sources.tables import Tables

VIEW_COLUMNS = (
    "order_id",
    "customer_id",
    "loyalty_card",
    "coffee_type",
    "coffee_name",
    "roast_type",
    "size_kg",
    "unit_price",
    "price_per_100g",
    "quantity",
    "sales_amount",
    "profit",
    "profit_margin",
    "country",
    "cal_year",
    "cal_month",
)

# Attributes selected from each dimension. Unaliased ``country`` is the customer's home country.
_DIMENSION_ATTRIBUTES = {
    DIM_DATE.name: ("cal_year", "cal_quarter", "cal_month"),
    DIM_LOCATION.name: ("country AS ship_country", "region_name", "continent"),
    DIM_CUSTOMER.name: ("customer_id", "loyalty_card", "country"),
    DIM_PRODUCT.name: (
        "coffee_type",
        "coffee_name",
        "roast_type",
        "size_kg",
        "price_per_100g",
    ),
}


def attributes(warehouse: Tables, dimension: Table) -> DataFrame:
    """Select a dimension's key and the attributes used in analyses."""
    return warehouse.read(dimension.name).selectExpr(
        dimension.key, *_DIMENSION_ATTRIBUTES[dimension.name]
    )


def join_facts_to_dimensions(warehouse: Tables, *dimensions: Table) -> DataFrame:
    """Inner join the fact table to the given dimensions, adding their attributes."""
    dims_by_key = {table.key: attributes(warehouse, table) for table in dimensions}
    return join_dimensions(
        warehouse.read(FACT_SALES.name), dims_by_key, spread_by=[FACT_SALES.key]
    )


def join_all_dimensions(warehouse: Tables) -> DataFrame:
    """Inner join the fact table to all four dimensions.

    The customer dimension is the most likely to exceed the broadcast threshold, so it is joined
    first, while the fact rows are still narrow.
    """
    other_dims = {
        dim.key: attributes(warehouse, dim)
        for dim in DIMENSIONS
        if dim is not DIM_CUSTOMER
    }
    facts = warehouse.read(FACT_SALES.name)
    lines = join_facts_to_dimensions(warehouse, DIM_CUSTOMER)
    return join_dimensions(
        lines, other_dims, spread_by=[FACT_SALES.key], skewed_like=facts
    )


def sales_view(warehouse: Tables) -> DataFrame:
    """Build the denormalized sales view for analysts, without surrogate keys."""
    return join_all_dimensions(warehouse).select(*VIEW_COLUMNS)


def summarize_excluded_lines(warehouse: Tables) -> DataFrame:
    """Summarize by year the lines and sales included in the yearly report but not in mining."""
    optional_dims = {
        "customer": DIM_CUSTOMER,
        "product": DIM_PRODUCT,
        "location": DIM_LOCATION,
    }
    match_flags = {
        table.key: warehouse.read(table.name).select(table.key, lit(True).alias(name))
        for name, table in optional_dims.items()
    }
    flagged = join_dimensions(
        join_facts_to_dimensions(warehouse, DIM_DATE),
        match_flags,
        [FACT_SALES.key],
        "left",
    )
    is_matched = expr(" AND ".join(optional_dims)).isNotNull()
    return flagged.groupBy("cal_year").agg(
        count("*").alias("total_rows"),
        *[count_if(col(name).isNull()).alias(f"no_{name}") for name in optional_dims],
        count_if(is_matched).alias("joined_rows"),
        sum_or_zero(when(is_matched, col("sales_amount"))).alias("joined_sales"),
        sum_or_zero(when(~is_matched, col("sales_amount"))).alias("dropped_sales"),
    )
