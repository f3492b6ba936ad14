"""Schema definitions for the star schema tables and their source extracts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VarcharType,
)

MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)


def _build_schema(column_types: Mapping[str, DataType]) -> StructType:
    """Build a schema that maps VARCHAR to STRING. Lengths are enforced when rows are conformed."""
    return StructType(
        [
            StructField(
                name, StringType() if isinstance(data_type, VarcharType) else data_type
            )
            for name, data_type in column_types.items()
        ]
    )


@dataclass(frozen=True)
class Table:
    """A warehouse table. Its first column is the primary key."""

    name: str
    types: Mapping[str, DataType]
    natural_key: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def schema(self) -> StructType:
        return _build_schema(self.types)


DIM_DATE = Table(
    "dim_date",
    {
        "date_id": LongType(),
        "full_date": DateType(),
        "cal_day": IntegerType(),
        "cal_month": IntegerType(),
        "month_name": VarcharType(20),
        "cal_quarter": IntegerType(),
        "cal_year": IntegerType(),
        "weekday_name": VarcharType(20),
        "is_weekend": BooleanType(),
    },
)

DIM_LOCATION = Table(
    "dim_location",
    {
        "location_id": LongType(),
        "country": VarcharType(50),
        "region_name": VarcharType(50),
        "continent": VarcharType(50),
    },
    natural_key="country",
)

DIM_CUSTOMER = Table(
    "dim_customer",
    {
        "customer_sk": LongType(),
        "customer_id": VarcharType(20),
        "customer_name": VarcharType(100),
        "email": VarcharType(150),
        "phone_number": VarcharType(30),
        "address_line1": VarcharType(150),
        "city": VarcharType(100),
        "country": VarcharType(50),
        "postcode": VarcharType(20),
        "loyalty_card": VarcharType(10),
    },
    natural_key="customer_id",
)

DIM_PRODUCT = Table(
    "dim_product",
    {
        "product_sk": LongType(),
        "product_id": VarcharType(20),
        "coffee_type": VarcharType(10),
        "coffee_name": VarcharType(50),
        "roast_type": VarcharType(10),
        "roast_name": VarcharType(20),
        "size_kg": DecimalType(4, 2),
        "unit_price": MONEY,
        "price_per_100g": MONEY,
        "profit_per_unit": MONEY,
    },
    natural_key="product_id",
)

FACT_SALES = Table(
    "fact_sales",
    {
        "sale_id": LongType(),
        "order_id": VarcharType(20),
        "date_id": LongType(),
        "customer_sk": LongType(),
        "product_sk": LongType(),
        "location_id": LongType(),
        "quantity": IntegerType(),
        "unit_price": MONEY,
        "sales_amount": MONEY,
        "profit": MONEY,
        "profit_margin": DecimalType(10, 4),
    },
)

MEASURES = ("quantity", "unit_price", "sales_amount", "profit", "profit_margin")
DIMENSIONS = (DIM_DATE, DIM_LOCATION, DIM_CUSTOMER, DIM_PRODUCT)

# In load order: each table comes after the tables it references.
STAR = (*DIMENSIONS, FACT_SALES)

# Every ingested record has a load sequence number and an arrival timestamp.
INGESTION_METADATA_TYPES = {"line_no": LongType(), "received_at": TimestampType()}

# A flat-file record is identified by a hash of the file's records and its position in the file.
ORIGIN_COLUMNS = ("origin", "record_no")

# Sort key for records with the same ID: the one with the highest values is the latest.
RECENCY_COLUMNS = ("received_at", "line_no")


@dataclass(frozen=True)
class Extract:
    """A source system extract. ``headers`` maps each string column to its CSV header."""

    name: str
    headers: Mapping[str, str]

    @property
    def table_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def cells(self) -> list[str]:
        return list(self.headers)

    @property
    def schema(self) -> StructType:
        return _build_schema(
            {**INGESTION_METADATA_TYPES, **dict.fromkeys(self.headers, StringType())}
        )


ORDERS = Extract(
    "orders",
    {
        "order_id": "Order ID",
        "order_date": "Order Date",
        "customer_id": "Customer ID",
        "product_id": "Product ID",
        "quantity": "Quantity",
        "email": "Email",
        "country": "Country",
        "size_kg": "Size",
        "unit_price": "Unit Price",
        "sales_amount": "Sales",
        "profit": "Profit",
        "profit_margin": "Profit Margin",
    },
)

CUSTOMERS = Extract(
    "customers",
    {
        "customer_id": "Customer ID",
        "customer_name": "Customer Name",
        "email": "Email",
        "phone_number": "Phone Number",
        "address_line1": "Address Line 1",
        "city": "City",
        "country": "Country",
        "postcode": "Postcode",
        "loyalty_card": "Loyalty Card",
    },
)

PRODUCTS = Extract(
    "products",
    {
        "product_id": "Product ID",
        "coffee_type": "Coffee Type",
        "roast_type": "Roast Type",
        "size_kg": "Size",
        "unit_price": "Unit Price",
        "price_per_100g": "Price per 100g",
        "profit": "Profit",
    },
)

EXTRACTS = (ORDERS, CUSTOMERS, PRODUCTS)

ORDER_FILES = "order_files"
REPLICA_SALES = "replica_sales"

SCHEMAS = {
    **{table.name: table.schema for table in STAR},
    **{extract.table_name: extract.schema for extract in EXTRACTS},
    REPLICA_SALES: FACT_SALES.schema,
    ORDER_FILES: _build_schema(
        {
            "file_name": StringType(),
            "received_at": TimestampType(),
            "csv_text": StringType(),
        }
    ),
}
