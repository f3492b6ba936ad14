"""Rules for cleaning, casting and validating raw records.

Staging works row by row and drops no rows, so full, incremental and streaming loads share it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, isnull, lit, map_from_arrays, struct, when
from pyspark.sql.types import DataType, DateType

from salesmart.functions.dates import DATE_FORMATS, date_key
from salesmart.functions.numbers import EXACT_DECIMAL, to_number
from salesmart.functions.text import MISSING_TOKENS, null_if_missing
from salesmart.operators import cleaning
from salesmart.operators.conform import (
    REJECTION,
    RejectionRule,
    accepted_rows,
    conform,
    rejected_rows,
)
from salesmart.schemas import (
    CUSTOMERS,
    INGESTION_METADATA_TYPES,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    MEASURES,
    MONEY,
    ORDERS,
    ORIGIN_COLUMNS,
    PRODUCTS,
    Extract,
)
from salesmart.sources.documents import to_json_with_nulls
from salesmart.vocabulary import COFFEE_NAMES, NO_EMAIL, ROAST_NAMES

BAD_DATE = "bad_date"
MISSING_ID = "missing_id"
NOT_A_NUMBER = "not_a_number"

PRODUCT_NUMBERS = ("size_kg", "unit_price", "price_per_100g", "profit")
_PLAIN_ORDER_NUMBERS = ("quantity", "size_kg", "unit_price", "sales_amount")

# Struct of the original field values. Staging retains it for rejected records only.
_RAW_RECORD = "delivered"
_EXACT_MARGIN = "exact_margin"

_ORDER_TYPES = {
    "order_date": DateType(),
    **{name: FACT_SALES.types[name] for name in ("order_id", *MEASURES)},
}
_CUSTOMER_TYPES = {name: DIM_CUSTOMER.types[name] for name in CUSTOMERS.cells}
_PRODUCT_TYPES = {
    name: {**DIM_PRODUCT.types, "profit": MONEY}[name] for name in PRODUCTS.cells
}


def clean_orders(
    raw: DataFrame,
    number_type: DataType = EXACT_DECIMAL,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Parse the date and numeric order fields. An unparseable profit or margin defaults to 0."""
    exact_margin = "profit_margin" if number_type == EXACT_DECIMAL else _EXACT_MARGIN
    return (
        raw.withColumn(_EXACT_MARGIN, to_number(col("profit_margin"), ignoring="%"))
        .transform(
            cleaning.nullify, ["order_id", "customer_id", "product_id", "country"]
        )
        .transform(cleaning.nullify, ["email"], (*MISSING_TOKENS, NO_EMAIL))
        .transform(cleaning.parse_dates, "order_date", date_formats)
        .transform(cleaning.coerce_numeric, _PLAIN_ORDER_NUMBERS, number_type)
        .transform(cleaning.parse_amount, "profit", kind=number_type)
        .transform(cleaning.parse_percent, "profit_margin", kind=number_type)
        .transform(cleaning.normalize_ratio, "profit_margin", exact=exact_margin)
        .drop(_EXACT_MARGIN)
    )


def stage_orders(
    raw: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Cast orders to the fact table's types. A bad date takes precedence over other rejections."""
    records = _with_raw_record(raw, ORDERS)
    cleaned = clean_orders(records, date_formats=date_formats).drop("email", "size_kg")
    date_rule = RejectionRule(BAD_DATE, isnull("order_date"))
    staged = _conform(cleaned, _ORDER_TYPES, {"order_date": date_rule})
    return staged.withColumn("date_id", date_key(col("order_date")))


def stage_customers(raw: DataFrame, require_id: bool = False) -> DataFrame:
    """Stage customer records, converting missing values to null and leaving the rest unchanged."""
    cleaned = cleaning.nullify(_with_raw_record(raw, CUSTOMERS), CUSTOMERS.cells)
    id_rule = RejectionRule(MISSING_ID, isnull("customer_id"))
    return _conform(
        cleaned, _CUSTOMER_TYPES, {"customer_id": id_rule} if require_id else {}
    )


def stage_products(raw: DataFrame) -> DataFrame:
    """Cast product records and add the coffee and roast names.

    An unparseable price becomes null; a record with an unparseable size is rejected.
    """
    nullified = cleaning.nullify(_with_raw_record(raw, PRODUCTS), PRODUCTS.cells)
    cleaned = cleaning.coerce_numeric(nullified, PRODUCT_NUMBERS)
    has_size = null_if_missing(col(_RAW_RECORD)["size_kg"]).isNotNull()
    size_rule = RejectionRule(NOT_A_NUMBER, has_size & isnull("size_kg"))
    return (
        _conform(cleaned, _PRODUCT_TYPES, {"size_kg": size_rule})
        .withColumnRenamed("profit", "profit_per_unit")
        .transform(cleaning.decode, "coffee_type", COFFEE_NAMES, "coffee_name")
        .transform(cleaning.decode, "roast_type", ROAST_NAMES, "roast_name")
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop exact duplicates. A redelivered record matches in every column, including ``line_no``.

    Duplicates are combined before the shuffle, so a heavily duplicated record causes no skew.
    """
    return records.distinct()


def valid_records(staged: DataFrame) -> DataFrame:
    """Return the staged records that passed validation."""
    return accepted_rows(staged).drop(_RAW_RECORD)


def valid_order_lines(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``line_no`` and the given columns of the valid order lines, deduplicated."""
    return deduplicate_records(
        valid_records(stage_orders(raw)).select("line_no", *columns)
    )


def rejects(
    staged: DataFrame, extract: Extract, identity: Sequence[str] = ()
) -> DataFrame:
    """Return distinct rejects with the failing column, reason, raw value and raw record as JSON."""
    identity = identity or [
        name
        for name in (*INGESTION_METADATA_TYPES, *ORIGIN_COLUMNS)
        if name in staged.columns
    ]
    raw_record = col(_RAW_RECORD)
    raw_values = map_from_arrays(lit(extract.cells), array(f"{_RAW_RECORD}.*"))
    return (
        rejected_rows(staged)
        .select(
            lit(extract.name).alias("source_name"),
            *identity,
            f"{REJECTION}.*",
            raw_values[col(REJECTION)["column_name"]].alias("raw_value"),
            to_json_with_nulls(raw_record).alias("record"),
        )
        .distinct()
    )


def _with_raw_record(raw: DataFrame, extract: Extract) -> DataFrame:
    return raw.withColumn(_RAW_RECORD, struct(*extract.cells))


def _conform(
    cleaned: DataFrame,
    types: Mapping[str, DataType],
    rules: Mapping[str, RejectionRule],
) -> DataFrame:
    raw_if_rejected = when(col(REJECTION).isNotNull(), col(_RAW_RECORD))
    return conform(cleaned, types, rules).withColumn(_RAW_RECORD, raw_if_rejected)
