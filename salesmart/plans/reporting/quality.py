"""Data quality reports that profile the extracts and show what would be lost on load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    replace,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    year,
)

from salesmart.functions.dates import parse_date
from salesmart.functions.lookups import translate_code
from salesmart.functions.numbers import to_number, total
from salesmart.functions.text import null_if_missing
from salesmart.operators.cleaning import nullify
from salesmart.operators.frames import with_labels, literal_table, union_all
from salesmart.operators.profiling import cell_counts, text_profile
from salesmart.plans.loading import staging, star
from salesmart.schemas import EXTRACTS, ORDERS
from salesmart.sources.tables import Tables

# Maps each numeric order column to the character that cleaning strips before parsing.
_IGNORED_NUMERIC_CHARS = {
    "quantity": "",
    "size_kg": "",
    "unit_price": "",
    "sales_amount": "",
    "profit": ",",
    "profit_margin": "%",
}


def profile_columns(extracts: Tables) -> DataFrame:
    """Profile each raw column: row count, missing values, distinct values and longest value."""
    return union_all(
        with_labels(
            text_profile(
                nullify(extracts.read(extract.table_name), extract.cells), extract.cells
            ),
            table_name=extract.table_name,
        )
        for extract in EXTRACTS
    )


def count_lines_by_year(raw_orders: DataFrame) -> DataFrame:
    """Count order lines per year, with extra buckets for ``missing`` and ``unreadable`` dates."""
    raw_date = col("order_date")
    invalid_bucket = when(null_if_missing(raw_date).isNull(), "missing").otherwise(
        "unreadable"
    )
    bucket = coalesce(year(parse_date(raw_date)).cast("string"), invalid_bucket)
    date_counts = (
        staging.deduplicate_records(raw_orders.select("line_no", raw_date))
        .groupBy(raw_date)
        .count()
    )
    counts = date_counts.select(bucket.alias("bucket"), "count")
    defaults = literal_table(
        counts.sparkSession, [("missing", 0), ("unreadable", 0)], counts.schema
    )
    return (
        counts.union(defaults).groupBy("bucket").agg(F.sum("count").alias("line_count"))
    )


def coercion_losses(raw_orders: DataFrame) -> DataFrame:
    """Count parse outcomes per numeric column and report the most frequent unparseable value."""
    columns = list(_IGNORED_NUMERIC_CHARS)
    raw_counts = cell_counts(
        staging.deduplicate_records(raw_orders.select("line_no", *columns)), columns
    )
    value_counts = nullify(raw_counts, ["value"])
    value, line_count = col("value"), col("count")
    number = to_number(
        replace(value, translate_code(col("column_name"), _IGNORED_NUMERIC_CHARS))
    )
    parse_status = (
        when(value.isNull(), "missing")
        .when(number.isNull(), "unreadable")
        .otherwise("parsed")
    )
    is_unparseable = col("verdict") == "unreadable"
    top_failure = F.min(when(is_unparseable, struct(-line_count, value, line_count)))
    return (
        value_counts.withColumn("verdict", parse_status)
        .groupBy("column_name")
        .agg(
            *[
                F.sum(when(col("verdict") == status, line_count).otherwise(0)).alias(
                    f"{status}_cells"
                )
                for status in ("missing", "parsed", "unreadable")
            ],
            top_failure["value"].alias("top_unreadable"),
            coalesce(top_failure["count"], lit(0)).alias("top_count"),
        )
    )


def count_line_duplicates(raw_orders: DataFrame) -> DataFrame:
    """Group order lines by content, counting the distinct source lines and total deliveries.

    Both shuffles use a SHA-256 digest in place of the twelve fields.
    """
    id_columns = ["order_id", "customer_id", "product_id"]
    digest = unhex(sha2(to_json(array(*ORDERS.cells)), 256)).alias("digest")
    deliveries = (
        nullify(raw_orders, ORDERS.cells)
        .groupBy("line_no", digest, *id_columns)
        .count()
    )
    groups = deliveries.groupBy("digest", *id_columns).agg(
        F.min("line_no").alias("first_line_no"),
        count("*").alias("line_count"),
        F.sum("count").alias("delivery_count"),
    )
    return groups.select("first_line_no", *id_columns, "line_count", "delivery_count")


def find_lookup_misses(extracts: Tables) -> DataFrame:
    """Find natural keys in orders that would be unmatched after a refresh, with their sales."""
    dimensions = {
        "customer": (
            staging.valid_records(star.CUSTOMER_DATA.staged(extracts)),
            "customer_id",
        ),
        "product": (
            staging.valid_records(star.PRODUCT_DATA.staged(extracts)),
            "product_id",
        ),
        "location": (star.dim_location(extracts.spark), "country"),
    }
    dimension_keys = union_all(
        with_labels(
            df.select(col(key).alias("lookup_value")).distinct(), dimension=name
        )
        for name, (df, key) in dimensions.items()
    )
    lookups = [col(key).alias(name) for name, (_, key) in dimensions.items()]
    agg_columns = ["order_date", "sales_amount"]
    key_columns = [key for _, key in dimensions.values()]
    referenced_keys = (
        staging.valid_order_lines(
            extracts.read(ORDERS.table_name), [*agg_columns, *key_columns]
        )
        .unpivot(agg_columns, lookups, "dimension", "lookup_value")
        .dropna(subset="lookup_value")
        .groupBy("dimension", "lookup_value")
        .agg(
            count("*").alias("line_count"),
            total("sales_amount").alias("total_sales"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
    )
    return referenced_keys.join(
        dimension_keys, ["dimension", "lookup_value"], "left_anti"
    )
