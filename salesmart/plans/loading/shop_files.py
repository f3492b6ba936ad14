"""Validate and load the order files delivered by shops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    sha2,
    size,
    struct,
    transform,
)

from salesmart.functions import csv_text
from salesmart.operators.cleaning import nullify
from salesmart.operators.conform import REJECTION
from salesmart.operators.frames import union_all
from salesmart.operators.groups import top_n_per_group
from salesmart.operators.joins import join_dimensions
from salesmart.operators.keys import next_key, add_surrogate_key
from salesmart.plans.loading import incremental, staging
from salesmart.runtime.parallel import run_concurrently
from salesmart.runtime.scratch import materialize, scratch_scope
from salesmart.schemas import FACT_SALES, ORDERS
from salesmart.sources import order_files
from salesmart.sources.parquet_store import ParquetStore, Snapshot

REJECTED_RECORDS = "rejected_records"
LOADED_FILES = "loaded_files"
SALE_SOURCES = "sale_sources"
TOO_MANY_FIELDS = "too_many_fields"

_RECORD_KEY = ("file_name", "record_no")


def append_files(listing: DataFrame, warehouse: ParquetStore) -> None:
    """Append the listed files to the fact table, deduplicating files by content.

    ``LOADED_FILES`` stores each content digest, so a resent, renamed or touched file is skipped.
    ``SALE_SOURCES`` tracks the source file and record of each new sale, and ``REJECTED_RECORDS``
    stores the rejected records. All writes are committed as a single version.
    """
    spark = warehouse.spark
    with scratch_scope(spark), warehouse.change() as change:
        new_files = materialize(_find_new_files(listing, change), "new-files")
        raw_records = order_files.read_records(new_files, ["file_name", "digest"])
        records = materialize(staging.stage_orders(raw_records), "records")
        first_id = next_key(change.read(FACT_SALES.name), FACT_SALES.key)
        rejected_last = [isnotnull(REJECTION), "digest", "record_no"]
        lines = add_surrogate_key(
            well_formed_records(records), rejected_last, FACT_SALES.key, first_id
        )
        sources = staging.valid_records(lines).select(*_RECORD_KEY, FACT_SALES.key)
        run_concurrently(
            spark,
            lambda: incremental.append_facts(change, lines),
            lambda: change.append(SALE_SOURCES, sources),
            lambda: change.append(REJECTED_RECORDS, get_rejected_records(records)),
            lambda: change.append(LOADED_FILES, new_files.drop("csv_text")),
        )


def read_order_cells(listing: DataFrame, quarantine: ParquetStore) -> DataFrame:
    """Read the order fields of all files as strings, converting missing values to null.

    Records with too many fields may be misaligned, so they are written to ``quarantine``.
    """
    records = materialize(order_files.read_records(listing), "records")
    quarantine.replace({REJECTED_RECORDS: overlong_records(records)})
    return nullify(well_formed_records(records), ORDERS.cells).drop("record_no")


def well_formed_records(records: DataFrame) -> DataFrame:
    return records.filter(isnull("overlong")).drop("overlong")


def overlong_records(records: DataFrame) -> DataFrame:
    reason = lit(TOO_MANY_FIELDS).alias("reason")
    record = col("overlong").alias("record")
    return records.dropna(subset="overlong").select(*_RECORD_KEY, reason, record)


def get_rejected_records(staged: DataFrame) -> DataFrame:
    """The staged records that have too many fields or were refused, with their file and reason."""
    rejected = staging.rejects(
        well_formed_records(staged), ORDERS, identity=_RECORD_KEY
    )
    return union_all([rejected, overlong_records(staged)])


def audit_files(archive: DataFrame) -> DataFrame:
    """Report each file's record counts, missing and extra columns, and the file it duplicates.

    File contents are reduced to counts and a SHA-256 digest map-side, so they are never shuffled.
    """
    text = col("csv_text")
    header_names = col("names")
    field_counts = col("widths")
    expected = lit(list(ORDERS.headers.values()))
    parsed = archive.withColumns(
        {
            "names": coalesce(csv_text.parse_header(text), array()),
            "widths": transform(
                csv_text.split_records(text), lambda r: size(csv_text.parse_fields(r))
            ),
        }
    )
    file_stats = parsed.select(
        "file_name",
        size(header_names).alias("header_fields"),
        size(array_except(expected, header_names)).alias("absent_columns"),
        size(
            F.filter(header_names, lambda name: ~array_contains(expected, name))
        ).alias("extra_columns"),
        greatest(size(field_counts) - 1, lit(0)).cast("long").alias("record_count"),
        size(F.filter(field_counts, lambda n: n < size(header_names)))
        .cast("long")
        .alias("short_records"),
        size(F.filter(field_counts, lambda n: n > size(header_names)))
        .cast("long")
        .alias("long_records"),
        "received_at",
        sha2(text, 256).alias("digest"),
    )
    file_stats = materialize(file_stats, "file-shapes")
    originals = (
        file_stats.filter(col("record_count") > 0)
        .groupBy("digest")
        .agg(
            F.min(struct("received_at", "file_name")).alias("first"),
            count("*").alias("sent"),
        )
        .filter(col("sent") > 1)
        .select("digest", col("first.file_name").alias("original"))
    )
    return join_dimensions(
        file_stats, {"digest": originals}, ["file_name"], "left"
    ).select(
        *file_stats.drop("received_at", "digest").columns,
        nullif(col("original"), col("file_name")).alias("copy_of"),
    )


def _find_new_files(listing: DataFrame, store: Snapshot) -> DataFrame:
    """Return the earliest file for each content digest that has not been loaded yet."""
    files = listing.withColumn("digest", sha2("csv_text", 256))
    if LOADED_FILES in store:
        files = files.join(
            store.read(LOADED_FILES).select("digest"), "digest", "left_anti"
        )
    return top_n_per_group(files, ["received_at", "file_name"], 1, by=["digest"]).drop(
        "rank_no"
    )
