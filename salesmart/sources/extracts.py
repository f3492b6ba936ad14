"""Read and write the order, customer and product extracts as CSV files with headers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    isnotnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from salesmart.functions.csv_text import parse_fields
from salesmart.operators.cleaning import project, trim_headers
from salesmart.operators.joins import join_dimensions
from salesmart.operators.keys import add_surrogate_key
from salesmart.runtime.parallel import run_concurrently
from salesmart.runtime.scratch import inline_or_materialize
from salesmart.runtime.sizes import repartition_for_parallelism
from salesmart.schemas import (
    INGESTION_METADATA_TYPES,
    EXTRACTS,
    ORIGIN_COLUMNS,
    Extract,
)
from salesmart.sources.tables import Tables

_RECORDS_PER_FILE = 1_000_000
_DIALECT = {"header": True, "quote": '"', "escape": '"'}
_CORRUPT_RECORD_COLUMN = "_ragged_record"


@dataclass(frozen=True)
class CsvFolder:
    """A folder with ``orders.csv``, ``customers.csv`` and ``products.csv``.

    Each is one file, or a directory of files with the same header and record ending. Spark reads a
    file in one task unless ``line_breaks`` is turned off, which promises that no cell holds one.
    """

    spark: SparkSession
    path: str
    line_breaks: bool = True

    def read(self, name: str) -> DataFrame:
        """Read a raw table by name, such as ``raw_orders``."""
        extract = {extract.table_name: extract for extract in EXTRACTS}[name]
        return read_csv(self.spark, self._location(extract), extract, self.line_breaks)

    def export(self, source: Tables) -> None:
        """Export the three raw tables to the folder. The output paths must not already exist."""
        writes = [
            partial(
                write_csv,
                source.read(extract.table_name),
                self._location(extract),
                extract,
            )
            for extract in EXTRACTS
        ]
        run_concurrently(self.spark, *writes)

    def fingerprint(self) -> str:
        """Return a hash of file metadata that changes when a file is added, removed or rewritten."""
        files_df = self.spark.read.load(
            [self._location(extract) for extract in EXTRACTS], "binaryFile"
        )
        digest = bit_xor(xxhash64("path", "length", "modificationTime"))
        return files_df.agg(F.hex(digest)).first()[0]

    def _location(self, extract: Extract) -> str:
        return f"{self.path}/{extract.name}.csv"


def read_csv(
    spark: SparkSession, path: str, extract: Extract, line_breaks: bool = True
) -> DataFrame:
    """Read an extract into its declared schema, matching trimmed header names in any order.

    Data fields stay strings. A missing column or a record with too many fields is an error.
    ``received_at`` defaults to the file's modification time. If ``line_no`` is missing, records are
    numbered in file order and get ``ORIGIN_COLUMNS``, which do not depend on file names or
    modification times; files with identical records are then deduplicated, keeping the first.
    """
    options = {**_DIALECT, "multiLine": line_breaks, "enforceSchema": False}
    if line_breaks:
        options["lineSep"] = _detect_line_separator(spark, path)
    header_df = spark.read.csv(path, **options)
    source_columns = trim_headers(header_df).columns
    if missing_columns := [
        name for name in extract.headers.values() if name not in source_columns
    ]:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    headers = {
        **{name: name for name in INGESTION_METADATA_TYPES if name in source_columns},
        **extract.headers,
    }

    df = _read_records(spark, path, headers, header_df.schema, options)
    error_message = concat(lit("a record has too many fields in "), "path")
    df = df.filter(
        when(isnotnull("overlong"), raise_error(error_message)).otherwise(True)
    )

    if "received_at" not in headers:
        df = df.withColumnRenamed("modified", "received_at")
    columns = [
        *[
            col(name).cast(data_type)
            for name, data_type in INGESTION_METADATA_TYPES.items()
        ],
        *extract.cells,
    ]
    if "line_no" in headers:
        return df.select(*columns)
    numbered_df = add_surrogate_key(df, ["path", "place"], "line_no")
    return _with_origin(numbered_df, list(headers)).select(*columns, *ORIGIN_COLUMNS)


def write_csv(raw: DataFrame, path: str, extract: Extract) -> None:
    """Write a raw table as CSV that round-trips losslessly through :func:`read_csv`."""
    output_df = repartition_for_parallelism(raw).withColumnsRenamed(
        dict(extract.headers)
    )
    output_df.write.options(timeZone="UTC", maxRecordsPerFile=_RECORDS_PER_FILE).csv(
        path,
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        **_DIALECT,
    )


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Detect the header's line separator. Without ``lineSep``, Spark normalizes quoted newlines."""
    header = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"


def _read_records(
    spark: SparkSession,
    path: str,
    headers: Mapping[str, str],
    file_schema: StructType,
    options: dict,
) -> DataFrame:
    """Read each record's fields with ``path``, ``modified``, ``place`` and ``overlong`` metadata."""
    schema = StructType(
        [*file_schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    raw_df = spark.read.csv(
        path, schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN, **options
    )
    df = trim_headers(raw_df.withColumn("_file", col("_metadata")))
    corrupt_record = col(_CORRUPT_RECORD_COLUMN)
    return project(
        df,
        {**headers, "_file": "_file", _CORRUPT_RECORD_COLUMN: _CORRUPT_RECORD_COLUMN},
    ).select(
        *headers,
        col("_file.file_path").alias("path"),
        col("_file.file_modification_time").alias("modified"),
        struct("_file.file_block_start", monotonically_increasing_id()).alias("place"),
        when(
            size(parse_fields(corrupt_record)) > len(file_schema), corrupt_record
        ).alias("overlong"),
    )


def _with_origin(numbered_df: DataFrame, columns: list[str]) -> DataFrame:
    offsets_df = numbered_df.groupBy("path").agg((F.min("line_no") - 1).alias("before"))
    joined_df = join_dimensions(
        numbered_df, {"path": inline_or_materialize(offsets_df, "files")}, ["line_no"]
    )
    records_df = joined_df.withColumn("record_no", col("line_no") - col("before"))
    record_hash = xxhash64("record_no", to_json(struct(*columns)))
    file_hashes_df = records_df.groupBy("path").agg(
        bit_xor(record_hash).alias("origin")
    )
    unique_files_df = file_hashes_df.groupBy("origin").agg(F.min("path").alias("path"))
    return join_dimensions(
        records_df,
        {"path": inline_or_materialize(unique_files_df, "originals")},
        ["line_no"],
    )
