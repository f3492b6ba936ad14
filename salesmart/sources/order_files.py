"""Read the CSV files that shops upload to a landing folder, each with its own header and layout.

Spark's CSV source applies one header to all files, so each file is read as one string and parsed by
:mod:`salesmart.functions.csv_text`. The same parsing rules apply regardless of file size. A file
that exceeds the size limit for a single value, about 2 GB, fails the job.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    floor,
    get,
    lit,
    posexplode,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from salesmart.functions import csv_text
from salesmart.runtime import files
from salesmart.schemas import ORDERS

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Large files are repartitioned across tasks in chunks of this many consecutive records.
_RECORDS_PER_RUN = 1000


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively into ``file_name``, ``received_at`` and ``csv_text`` columns."""
    return _with_csv_text(
        spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    )


def read_folder_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream each file in a folder once, with the same columns as :func:`list_folder`."""
    files_df = spark.readStream.load(
        folder,
        "binaryFile",
        _LISTING_SCHEMA,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
    )
    return _with_csv_text(files_df)


def read_records(
    files_df: DataFrame, id_columns: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Parse the files into one row per data record, with the twelve raw order fields.

    Also returns the file's ``id_columns``, a 1-based ``record_no`` and ``overlong``, the raw text of
    a record with more fields than its header. Fields missing from the header or record are null.
    """
    text, values = col("csv_text"), col("values")
    expected_headers = lit(list(ORDERS.headers.values()))
    field_indices = transform(
        expected_headers, lambda name: (array_position("names", name) - 1).cast("int")
    )
    records_df = (
        files_df.withColumn("names", csv_text.parse_header(text))
        .withColumns({"width": size("names"), "places": field_indices})
        .select(
            "*", posexplode(csv_text.split_records(text)).alias("record_no", "record")
        )
        .filter(col("record_no") > 0)
        .repartition(*id_columns, floor(col("record_no") / _RECORDS_PER_RUN))
    )
    return records_df.withColumn("values", csv_text.parse_fields(col("record"))).select(
        *id_columns,
        col("record_no").cast("long"),
        when(size(values) > col("width"), col("record")).alias("overlong"),
        *[
            get(values, col("places")[i]).alias(name)
            for i, name in enumerate(ORDERS.cells)
        ],
    )


def unpack_archive(
    archive_df: DataFrame, folder: str, subfolder: Column | None = None
) -> None:
    """Write each ``csv_text`` value in an archive table to its own file, from the executors.

    File names are hashed so they are valid and not hidden on any file system;
    :func:`restore_archive_metadata` restores them. Writes are idempotent, so task retries are safe.
    """
    files.make_folder(archive_df.sparkSession, folder)
    folder_uri = re.sub(
        "^s3a:", "s3:", files.qualify_path(archive_df.sparkSession, folder)
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(quote(folder_uri, safe=":/@"))
        for batch in batches:
            for subpath in batch["place"].unique():
                filesystem.create_dir(f"{root}{subpath}")
            for subpath, name, text in zip(*batch.columns):
                with filesystem.open_output_stream(f"{root}{subpath}/{name}") as out:
                    out.write(text.as_buffer())
            yield batch.select(["name"])

    subpath = lit("") if subfolder is None else concat(lit("/"), subfolder)
    contents_df = archive_df.select(
        subpath.alias("place"), _unpacked_file_name().alias("name"), "csv_text"
    )
    contents_df.mapInArrow(write_files, "name string").count()


def restore_archive_metadata(files_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Restore each unpacked file's original ``file_name`` and ``received_at`` from the archive."""
    metadata_df = archive_df.select(
        _unpacked_file_name().alias("name"), "file_name", "received_at"
    )
    contents_df = files_df.select(col("file_name").alias("name"), "csv_text")
    return contents_df.join(metadata_df, "name").drop("name")


def _unpacked_file_name() -> Column:
    return concat(sha2("file_name", 256), lit(".csv"))


def _with_csv_text(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("received_at"),
        col("content").cast("string").alias("csv_text"),
    )
