"""Helpers for adding computed columns to a DataFrame with arbitrary existing column names."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64

# Bytes a task processes at a time. Text processing needs many times the input size in memory.
UDF_BATCH_SIZE = 1 << 20

# Each batch has several copies in memory, across JVM off-heap buffers and the Python worker.
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

ROW_KEY = "row_key"


def iter_batch_slices(
    column: pa.Array, batch_size: int = UDF_BATCH_SIZE
) -> Iterator[slice]:
    """Yield row slices of about ``batch_size`` bytes for strings, or elements for lists.

    Oversized rows are never split.
    """
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_func(column).fill_null(0).to_numpy() + 1)
    split_indices = np.flatnonzero(np.diff(end_offsets // batch_size)) + 1
    return (
        slice(*pair)
        for pair in pairwise([0, *split_indices.tolist(), len(column)])
        if len(column)
    )


def batched_udf(
    func: Callable[..., pa.Array], return_type: str, batch_size: int = UDF_BATCH_SIZE
) -> Callable[..., Column]:
    """Build an Arrow UDF that slices all arguments by :func:`iter_batch_slices` of the first."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_batch_slices(columns[0], batch_size):
                yield func(*[column[row_slice] for column in columns])
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_bytes(SparkSession.active())
    apply.__name__ = func.__name__
    return arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` on small batches, then release the worker's unused Arrow memory."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_bytes(df.sparkSession)
    return df.mapInArrow(apply, schema)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each struct field as a column, replacing any existing column with the same name."""
    temp_col = unique_column_name(df, "_fields")
    return flatten_struct(df.withColumn(temp_col, struct_expr), temp_col)


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )


def row_key(id_col: str, content_col: str) -> Column:
    """Build a join key that tolerates duplicate or null IDs. Identical rows share a key."""
    return struct(col(id_col).alias("id"), xxhash64(content_col).alias("content"))


def join_by_row_key(
    df: DataFrame, key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join ``lookup_df`` as a struct column, returning the result and the column's name.

    The struct is null for unmatched rows. ``lookup_df`` must have at most one row per ``ROW_KEY``.
    """
    key_col = unique_column_name(df, "_key")
    match_col = unique_column_name(df, "_found")
    fields = [name for name in lookup_df.columns if name != ROW_KEY]
    nested_df = lookup_df.select(
        col(ROW_KEY).alias(key_col), struct(*fields).alias(match_col)
    )
    return (
        df.withColumn(key_col, key).join(nested_df, key_col, "left").drop(key_col),
        match_col,
    )


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Set the session's Arrow batch byte limit unless one is already configured."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(_BATCH_BYTES))
