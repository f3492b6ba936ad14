"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of literals via Arrow, so it has a known size and needs no worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def prevent_filter_pushdown(df: DataFrame, column: str) -> DataFrame:
    """Prevent downstream filters from recomputing an expensive column.

    Spark pushes filters down to the scan, inlining the column's full expression at every
    reference. It cannot push a filter through a generator.
    """
    return df.withColumn(column, explode(array(column)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify each input of a union."""
    return df.select(*[lit(value).alias(name) for name, value in labels.items()], "*")
