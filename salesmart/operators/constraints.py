"""Queries that find violations of key constraints, which Parquet cannot enforce."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from salesmart.operators.frames import union_all
from salesmart.runtime.sizes import is_small


def check_unique(df: DataFrame, key: str, nullable: bool = True) -> DataFrame:
    """Return duplicate key values as strings, with their ``occurrences``.

    Nulls are ignored if the key is ``nullable``. Otherwise, even a single null is a violation.
    """
    is_null = col(key).isNull()
    candidates_df = df.filter(~is_null) if nullable else df
    counts_df = candidates_df.groupBy(key).agg(count("*").alias("occurrences"))
    return counts_df.filter(is_null | (col("occurrences") > 1)).select(
        col(key).cast("string").alias("key_value"), "occurrences"
    )


def count_versions(df: DataFrame, key: str, duplicate_keys_df: DataFrame) -> DataFrame:
    """Count total and distinct rows for each duplicate key found by :func:`check_unique`.

    If there are few duplicate keys, a broadcast semi join limits the full-row shuffle to them.
    """
    keyed_df = df.withColumn("key_value", df[key].cast("string")).dropna(
        subset="key_value"
    )
    if is_small(duplicate_keys_df):
        keyed_df = keyed_df.join(broadcast(duplicate_keys_df), "key_value", "left_semi")
    return (
        keyed_df.groupBy("key_value", *df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy("key_value")
        .agg(F.sum("_copies").alias("occurrences"), count("*").alias("versions"))
        .filter(col("occurrences") > 1)
    )


def check_references(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame], row_id: str
) -> DataFrame:
    """Return orphaned non-null foreign keys. ``dimensions`` maps each key column to its table.

    Facts are aggregated to distinct keys in one scan, so a hot key cannot skew the join.
    """
    fact_keys_df = (
        fact_df.unpivot(row_id, list(dimensions), "column_name", "key_value")
        .dropna(subset="key_value")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("orphan_rows"), F.min(row_id).alias(f"first_{row_id}"))
    )
    dimension_keys_df = union_all(
        dimension_df.select(lit(key).alias("column_name"), col(key).alias("key_value"))
        for key, dimension_df in dimensions.items()
    )
    return fact_keys_df.join(
        dimension_keys_df, ["column_name", "key_value"], "left_anti"
    )
