"""Comparing a keyed table with a copy that may have lost, repeated or altered rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    struct,
    when,
)

from salesmart.operators.frames import computed_once


def compare_copy(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """One row per key on which the tables disagree. ``key`` is unique in ``source``.

    Gives the source's columns, the ``finding`` (``absent``, ``extra``, ``changed`` or
    ``repeated``), the number of ``copy_rows`` and the names of the ``changed_columns``.

    The copy is first folded to one row per key that holds each column's extremes. That is enough
    to tell exactly whether any of its rows differs, and keeps the join one to one however often a
    key is repeated.
    """
    values = [name for name in source.columns if name != key]
    folded = copy.groupBy(key).agg(
        count("*").alias("copy_rows"), *[_extremes(name) for name in values]
    )
    both = source.withColumn("_in_source", lit(True)).join(folded, key, "full")
    listed = concat_ws(",", *[when(_differs(name), name) for name in values])
    compared = computed_once(both.withColumn("_differing", listed), "_differing")
    differing = col("_differing")
    finding = (
        when(col("copy_rows").isNull(), "absent")
        .when(col("_in_source").isNull(), "extra")
        .when(differing != "", "changed")
        .when(col("copy_rows") > 1, "repeated")
    )
    return (
        compared.withColumn("finding", finding)
        .dropna(subset="finding")
        .select(
            *source.columns,
            "finding",
            coalesce("copy_rows", lit(0)).alias("copy_rows"),
            when(col("finding") == "changed", differing).alias("changed_columns"),
        )
    )


def _extremes(name: str) -> Column:
    summary = [
        F.min(name).alias("low"),
        F.max(name).alias("high"),
        count(name).alias("filled"),
    ]
    return struct(*summary).alias(f"_copy_{name}")


def _differs(name: str) -> Column:
    copied = f"_copy_{name}"
    return expr(
        f"{copied}.low != {name} OR {copied}.high != {name}"
        f" OR {copied}.filled != if({name} IS NULL, 0, copy_rows)"
    )
