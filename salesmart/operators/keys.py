"""Assign dense surrogate keys without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from salesmart.functions.lookups import nested_literal
from salesmart.runtime.scratch import materialize

PARTITION_ID = "_slice"
ROW_POSITION = "_place"

# monotonically_increasing_id() stores the row position within a partition in its low 33 bits.
_ROW_POSITION_MASK = (1 << 33) - 1


def sort_into_partitions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort into range partitions of similar size, adding ``PARTITION_ID`` and ``ROW_POSITION``.

    Spark resamples the range boundaries each time a plan runs, so the result is materialized to
    give every downstream step the same partitions.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    positions = {
        PARTITION_ID: spark_partition_id(),
        ROW_POSITION: monotonically_increasing_id().bitwiseAND(_ROW_POSITION_MASK),
    }
    return materialize(ordered.withColumns(positions), "sorted")


def add_surrogate_key(
    df: DataFrame, order_by: Sequence[Column | str], key_column: str, start: int = 1
) -> DataFrame:
    """Assign consecutive keys beginning at ``start``. ``order_by`` must have no ties.

    Rows are numbered within each partition; only the partition row counts are collected. The
    result is backed by a materialized table, so it is cheap to reuse.
    """
    partitioned = sort_into_partitions(df, order_by)
    row_counts = dict(partitioned.groupBy(PARTITION_ID).count().collect())
    preceding_counts = (row_counts.get(i, 0) for i in range(max(row_counts, default=0)))
    offsets = nested_literal(
        list(accumulate(preceding_counts, initial=start)), "array<bigint>"
    )
    return partitioned.select(
        (offsets[partitioned[PARTITION_ID]] + partitioned[ROW_POSITION]).alias(
            key_column
        ),
        *df.columns,
    )


def next_key(table: DataFrame, key: str) -> int:
    """Return the maximum existing key plus one, or 1 for an empty table."""
    return (table.agg(F.max(key)).first()[0] or 0) + 1
