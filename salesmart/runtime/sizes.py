"""Size estimates and partitioning helpers for choosing an execution strategy by input size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

# Tiny lookup tables, such as dates or prices, are worth broadcasting even with auto-broadcast off.
TINY_BYTES = 32 << 10

# Spark's minimum scan split is 4 MiB, so below this size per core at least half the cores are idle.
_BYTES_PER_CORE = 2 << 20


def is_small(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``.

    The estimate costs no job. It comes from file sizes for a stored table and errs on the large
    side after joins and filters, so materialize a derived table before asking about it.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= max(threshold, TINY_BYTES)


def repartition_for_parallelism(df: DataFrame, min_bytes: int = 1 << 20) -> DataFrame:
    """Repartition a medium-sized stored table across all cores before compute-heavy work.

    Large tables already have enough partitions; those under ``min_bytes`` do not justify a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    should_repartition = (
        min_bytes < estimate_size_bytes(df) < num_cores * _BYTES_PER_CORE
    )
    return df.repartition(num_cores) if should_repartition else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partial_merge_key(spark: SparkSession) -> Column:
    """Return a grouping key for pre-merging partial aggregates, keeping the final merge small."""
    return (spark_partition_id() % math.isqrt(get_shuffle_partitions(spark))).alias(
        "_merge_group"
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
