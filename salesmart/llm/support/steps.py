"""Materialize intermediate results in shared scratch storage and clean up unused resources."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from salesmart.runtime.scratch import scratch_path, scratch_scope
from salesmart.runtime.session import session_settings

# A step's shuffle files are unused once its table is written. If cleanup were left to garbage
# collection, files from all steps would accumulate on executor disks.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table to truncate its lineage and survive executor loss."""
    return _write(df, scratch_path(df.sparkSession, label))


def materialize_with_cleanup(
    spark: SparkSession, label: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch tables."""
    path = scratch_path(spark, label)
    with scratch_scope(spark):
        return _write(build_df(), path)


def _write(df: DataFrame, path: str) -> DataFrame:
    # Arrow would otherwise retain the memory used by models collected in earlier steps.
    pa.default_memory_pool().release_unused()
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
