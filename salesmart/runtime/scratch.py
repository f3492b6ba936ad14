"""Scratch space in the cluster's shared checkpoint directory."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from salesmart.runtime.files import TemporaryFolder

# Maximum number of rows to inline in a query plan instead of writing them to a table.
MAX_INLINE_ROWS = 1000

_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar("scratch", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path accessible to all executors.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    folder = _scoped_folder.get() or _get_application_folder(
        spark, _get_scratch_root(spark)
    )
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created inside the block on exit. Required for long-running jobs."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates lineage and survives executor loss. Unlike a cache or a checkpoint, the table
    also gives later steps column pruning, filter pushdown and an accurate size for join planning.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def inline_or_materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`materialize`, but for results that are usually very small, such as parameters.

    Results of up to ``MAX_INLINE_ROWS`` rows are inlined in the plan, avoiding a write and a scan.
    """
    head = df.limit(MAX_INLINE_ROWS + 1).toArrow()
    if head.num_rows > MAX_INLINE_ROWS:
        return materialize(df, prefix)
    return df.sparkSession.createDataFrame(head, df.schema)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(TemporaryFolder(spark, f"file://{tempfile.gettempdir()}").path)
    return sc.getCheckpointDir()


@functools.lru_cache(maxsize=16)
def _get_application_folder(spark: SparkSession, shared_folder: str) -> TemporaryFolder:
    return TemporaryFolder(spark, shared_folder)
