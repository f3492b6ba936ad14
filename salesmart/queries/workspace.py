"""Input sources and temporary, application-scoped output stores for queries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from salesmart.runtime.scratch import scratch_path
from salesmart.schemas import Table
from salesmart.sources.database import Database
from salesmart.sources.extracts import CsvFolder
from salesmart.sources.parquet_store import ParquetStore
from salesmart.sources.tables import TableFolder, Tables


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open the latest store snapshot at ``data_dir``, falling back to plain Parquet tables."""
    snapshot = ParquetStore(spark, data_dir).snapshot()
    return snapshot if snapshot.version else TableFolder(spark, data_dir)


def new_store(spark: SparkSession, prefix: str) -> ParquetStore:
    return ParquetStore(spark, scratch_path(spark, prefix))


def open_database(spark: SparkSession, name: str) -> Database:
    """Open the database configured by the session's ``spark.salesmart.jdbc.*`` settings.

    Falls back to an embedded database called ``name``, which only works in local mode.
    """
    return Database.from_settings(spark) or Database.embedded(spark, name)


def create_working_copy(source: Tables, tables: Iterable[Table]) -> ParquetStore:
    """Copy the given tables from ``source`` into a new warehouse."""
    warehouse = new_store(source.spark, "warehouse")
    warehouse.replace({table.name: source.read(table.name) for table in tables})
    return warehouse


def export_to_csv(source: Tables) -> CsvFolder:
    """Export the raw tables of ``source`` as CSV extracts in the source systems' format."""
    folder = CsvFolder(source.spark, scratch_path(source.spark, "extracts"))
    folder.export(source)
    return folder
