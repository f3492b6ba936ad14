"""Interfaces for reading and writing named tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import SCHEMAS


class Tables(Protocol):
    """A source that reads tables by name."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame: ...


class Store(Protocol):
    """A table store that supports reads, overwrites and appends."""

    spark: SparkSession

    def snapshot(self) -> Tables:
        """Return a view of the current tables."""

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the tables. Each table must be listed after the tables it references."""

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        """Append rows to the tables, matching columns by name."""


@dataclass(frozen=True)
class TableFolder:
    """A folder with one ``<name>.parquet`` file or directory per table."""

    spark: SparkSession
    path: str

    def read(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(f"{self.path}/{name}.parquet")


def run_query(source: Tables, table_names: Iterable[str], sql: str) -> DataFrame:
    """Run a Spark SQL query that references the given tables by name.

    The names are bound as CTEs for this query only, so the session's views are unaffected.
    """
    dataframes = {name: source.read(name) for name in table_names}
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in dataframes)
    body = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return source.spark.sql(f"WITH {ctes} (\n{body}\n)", **dataframes)
