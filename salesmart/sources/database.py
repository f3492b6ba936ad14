"""A table store backed by a relational database over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import encode, length, octet_length

from salesmart.operators.frames import literal_table
from salesmart.schemas import STAR, Table
from salesmart.sources.database_schema import (
    DECLARATION,
    Transaction,
    is_derby,
    transaction,
)

_SETTINGS_PREFIX = "spark.salesmart.jdbc."
_JDBC_BATCH_SIZE = "10000"
_TABLES_BY_NAME = {table.name: table for table in STAR}


@dataclass(frozen=True)
class Database:
    """A database accessed through Spark's JDBC ``options`` (``url``, ``user`` and so on).

    The options may contain credentials, so they are never printed or logged. At most
    ``connections`` tasks connect to the database concurrently.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Build a database from ``spark.salesmart.jdbc.<option>``, or return None if unset."""
        options = {
            key.removeprefix(_SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(_SETTINGS_PREFIX)
        }
        return cls(spark, options) if options else None

    @classmethod
    def embedded(cls, spark: SparkSession, name: str) -> Database:
        """Return an embedded in-memory Derby database. Remote executors cannot reach it."""
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"on a cluster, name a database in {_SETTINGS_PREFIX}url"
            )
        java_system = spark.sparkContext._jvm.java.lang.System
        java_system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        db_name = uuid.uuid5(uuid.NAMESPACE_URL, name).hex
        return cls(spark, {"url": f"jdbc:derby:memory:{db_name};create=true"})

    def snapshot(self) -> Database:
        """Return this database. Reads are live, with no snapshot isolation across tables."""
        return self

    def read(self, name: str) -> DataFrame:
        """Read a full table. Warehouse tables are read in parallel by primary key range."""
        reader = self._reader().option("dbtable", name)
        table = _TABLES_BY_NAME.get(name)
        if table is None:
            return reader.load()
        with self._transaction() as txn:
            min_key, max_key = txn.key_range(table)
        if min_key is not None:
            bounds = {
                "partitionColumn": table.key,
                "lowerBound": min_key,
                "upperBound": max_key,
            }
            reader = reader.options(numPartitions=self.connections, **bounds)
        return reader.load().select(*table.columns)

    def query(self, sql: str) -> DataFrame:
        """Push a query in the database's SQL dialect down to the database and return the result."""
        return self._reader().option("query", sql).load()

    def declare(self, tables: Sequence[Table]) -> None:
        """Drop the tables in reverse order and recreate them with length and key constraints."""
        with self._transaction() as txn:
            for table in reversed(tables):
                txn.drop(table.name)
            for index, table in enumerate(tables):
                txn.create(table, referenced=tables[:index])

    def declarations(self, tables: Sequence[Table]) -> DataFrame:
        """Return each column's length, digits and key type from the database metadata."""
        with self._transaction() as txn:
            rows = [row for table in tables for row in txn.describe(table)]
        return literal_table(self.spark, rows, DECLARATION)

    def text_length(self, text: Column) -> Column:
        """Return the string length as measured for column limits (UTF-16 code units in Derby)."""
        if is_derby(self.options["url"]):
            return octet_length(encode(text, "UTF-16BE")) / 2
        return length(text)

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the tables. Each table must be listed after the tables it references.

        Warehouse tables keep their constraints, indexes and grants, and are updated in a single
        transaction. Any other table is dropped and recreated with its DataFrame's schema.
        """
        self._load(
            {name: df for name, df in tables.items() if name in _TABLES_BY_NAME},
            empty_first=True,
        )
        for name, df in tables.items():
            if name not in _TABLES_BY_NAME:
                self._writer(name, df).mode("overwrite").save()

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        self._load(tables, empty_first=False)

    def _load(self, tables: Mapping[str, DataFrame], empty_first: bool) -> None:
        """Load the tables in order. Any deletes run in reverse order to satisfy foreign keys."""
        self._create_absent(tables)
        with self._staged(tables) as staging_tables, self._transaction() as txn:
            if empty_first:
                for name in reversed(list(tables)):
                    txn.execute(f"DELETE FROM {name}")
            for name, df in tables.items():
                txn.copy_rows(staging_tables[name], name, df.columns)

    def _create_absent(self, tables: Mapping[str, DataFrame]) -> None:
        """Create missing tables with at most a primary key, so they accept source data as is."""
        with self._transaction() as txn:
            missing_tables = [name for name in tables if not txn.has(name)]
        for name in missing_tables:
            schema = tables[name].schema.toNullable()
            if name in _TABLES_BY_NAME:
                schema[_TABLES_BY_NAME[name].key].nullable = False
            self._writer(name, literal_table(self.spark, [], schema)).save()
        with self._transaction() as txn:
            for name in _TABLES_BY_NAME.keys() & missing_tables:
                txn.add_primary_key(_TABLES_BY_NAME[name])

    @contextmanager
    def _staged(self, tables: Mapping[str, DataFrame]) -> Iterator[dict[str, str]]:
        """Write to staging tables, dropped on exit, because tasks cannot share a transaction."""
        staging_tables = {name: f"staging_{uuid.uuid4().hex[:20]}" for name in tables}
        try:
            for name, df in tables.items():
                self._writer(staging_tables[name], df).save()
            yield staging_tables
        finally:
            with self._transaction() as txn:
                for name in staging_tables.values():
                    txn.drop(name)

    def _transaction(self) -> AbstractContextManager[Transaction]:
        return transaction(self.spark, self.options)

    def _reader(self) -> DataFrameReader:
        # Disable predicate pushdown for Derby: Spark stores strings as CLOB, which it cannot compare.
        supports_pushdown = not is_derby(self.options["url"])
        defaults = {
            "fetchsize": _JDBC_BATCH_SIZE,
            "pushDownPredicate": supports_pushdown,
        }
        return self.spark.read.format("jdbc").options(**{**defaults, **self.options})

    def _writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        defaults = {"batchsize": _JDBC_BATCH_SIZE, "numPartitions": self.connections}
        return df.write.format("jdbc").options(
            **{**defaults, **self.options}, dbtable=name
        )
