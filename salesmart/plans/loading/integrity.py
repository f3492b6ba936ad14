"""Enforce the star schema's key constraints before a load commits, or audit them afterwards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from salesmart.operators.constraints import (
    check_references,
    check_unique,
    count_versions,
)
from salesmart.operators.frames import with_labels, literal_table, union_all
from salesmart.runtime.scratch import materialize
from salesmart.schemas import DIMENSIONS, FACT_SALES, Table
from salesmart.sources.tables import Tables


class ConstraintViolation(ValueError):
    """Raised when a load would commit duplicate, null or orphaned keys."""


def unique_columns(table: Table) -> list[str]:
    return [table.key, table.natural_key] if table.natural_key else [table.key]


def find_orphan_keys(
    facts: DataFrame,
    warehouse: Tables,
    dimensions: Sequence[Table] = DIMENSIONS,
    row_id: str = FACT_SALES.key,
) -> DataFrame:
    """Return the foreign keys in ``facts`` that have no matching dimension row."""
    dimensions_by_key = {table.key: warehouse.read(table.name) for table in dimensions}
    return check_references(facts, dimensions_by_key, row_id)


def enforce_unique_keys(warehouse: Tables, tables: Sequence[Table]) -> None:
    """Raise if any table has a null or duplicate primary key, or a duplicate natural key."""
    checks = []
    for table in tables:
        df = warehouse.read(table.name)
        problem = f"does not identify one row of {table.name}"
        for column in unique_columns(table):
            violations = check_unique(df, column, nullable=column != table.key)
            checks.append(with_labels(violations, column_name=column, problem=problem))
    _raise_on_violations(union_all(checks))


def enforce_references(
    facts: DataFrame,
    warehouse: Tables,
    dimensions: Sequence[Table] = DIMENSIONS,
    row_id: str = FACT_SALES.key,
) -> None:
    """Raise if a foreign key in ``facts`` has no matching dimension row."""
    orphans = find_orphan_keys(facts, warehouse, dimensions, row_id)
    _raise_on_violations(with_labels(orphans, problem="points to no row"))


def audit_unique_keys(
    tables: Mapping[str, DataFrame], keys: Sequence[tuple[str, str]]
) -> DataFrame:
    """Report the duplicate values of each (table, column) pair, with row and version counts.

    The first pass reads only the key columns; full rows are compared only for duplicate keys.
    """
    checks = (
        with_labels(
            check_unique(tables[table], column), table_name=table, column_name=column
        )
        for table, column in keys
    )
    duplicates = materialize(union_all(checks), "repeated-keys")
    schema = f"{duplicates.schema.toDDL()}, versions bigint"
    findings = [literal_table(duplicates.sparkSession, [], schema)]
    for table, column in (
        duplicates.select("table_name", "column_name").distinct().collect()
    ):
        column_duplicates = duplicates.filter(
            (col("table_name") == table) & (col("column_name") == column)
        )
        versions = count_versions(
            tables[table], column, column_duplicates.select("key_value")
        )
        findings.append(with_labels(versions, table_name=table, column_name=column))
    return union_all(findings)


def _raise_on_violations(violations: DataFrame) -> None:
    summary = violations.groupBy("column_name", "problem").agg(
        F.min("key_value"), F.count("*")
    )
    messages = [
        f"{column} {example} {problem} ({count} in all)"
        for column, problem, example, count in summary.collect()
    ]
    if messages:
        raise ConstraintViolation("; ".join(sorted(messages)))
