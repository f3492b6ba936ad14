"""Load, replicate, query and mine a sales warehouse."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.dates import DATE_FORMATS
from salesmart.plans import jobs
from salesmart.plans.loading import (
    gate,
    incremental,
    relational,
    replication,
    shop_files,
)
from salesmart.plans.reporting import reports
from salesmart.queries.catalog import get_all_queries
from salesmart.queries.workspace import open_tables
from salesmart.runtime.session import start_session
from salesmart.schemas import STAR
from salesmart.sources.database import Database
from salesmart.sources.extracts import CsvFolder
from salesmart.sources.order_files import list_folder, read_folder_stream
from salesmart.sources.parquet_store import ParquetStore
from salesmart.sources.tables import Store, Tables, run_query
from salesmart.streaming.orders import load_order_files
from salesmart.streaming.runner import StreamSink

_MAX_DISPLAY_ROWS = 100
_STORE_HELP = (
    "a folder, or 'jdbc' for the database in the spark.salesmart.jdbc.* settings"
)
_ARGUMENT_HELP = {
    "extracts": "folder with orders.csv, customers.csv and products.csv",
    "warehouse": "folder of the warehouse",
    "source": f"the warehouse to read: {_STORE_HELP}",
    "replica": f"second store: {_STORE_HELP}",
    "published": f"where the metric table goes: {_STORE_HELP}",
    "document": "path of the JSON result document",
    "folder": "folder that shops drop order files into",
    "store": "folder for the cleaned lines and the stream's checkpoint",
    "interval": "such as '5 minutes'; without it, work off what has arrived and stop",
    "date_formats": f"how order dates are written, in order; by default '{';'.join(DATE_FORMATS)}'",
    "misfits": "folder for the rows that the database's constraints refuse",
    "text": "a Spark SQL query",
    "name": "one of the names that 'list' prints",
    "tables": "a warehouse, or a folder of <name>.parquet tables",
}


def refresh(
    spark: SparkSession,
    extracts: str,
    warehouse: str,
    replica: str | None = None,
    date_formats: str | None = None,
) -> DataFrame:
    """Rebuild the warehouse from CSV extracts, quarantining invalid records."""
    stores = ParquetStore(spark, warehouse), (
        _open_store(spark, replica) if replica else None
    )
    return jobs.run_etl(
        CsvFolder(spark, extracts), *stores, _parse_date_formats(date_formats)
    )


def strict_refresh(
    spark: SparkSession, extracts: str, warehouse: str, date_formats: str | None = None
) -> DataFrame:
    """Rebuild the warehouse, or fail without loading if any record violates a constraint."""
    store = ParquetStore(spark, warehouse)
    validation_df = gate.strict_load(
        CsvFolder(spark, extracts), store, _parse_date_formats(date_formats)
    )
    if failures := validation_df.filter("violations > 0").collect():
        summary = ", ".join(
            f"{row.violations} {row.source_name} {row.reason}" for row in failures
        )
        raise SystemExit(f"nothing was loaded: {summary}")
    return validation_df


def increment(
    spark: SparkSession, extracts: str, warehouse: str, date_formats: str | None = None
) -> DataFrame:
    """Incrementally load new extracts into the warehouse, preserving existing keys."""
    store = ParquetStore(spark, warehouse)
    incremental.load_increment(
        CsvFolder(spark, extracts), store, _parse_date_formats(date_formats)
    )
    return reports.load_report(store.snapshot())


def append_files(spark: SparkSession, folder: str, warehouse: str) -> DataFrame:
    """Append shop order files to the warehouse, deduplicating files by content."""
    store = ParquetStore(spark, warehouse)
    shop_files.append_files(list_folder(spark, folder), store)
    return reports.load_report(store.snapshot())


def create_database(spark: SparkSession, source: str, misfits: str) -> DataFrame:
    """Create the star schema with its constraints in the configured database, and load it."""
    database = _open_database(spark)
    quarantine = ParquetStore(spark, misfits)
    relational.load_database(_load_tables(spark, source), database, quarantine)
    return relational.describe_database(database, quarantine.snapshot())


def replicate(spark: SparkSession, source: str, replica: str) -> DataFrame:
    """Sync a replica store with the warehouse."""
    replica_store = _open_store(spark, replica)
    replication.replicate(_load_tables(spark, source), replica_store)
    return reports.table_summary(replica_store.snapshot())


def mine(spark: SparkSession, source: str, published: str, document: str) -> DataFrame:
    """Run the four analyses and publish the metric table and the JSON document."""
    metrics = jobs.run_mining(
        _load_tables(spark, source), _open_store(spark, published), document
    )
    return metrics.drop("detail")


def refresh_and_mine(
    spark: SparkSession,
    extracts: str,
    warehouse: str,
    published: str,
    document: str,
    replica: str | None = None,
    date_formats: str | None = None,
) -> DataFrame:
    """Load CSV extracts, run the analyses and publish results; restarts skip files already loaded."""
    stores = ParquetStore(spark, warehouse), _open_store(spark, published)
    replica_store = _open_store(spark, replica) if replica else None
    files = CsvFolder(spark, extracts)
    return jobs.load_and_mine(
        files, *stores, document, replica_store, _parse_date_formats(date_formats)
    )


def watch(
    spark: SparkSession, folder: str, store: str, interval: str | None = None
) -> None:
    """Stream order files from a folder into a cleaned table, processing each file once."""
    sink = StreamSink(ParquetStore(spark, store), interval)
    load_order_files(read_folder_stream(spark, folder), sink).awaitTermination()


def sql(spark: SparkSession, source: str, text: str) -> DataFrame:
    """Run a SQL query against the five warehouse tables."""
    return run_query(_load_tables(spark, source), [table.name for table in STAR], text)


def query(spark: SparkSession, name: str, tables: str) -> DataFrame:
    """Run a report, check or analysis by name."""
    queries = get_all_queries()
    if name not in queries:
        raise SystemExit(f"there is no query {name!r}; 'list' prints the names")
    return queries[name](spark, tables)


_JOBS = (
    refresh,
    strict_refresh,
    increment,
    append_files,
    create_database,
    replicate,
    mine,
    refresh_and_mine,
    watch,
    sql,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    job, output = args.pop("job"), args.pop("output")
    if job is None:
        for name, query_fn in get_all_queries().items():
            print(f"{name:28} {query_fn.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("salesmart").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session(
        f"salesmart {job.__name__}"
    )
    result = job(spark, **args)
    if result is None:
        return
    if output:
        result.write.parquet(output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving arguments from the job's signature."""
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__)
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="Print the named queries.").set_defaults(job=None)
    for job in _JOBS:
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            is_optional = parameter.default is not parameter.empty
            flag = (
                f"--{parameter.name.replace('_', '-')}"
                if is_optional
                else parameter.name
            )
            command.add_argument(flag, help=_ARGUMENT_HELP[parameter.name])
    return parser


def _load_tables(spark: SparkSession, location: str) -> Tables:
    return (
        _open_store(spark, location).snapshot()
        if location == "jdbc"
        else open_tables(spark, location)
    )


def _parse_date_formats(date_formats: str | None) -> Sequence[str]:
    return date_formats.split(";") if date_formats else DATE_FORMATS


def _open_store(spark: SparkSession, location: str) -> Store:
    return (
        _open_database(spark) if location == "jdbc" else ParquetStore(spark, location)
    )


def _open_database(spark: SparkSession) -> Database:
    if database := Database.from_settings(spark):
        return database
    raise SystemExit("set spark.salesmart.jdbc.url, and likewise any user and password")
