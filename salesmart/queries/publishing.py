"""End-to-end mining runs that return their published results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans import jobs
from salesmart.plans.mining import analyses
from salesmart.plans.mining.results import DOCUMENT_SCHEMA
from salesmart.queries.workspace import export_to_csv, new_store, open_tables
from salesmart.runtime.scratch import scratch_path
from salesmart.sources.documents import read_json, write_json


def run_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four analyses on the warehouse and return the metrics table."""
    results_store = new_store(spark, "published")
    return jobs.run_mining(
        open_tables(spark, data_dir), results_store, _make_results_path(spark)
    )


def results_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results of the four analyses to JSON and read them back as one nested row."""
    path = _make_results_path(spark)
    write_json(analyses.results_document(open_tables(spark, data_dir)), path)
    return read_json(spark, path, DOCUMENT_SCHEMA)


def raw_to_mining_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse from CSV extracts, run the analyses and return the summary metrics."""
    extracts = export_to_csv(open_tables(spark, data_dir))
    warehouse = new_store(spark, "warehouse")
    results_store = new_store(spark, "published")
    replica = new_store(spark, "replica")
    return jobs.load_and_mine(
        extracts, warehouse, results_store, _make_results_path(spark), replica
    )


def _make_results_path(spark: SparkSession) -> str:
    return f"{scratch_path(spark, 'results')}/results.json"
