from __future__ import annotations

import functools
import os
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path

import pytest

from salesmart.queries.catalog import get_all_queries
from salesmart.queries.expected import expand_references
from salesmart.runtime import sizes
from salesmart.runtime.session import session_settings, start_session
from salesmart.schemas import SCHEMAS
from salesmart.sources.parquet_store import ParquetStore
from tests.support import odd_rows
from tests.support.frames import connect_duckdb, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Disable the optimizing JIT compiler, which only slows down thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # This zone is far from UTC and skipped 2011-12-30, which exposes time zone dependence.
            "spark.sql.session.timeZone": "Pacific/Apia",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, sample_dir) -> str:
    """Return a directory containing the sample tables plus edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), odd_rows.EDGE_CASE_ROWS, on_top_of=sample_dir
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))


@pytest.fixture(scope="session")
def arrow_result(request, spark, odd_dir):
    """Yield a function that returns a query's cached Arrow result on the edge-case tables.

    Query planning dominates tiny jobs, so a full test run precomputes all results concurrently.
    """
    queries = get_all_queries()
    with ThreadPoolExecutor(max_workers=5) as pool:

        @functools.cache
        def submit_query(name: str):
            return pool.submit(lambda: queries[name](spark, odd_dir).toArrow())

        dependent_tests = [
            test
            for test in request.session.items
            if "arrow_result" in test.fixturenames
        ]
        if len(dependent_tests) > len(queries) / 2:
            wait([submit_query(name) for name in queries])
        yield lambda name: submit_query(name).result()


@pytest.fixture(scope="session")
def result(arrow_result):
    return lambda name: arrow_result(name).to_pandas()


@pytest.fixture(scope="session")
def ask(odd_dir):
    """Run DuckDB SQL on the edge-case tables. ``$name`` expands to that query's expected result."""
    connection = connect_duckdb(odd_dir)
    return lambda sql: connection.sql(expand_references(sql)).df()


@pytest.fixture
def store(spark, tmp_path) -> ParquetStore:
    return ParquetStore(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-input code paths by disabling broadcast joins and partition coalescing."""
    monkeypatch.setattr(sizes, "TINY_BYTES", -1)
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, overrides):
        yield
