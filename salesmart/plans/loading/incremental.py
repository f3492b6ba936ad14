"""Incrementally load new extracts into the warehouse, preserving existing keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from salesmart.functions.dates import DATE_FORMATS
from salesmart.operators.frames import union_all
from salesmart.operators.history import build_scd2_history
from salesmart.operators.keys import next_key
from salesmart.operators.merge import compute_upsert_changes
from salesmart.plans.loading import integrity, ledger, staging, star
from salesmart.runtime.parallel import run_concurrently
from salesmart.runtime.scratch import materialize, scratch_scope
from salesmart.schemas import CUSTOMERS, DIM_DATE, FACT_SALES, ORDERS
from salesmart.sources.parquet_store import Transaction, ParquetStore
from salesmart.sources.tables import Tables
from salesmart.sources.updates import rewrite_rows


class _MergeResult(NamedTuple):
    changes: DataFrame
    rejects: DataFrame


def load_increment(
    extracts: Tables,
    warehouse: ParquetStore,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> None:
    """Upsert the dimensions and append each new order line exactly once, in one transaction.

    Existing facts are neither rewritten nor compared with the new lines. Previously loaded lines
    are skipped, so extracts may overlap and an interrupted load can safely be rerun.
    """
    with scratch_scope(warehouse.spark), warehouse.change() as change:
        lines, *merge_results = run_concurrently(
            warehouse.spark,
            partial(_number_new_lines, change, extracts, date_formats),
            *[
                partial(_merge_dimension, change, spec, extracts)
                for spec in star.MASTER_DATA_SPECS
            ],
        )
        rejects = union_all(
            [
                staging.rejects(lines, ORDERS),
                *[result.rejects for result in merge_results],
            ]
        )
        run_concurrently(
            warehouse.spark,
            partial(append_facts, change, lines),
            partial(ledger.record_seen, change, lines),
            partial(ledger.quarantine, change, rejects),
        )


def append_facts(change: Transaction, lines: DataFrame) -> None:
    """Append valid facts and missing date dimension rows from staged lines with sale IDs."""
    new_dates = star.dim_date(lines).join(
        change.read(DIM_DATE.name), DIM_DATE.key, "left_anti"
    )
    new_facts, _ = run_concurrently(
        change.spark,
        lambda: change.append(
            FACT_SALES.name, star.build_fact_rows(staging.valid_records(lines), change)
        ),
        partial(change.append, DIM_DATE.name, new_dates),
    )
    integrity.enforce_references(new_facts, change)


def upsert_dimension(
    extracts: Tables, warehouse: ParquetStore, data: star.MasterData
) -> DataFrame:
    """Upsert one extract into its dimension and return every dimension row with its ``outcome``."""
    with warehouse.change() as change:
        merge_result = _merge_dimension(change, data, extracts)
        ledger.quarantine(change, merge_result.rejects)
    outcomes = merge_result.changes.select(data.table.key, "outcome")
    merged = change.read(data.table.name).join(outcomes, data.table.key, "left")
    return merged.fillna({"outcome": "unchanged"})


def customer_history(raw_customers: DataFrame) -> DataFrame:
    """Build the SCD2 customer history, with a validity period for each version."""
    records = staging.valid_records(staging.stage_customers(raw_customers)).dropna(
        subset="customer_id"
    )
    return build_scd2_history(
        records, "customer_id", CUSTOMERS.cells, "received_at", "line_no"
    )


def _merge_dimension(
    change: Transaction, data: star.MasterData, extracts: Tables
) -> _MergeResult:
    table, staged = data.table, data.staged(extracts)
    incoming = materialize(data.current(staged), "incoming")
    upserts = compute_upsert_changes(
        change.read(table.name), incoming, table.key, table.natural_key
    )
    upserts = materialize(upserts, "changes")
    updated = upserts.filter(col("outcome") == "updated")
    rewrite_rows(
        change, table.name, table.key, stale=updated, fresh=upserts.drop("outcome")
    )
    return _MergeResult(upserts, staging.rejects(staged, data.extract))


def _number_new_lines(
    change: Transaction, extracts: Tables, date_formats: Sequence[str]
) -> DataFrame:
    raw_orders = extracts.read(ORDERS.table_name)
    staged = ledger.filter_new_lines(
        change,
        raw_orders,
        staging.deduplicate_records(staging.stage_orders(raw_orders, date_formats)),
    )
    first_id = next_key(change.read(FACT_SALES.name), FACT_SALES.key)
    return star.assign_sale_ids(staged, first_id)
