"""Track processed order lines and rejected records across loads.

Both tables are committed in the same transaction as the rows they track, so loads are idempotent
and can be rerun or restarted at any point without ingesting duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros

from salesmart.operators.joins import prefilter_by_keys
from salesmart.schemas import ORIGIN_COLUMNS
from salesmart.sources.parquet_store import Transaction, Snapshot

SEEN_LINES = "seen_lines"
REJECTED_ROWS = "rejected_rows"


def with_origin_columns(records: DataFrame) -> DataFrame:
    """Default ``ORIGIN_COLUMNS`` to arrival time and line number, if ``line_no`` is present."""
    if "line_no" not in records.columns:
        return records
    defaults = (unix_micros("received_at"), col("line_no"))
    return records.withColumns(
        {
            name: coalesce(name, value) if name in records.columns else value
            for name, value in zip(ORIGIN_COLUMNS, defaults)
        }
    )


def filter_new_lines(store: Snapshot, batch: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the ``lines`` not yet processed. ``batch`` is the input they were derived from.

    Only ledger entries within the batch's ``origin`` range are read. For records that arrive with
    a line number, this is their arrival time range.
    """
    if SEEN_LINES not in store:
        return lines
    origins = with_origin_columns(batch)
    min_origin, max_origin = origins.agg(F.min("origin"), F.max("origin")).first()
    seen = store.read(SEEN_LINES).filter(
        col("origin").between(lit(min_origin), lit(max_origin))
    )
    return with_origin_columns(lines).join(
        prefilter_by_keys(seen, origins, "origin"), list(ORIGIN_COLUMNS), "left_anti"
    )


def entries(lines: DataFrame) -> DataFrame:
    """Build the ``SEEN_LINES`` entries that mark these lines as processed."""
    return (
        with_origin_columns(lines)
        .select(*ORIGIN_COLUMNS)
        .sortWithinPartitions(*ORIGIN_COLUMNS)
    )


def record_seen(change: Transaction, lines: DataFrame) -> None:
    change.append(SEEN_LINES, entries(lines))


def quarantine(change: Transaction, rejects: DataFrame) -> None:
    """Append rejected records that are not already in the quarantine table."""
    rejects = with_origin_columns(rejects)
    if REJECTED_ROWS in change:
        rejects = rejects.join(
            change.read(REJECTED_ROWS), ["source_name", *ORIGIN_COLUMNS], "left_anti"
        )
    change.append(REJECTED_ROWS, rejects)
