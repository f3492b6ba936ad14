"""Streaming jobs for customer records, which may arrive out of order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.dates import parse_date
from salesmart.operators.cleaning import nullify
from salesmart.operators.groups import top_n_per_group
from salesmart.operators.joins import join_dimensions, prefilter_by_keys
from salesmart.plans.loading import ledger, staging
from salesmart.runtime.parallel import run_concurrently
from salesmart.runtime.scratch import materialize
from salesmart.schemas import (
    CUSTOMERS,
    INGESTION_METADATA_TYPES,
    DIM_CUSTOMER,
    RECENCY_COLUMNS,
)
from salesmart.sources.parquet_store import Transaction, ParquetStore, Snapshot
from salesmart.sources.tables import Tables
from salesmart.sources.updates import UpsertTable
from salesmart.streaming.runner import StreamSink

CURRENT_CUSTOMERS = UpsertTable(
    "current_customers", ("customer_id",), recency=RECENCY_COLUMNS
)
FIRST_ARRIVALS = UpsertTable(
    "first_arrivals", ("customer_id",), ("-unix_micros(arrived_at)",)
)
BUFFERED_LINES = "held_lines"
LINE_MATCHES = "line_matches"

WAITING = "waiting"
MATCH_TIMEOUT = timedelta(days=30)


def upsert_customers(raw_customers: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Upsert the latest record for each customer. Each micro-batch writes only its own records.

    The table ranks records by event time, so a late record never supersedes a newer one.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        staged_df = materialize(
            staging.stage_customers(batch_df, require_id=True), "records"
        )
        newest_first = [desc(name) for name in RECENCY_COLUMNS]
        latest_df = top_n_per_group(
            staging.valid_records(staged_df), newest_first, 1, by=["customer_id"]
        )
        run_concurrently(
            txn.spark,
            lambda: CURRENT_CUSTOMERS.upsert(
                txn, latest_df.select(*CUSTOMERS.cells, *INGESTION_METADATA_TYPES)
            ),
            lambda: txn.append(
                ledger.REJECTED_ROWS, staging.rejects(staged_df, CUSTOMERS)
            ),
        )

    return sink.start(
        ledger.with_origin_columns(
            raw_customers.dropDuplicates(list(INGESTION_METADATA_TYPES))
        ),
        process_batch,
    )


def match_late_customers(
    raw_orders: DataFrame, raw_customers: DataFrame, warehouse: Tables, sink: StreamSink
) -> StreamingQuery:
    """Buffer order lines and track first arrival times for customers missing from the warehouse.

    Each micro-batch only appends to those two tables. An out-of-order record can change the outcome
    of any number of earlier lines, so :func:`get_current_matches` derives the outcomes on read.
    """
    dated_orders_df = raw_orders.filter(parse_date(col("order_date")).isNotNull())
    events_df = dated_orders_df.select(
        "customer_id", *INGESTION_METADATA_TYPES, lit(True).alias("is_order")
    ).union(raw_customers.select("customer_id", *INGESTION_METADATA_TYPES, lit(False)))
    valid_events_df = nullify(events_df, ["customer_id"]).dropna(subset="customer_id")
    warehouse_ids_df = warehouse.read(DIM_CUSTOMER.name).select("customer_id")

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_events_df = materialize(batch_df, "events")
        known_ids_df = prefilter_by_keys(warehouse_ids_df, new_events_df, "customer_id")
        unmatched_df = join_dimensions(
            new_events_df, {"customer_id": known_ids_df}, ["line_no"], "left_anti"
        )
        arrivals_by_customer = unmatched_df.filter(~col("is_order")).groupBy(
            "customer_id"
        )
        first_arrivals_df = arrivals_by_customer.agg(
            F.min("received_at").alias("arrived_at")
        )
        run_concurrently(
            txn.spark,
            lambda: FIRST_ARRIVALS.upsert(txn, first_arrivals_df),
            lambda: txn.append(
                BUFFERED_LINES, unmatched_df.filter("is_order").drop("is_order")
            ),
        )

    return sink.start(
        valid_events_df.dropDuplicates(["is_order", *INGESTION_METADATA_TYPES]),
        process_batch,
    )


def get_current_matches(
    snapshot: Snapshot, timeout: timedelta = MATCH_TIMEOUT
) -> DataFrame:
    """Return each buffered order line's ``outcome`` and, if matched, ``customer_received_at``.

    The outcome is ``known`` if the customer record arrived no later than the line, ``waited`` if it
    arrived within ``timeout``, ``unmatched`` if it arrived later, and ``waiting`` until it arrives.
    """
    delay_micros = unix_micros("arrived_at") - unix_micros("received_at")
    within_timeout = delay_micros <= timeout // timedelta(microseconds=1)
    outcome = (
        when(delay_micros.isNull(), WAITING)
        .when(delay_micros <= 0, "known")
        .when(within_timeout, "waited")
    )
    dimensions = {"customer_id": FIRST_ARRIVALS.read(snapshot)}
    return join_dimensions(
        snapshot.read(BUFFERED_LINES), dimensions, ["line_no"], "left"
    ).select(
        "line_no",
        "customer_id",
        outcome.otherwise("unmatched").alias("outcome"),
        when(within_timeout, col("arrived_at")).alias("customer_received_at"),
    )


def finalize_matches(
    store: ParquetStore, timeout: timedelta = MATCH_TIMEOUT
) -> DataFrame:
    """Write ``LINE_MATCHES`` after the streams end, marking ``waiting`` lines as ``unmatched``."""
    with store.change() as txn:
        matches_df = get_current_matches(txn, timeout).replace(
            WAITING, "unmatched", "outcome"
        )
        return txn.replace(LINE_MATCHES, matches_df)
