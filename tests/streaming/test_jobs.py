"""Tests for streaming jobs with explicit batch boundaries. Jobs stop and restart between batches."""

from datetime import date
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from salesmart.plans.loading import ledger
from salesmart.sources.parquet_store import ParquetStore
from salesmart.sources.tables import TableFolder
from salesmart.streaming import customers, orders, sales
from salesmart.streaming.feeds import read_table_stream
from salesmart.streaming.runner import StreamSink
from tests.support.frames import rows, values, write_tables
from tests.support.odd_rows import BASE_ID
from tests.support.records import after_start, customer, fact, order

BUYER = BASE_ID + 1
ARABICA = BASE_ID + 1
ROBUSTA = BASE_ID + 2


class Feed:
    def __init__(self, spark, parent: Path, table: str):
        self._folder = parent / table
        self._table = table
        self._numbers = count()
        self._folder.mkdir()
        self.stream = read_table_stream(spark, str(self._folder), table)

    def deliver(self, *records):
        write_tables(
            self._folder / str(next(self._numbers)), {self._table: list(records)}
        )
        return self.stream


@pytest.fixture
def feed(spark, tmp_path):
    return lambda table: Feed(spark, tmp_path, table)


@pytest.fixture
def warehouse(spark, odd_dir):
    return TableFolder(spark, odd_dir)


@pytest.fixture(params=["before publishing", "after publishing"])
def die_and_restart(request, spark, store):
    class FailingStore(ParquetStore):
        def _publish(self, txn):
            if request.param == "after publishing":
                super()._publish(txn)
            raise InterruptedError

    def run(start_job):
        with pytest.raises(StreamingQueryException):
            start_job(StreamSink(FailingStore(spark, store.root))).awaitTermination()
        start_job(StreamSink(store)).awaitTermination()

    return run


def test_batch_is_applied_exactly_once_after_failure(
    store, feed, warehouse, die_and_restart
):
    stream = feed("fact_sales").deliver(fact(1, BUYER, ARABICA))
    die_and_restart(lambda sink: sales.track_customers(stream, warehouse, sink))
    assert rows(sales.get_customer_values(store.snapshot())) == [
        ("TWIN", 10, 1, 10.0, "Casual")
    ]


def test_aggregation_state_is_recovered_after_failure(store, feed, die_and_restart):
    order_feed = feed("raw_orders")
    stream = order_feed.deliver(order(1))
    die_and_restart(lambda sink: orders.monitor_quality(stream, sink))
    stream = order_feed.deliver(order(2, order_date="never"))
    orders.monitor_quality(stream, StreamSink(store)).awaitTermination()
    counts_df = orders.FEED_QUALITY.read(store.snapshot())
    assert rows(counts_df, "total_rows", "bad_dates", "sound_rows") == [(2, 1, 1)]


def test_redelivered_lines_are_deduplicated_in_totals_and_quarantine(store, feed):
    order_feed = feed("raw_orders")
    invalid_order = order(9, order_date="never")
    for batch in (
        [order(1), invalid_order],
        [order(1), invalid_order, order(2, received_at=after_start(days=8))],
    ):
        orders.track_daily_sales(
            order_feed.deliver(*batch), StreamSink(store)
        ).awaitTermination()
    totals = rows(orders.DAILY_SALES.read(store.snapshot()))
    assert totals == [(date(2024, 3, 1), 1, Decimal(10), 1, Decimal(10))]
    assert values(store.snapshot().read(ledger.REJECTED_ROWS), "line_no") == [9]


def test_batch_updates_only_new_keys_in_rocksdb_state_store(store, feed):
    order_feed = feed("raw_orders")
    for batch in (map(order, range(1000)), map(order, range(995, 1005))):
        query = orders.track_daily_sales(order_feed.deliver(*batch), StreamSink(store))
        query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated) == (1005, 5)
    assert any(name.startswith("rocksdb") for name in state.customMetrics)
    assert set(store.snapshot().tables) == {
        orders.DAILY_SALES.name,
        ledger.REJECTED_ROWS,
    }


def test_upsert_ignores_older_record(store, feed):
    customer_feed = feed("raw_customers")
    for record in (
        customer(1, "C1", city=None, received_at=after_start(days=1)),
        customer(2, "C1"),
    ):
        customers.upsert_customers(
            customer_feed.deliver(record), StreamSink(store)
        ).awaitTermination()
    current_df = customers.CURRENT_CUSTOMERS.read(store.snapshot())
    assert rows(current_df, "line_no", "city") == [(1, None)]


def test_order_line_matches_late_arriving_customer_across_restarts(
    store, feed, warehouse
):
    order_stream = feed("raw_orders").deliver(order(1))
    customer_feed = feed("raw_customers")
    arrivals = [
        (customer(1, "someone else"), "waiting"),
        (customer(2, "C1", received_at=after_start(days=31)), "unmatched"),
        (customer(3, "C1", received_at=after_start(days=30)), "waited"),
    ]
    for record, outcome in arrivals:
        customer_stream = customer_feed.deliver(record)
        sink = StreamSink(store)
        customers.match_late_customers(
            order_stream, customer_stream, warehouse, sink
        ).awaitTermination()
        assert values(customers.get_current_matches(store.snapshot()), "outcome") == [
            outcome
        ]


def test_late_product_return_retracts_pair(store, feed, warehouse):
    sales_feed = feed("fact_sales")
    steps = [(ARABICA, 1, []), (ROBUSTA, 2, [("Ara", "Rob", 1)]), (ROBUSTA, -2, [])]
    for sale_id, (product_sk, quantity, expected_pairs) in enumerate(steps):
        stream = sales_feed.deliver(
            fact(sale_id, BUYER, product_sk, order_id="A", quantity=quantity)
        )
        sales.track_pairs(stream, warehouse, StreamSink(store)).awaitTermination()
        assert rows(sales.get_current_pairs(store.snapshot())) == expected_pairs


def test_skewed_customer_key_is_salted_without_double_counting(
    store, feed, warehouse, as_if_large
):
    purchases = enumerate([ARABICA, ROBUSTA] * 20)
    hot_key = warehouse.read("fact_sales").selectExpr("mode(customer_sk)").first()[0]
    lines = [
        fact(n, hot_key, product_sk, order_id=str(n // 2))
        for n, product_sk in purchases
    ]
    query = sales.track_pairs(
        feed("fact_sales").deliver(*lines), warehouse, StreamSink(store)
    )
    query.awaitTermination()
    assert "_salt" in query._jsq.explainInternal(False)
    assert rows(sales.get_current_pairs(store.snapshot())) == [("Ara", "Rob", 20)]
