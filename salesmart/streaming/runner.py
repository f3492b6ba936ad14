"""Exactly-once writes of streaming micro-batches to a store."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from salesmart.runtime.scratch import scratch_scope
from salesmart.sources.parquet_store import Transaction, ParquetStore

_log = logging.getLogger(__name__)

# State is never evicted, so it needs a disk-backed store with changelog checkpointing.
# Spark reads these from the session at query start; values set by the caller take precedence.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSink:
    """The dedicated output store and trigger interval of one streaming job.

    With an ``interval`` such as ``"5 minutes"`` the job runs until it is stopped. Without one it
    processes all available data and stops; the next run resumes from its checkpoint.
    """

    store: ParquetStore
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        apply_batch: Callable[[Transaction, DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Run ``apply_batch`` on each micro-batch and commit its writes along with the batch ID.

        Spark replays a batch if the query stopped before checkpointing it as complete. The
        committed batch ID is used to skip batches that have already been applied.
        """
        store = self.store

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = store.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if store.snapshot().progress.get(query_id, -1) >= batch_id:
                _log.info(
                    "%s: batch %d was applied before the restart", store.root, batch_id
                )
                # A stateful query only updates its state when the batch is consumed.
                batch_df.count()
                return
            with scratch_scope(store.spark), store.change() as txn:
                apply_batch(txn, batch_df)
                for table_name in list(txn.tables):
                    txn.merge_small_appends(table_name)
                txn.progress[query_id] = batch_id

        for setting, value in _ROCKSDB_STATE_CONFIG.items():
            if stream.sparkSession.conf.get(setting, None) is None:
                stream.sparkSession.conf.set(setting, value)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{store.root}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
