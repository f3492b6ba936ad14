"""File-based streaming sources and helpers for replaying stored tables through them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, rand
from pyspark.sql.streaming import StreamingQuery

from salesmart.runtime import files
from salesmart.runtime.scratch import scratch_path
from salesmart.runtime.session import session_settings
from salesmart.runtime.sizes import repartition_for_parallelism
from salesmart.schemas import ORDER_FILES, SCHEMAS
from salesmart.sources import order_files
from salesmart.sources.tables import Tables

NUM_REPLAY_BATCHES = 3

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a folder using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder, recursiveFileLookup=True)


@dataclass(frozen=True)
class ReplaySource:
    """A stored table, randomly split into batches that are moved to a landing folder one at a time.

    Use it to backfill a streaming job from historical data, or to test a job against out-of-order
    records.
    """

    stream: DataFrame
    waiting: str
    arrived: str

    @classmethod
    def of(cls, source: Tables, name: str) -> ReplaySource:
        spark = source.spark
        staging_dir = scratch_path(spark, "waiting")
        landing_dir = scratch_path(spark, "arrived")
        files.make_folder(spark, landing_dir)
        batch_id = (rand(0) * NUM_REPLAY_BATCHES).cast("int")
        batched_df = repartition_for_parallelism(
            source.read(name).withColumn("delivery", batch_id)
        )
        if name == ORDER_FILES:
            order_files.unpack_archive(
                batched_df, staging_dir, format_string("delivery=%d", "delivery")
            )
            files_df = order_files.read_folder_stream(spark, landing_dir)
            return cls(
                order_files.restore_archive_metadata(files_df, source.read(name)),
                staging_dir,
                landing_dir,
            )
        batched_df.write.partitionBy("delivery").parquet(staging_dir)
        return cls(
            read_table_stream(spark, landing_dir, name), staging_dir, landing_dir
        )

    def deliver(self, batch_id: int) -> None:
        """Move a batch to the landing folder, or write an empty file if the batch has no rows."""
        spark = self.stream.sparkSession
        batch_path = f"{self.waiting}/delivery={batch_id}"
        if files.exists(spark, batch_path):
            files.move(spark, batch_path, f"{self.arrived}/{batch_id}")
        else:
            files.write_text(spark, f"{self.arrived}/{batch_id}", "")


def replay(
    sources: Sequence[ReplaySource], start_job: Callable[..., StreamingQuery]
) -> None:
    """Run a streaming job over the sources, stopping after each batch and resuming for the next."""
    spark = sources[0].stream.sparkSession
    # Cap listing parallelism, or Spark starts one task per file in a batch just to get its size.
    parallelism = str(spark.sparkContext.defaultParallelism)
    with session_settings(spark, {_LISTING_PARALLELISM_KEY: parallelism}):
        for batch_id in range(NUM_REPLAY_BATCHES):
            for source in sources:
                source.deliver(batch_id)
            start_job(*[source.stream for source in sources]).awaitTermination()
