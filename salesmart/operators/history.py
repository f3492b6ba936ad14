"""Build a type 2 slowly changing dimension (SCD2) from change records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from salesmart.operators.keys import ROW_POSITION, PARTITION_ID, sort_into_partitions


def build_scd2_history(
    records: DataFrame,
    key: str,
    attributes: Sequence[str],
    time_column: str,
    sequence_column: str,
) -> DataFrame:
    """Collapse each key's consecutive identical records into one row per version.

    Records are ordered by ``time_column``, then ``sequence_column``. ``attributes`` must include
    the key. Adds ``version_no``, ``valid_from``, ``valid_to`` and ``is_current``.

    A window partitioned by the key alone would sort all records of a hot key in one task. Instead,
    each window covers one range partition, and :func:`_get_partition_boundaries` supplies the
    context for keys that span several partitions.
    """
    states = records.select(
        key, time_column, sequence_column, struct(*attributes).alias("_state")
    ).distinct()
    partitioned = sort_into_partitions(states, [key, time_column, sequence_column])
    boundaries = broadcast(_get_partition_boundaries(partitioned, key, time_column))
    version_starts = (
        _mark_changes(partitioned, key)
        .join(boundaries, [key, PARTITION_ID], "left")
        .filter(coalesce("_changed", "_changed_at_seam", lit(True)))
    )
    partition_window = Window.partitionBy(key, PARTITION_ID).orderBy(ROW_POSITION)
    version_no = row_number().over(partition_window) + coalesce(
        "_earlier_versions", lit(0)
    )
    return version_starts.select(
        "_state.*",
        version_no.cast("int").alias("version_no"),
        col(time_column).alias("valid_from"),
        coalesce(lead(time_column).over(partition_window), "_next_start").alias(
            "valid_to"
        ),
    ).withColumn("is_current", col("valid_to").isNull())


def _mark_changes(partitioned: DataFrame, key: str) -> DataFrame:
    """Flag rows that differ from the previous row; null for a key's first row in a partition."""
    previous_state = lag("_state").over(
        Window.partitionBy(key, PARTITION_ID).orderBy(ROW_POSITION)
    )
    return partitioned.withColumn("_changed", previous_state != col("_state"))


def _get_partition_boundaries(
    partitioned: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Return cross-partition version metadata for each key that starts a partition.

    Each such key gets one row per partition it appears in, so there are at most two per partition.
    """
    boundary_keys = partitioned.filter(col(ROW_POSITION) == 0).select(key)
    partition_stats = (
        _mark_changes(partitioned.join(broadcast(boundary_keys), key, "left_semi"), key)
        .groupBy(key, PARTITION_ID)
        .agg(
            min_by("_state", ROW_POSITION).alias("first_state"),
            max_by("_state", ROW_POSITION).alias("last_state"),
            F.min(time_column).alias("first_time"),
            F.min(when(col("_changed"), col(time_column))).alias("first_change"),
            count_if("_changed").alias("changes"),
        )
    )
    key_window = Window.partitionBy(key).orderBy(PARTITION_ID)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = key_window.rowsBetween(1, Window.unboundedFollowing)
    state_differs = ~lag("last_state").over(key_window).eqNullSafe(col("first_state"))
    changed_at_boundary = col("_changed_at_seam")
    first_start = when(changed_at_boundary, col("first_time")).otherwise(
        col("first_change")
    )
    return partition_stats.withColumn("_changed_at_seam", state_differs).select(
        key,
        PARTITION_ID,
        changed_at_boundary,
        F.sum(col("changes") + changed_at_boundary.cast("int"))
        .over(preceding_window)
        .alias("_earlier_versions"),
        F.min(first_start).over(following_window).alias("_next_start"),
    )
