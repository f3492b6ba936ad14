"""Row-level updates and upserts that avoid a full table rewrite."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from salesmart.operators.groups import top_n_per_group
from salesmart.sources.parquet_store import Transaction, Snapshot, key_range

_VERSION_COLUMN = "_version"

# Each task writes one file per key range it holds. Above this many ranges, a shuffle is cheaper.
_FILES_PER_TASK = 32


def rewrite_rows(
    txn: Transaction,
    name: str,
    key: str,
    stale: DataFrame,
    fresh: DataFrame,
    among: Column | None = None,
) -> None:
    """Delete the rows whose integer ``key`` is in ``stale`` and insert the ``fresh`` rows.

    Only the affected key range partitions are rewritten, plus a one-time rewrite of any data that
    is not yet partitioned. Rows that do not match the ``among`` predicate skip the join and are kept.
    """
    keys_df = stale.select(key).union(fresh.select(key))
    affected_ranges = {
        range_id for (range_id,) in keys_df.select(key_range(key)).distinct().collect()
    }
    if affected_ranges:
        existing_df = txn.take_ranges(name, affected_ranges)
        is_candidate = lit(True) if among is None else among.eqNullSafe(True)
        retained_df = existing_df.filter(is_candidate).join(
            stale.select(key), key, "left_anti"
        )
        merged_df = fresh.unionByName(retained_df).unionByName(
            existing_df.filter(~is_candidate)
        )
        if len(affected_ranges) > _FILES_PER_TASK:
            with_range_df = merged_df.withColumn("_range", key_range(key))
            merged_df = with_range_df.hint("rebalance", "_range").drop("_range")
        txn.append(name, merged_df, ranged_by=key)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read output table with one current row per ``key``, for frequent small upserts.

    Upserts only append. Reads return each key's top row in descending ``recency`` order, which by
    default is the last one written. Compaction removes superseded rows.
    """

    name: str
    key: tuple[str, ...]
    recency: tuple[str, ...] = (_VERSION_COLUMN,)

    def read(self, snapshot: Snapshot) -> DataFrame:
        return self._current(snapshot.read(self.name)).drop(_VERSION_COLUMN)

    def upsert(self, txn: Transaction, df: DataFrame) -> None:
        txn.append(
            self.name, df.withColumn(_VERSION_COLUMN, lit(txn.version).cast("long"))
        )
        txn.merge_small_appends(self.name, self._current)

    def add(self, txn: Transaction, increments_df: DataFrame) -> None:
        """Add one row of increments per key. Reads the stored totals, so keep key cardinality low."""
        if self.name in txn:
            sums = [
                F.sum(name).cast(data_type).alias(name)
                for name, data_type in increments_df.dtypes
                if name not in self.key
            ]
            existing_df = self.read(txn).join(
                increments_df, list(self.key), "left_semi"
            )
            increments_df = (
                existing_df.unionByName(increments_df).groupBy(*self.key).agg(*sums)
            )
        self.upsert(txn, increments_df)

    def _current(self, df: DataFrame) -> DataFrame:
        newest_first = [expr(expression).desc() for expression in self.recency]
        return top_n_per_group(df, newest_first, 1, by=self.key).drop("rank_no")
