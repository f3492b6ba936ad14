"""Consistent-hash sharding with virtual nodes and bounded loads.

Each shard owns many virtual nodes on a hash ring, and a key is assigned to the owner of the next
node clockwise. If that shard is full, the key overflows to the following node. No shard exceeds its
capacity, and adding a shard reassigns few keys (Mirrokni, Thorup and Zadimoghaddam, 2018).

All keys on the arc between two nodes share a probe sequence. The allocation is therefore computed
from per-arc row counts, and each row looks up its assignment by its rank on the ring.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, spark_partition_id, struct, xxhash64

from salesmart.llm.support.columns import flatten_struct, unique_column_name
from salesmart.llm.support.ragged import to_struct_array
from salesmart.operators.keys import add_surrogate_key


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 512,
    slack: float = 0.0,
) -> DataFrame:
    """Add ``shard``, ``slot`` (contiguous index in the shard) and ``hops`` (full shards skipped).

    A shard holds at most ``1 + slack`` times the mean row count, rounded up. With no slack, shard
    sizes differ by at most one row.

    Null keys are hashed like any other key. Rows with the same key are ordered arbitrarily and
    overflow like other rows, so the bound holds regardless of key skew.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    ring_points, owners = build_hash_ring(num_shards, virtual_nodes)

    @arrow_udf("long")
    def find_arc(positions: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(ring_points, positions.to_numpy()))

    # Also sorting by input partition ID lets range partitioning split a hot key.
    hashed_df = df.select(
        struct("*").alias("row"),
        xxhash64(key).alias("position"),
        spark_partition_id().alias("origin"),
    )
    ranked_df = add_surrogate_key(hashed_df, ["position", "origin"], "rank", start=0)
    arc_sizes = dict(ranked_df.groupBy(find_arc("position")).count().collect())
    first_rank, shard, first_slot, hops = _allocate_ring_slots(
        arc_sizes, owners, slack
    ).T

    @arrow_udf("struct<shard: int, slot: long, hops: int>")
    def lookup_assignment(ranks: pa.Array) -> pa.Array:
        rank = ranks.to_numpy()
        range_idx = np.searchsorted(first_rank, rank, side="right") - 1
        slot = first_slot[range_idx] + rank - first_rank[range_idx]
        return to_struct_array(
            shard=shard[range_idx].astype("int32"),
            slot=slot,
            hops=hops[range_idx].astype("int32"),
        )

    assignment_col = unique_column_name(df, "_placed")
    return flatten_struct(
        ranked_df.select("row.*", lookup_assignment("rank").alias(assignment_col)),
        assignment_col,
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard (``shard=N``), with rows sorted by slot."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def build_hash_ring(
    num_shards: int, virtual_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ring positions of the virtual nodes and the shard that owns each."""
    node_names = (
        f"{shard}/{node}"
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )
    hashes = [xxhash.xxh64_intdigest(name.encode()) for name in node_names]
    ring_points = np.array(hashes, np.uint64).view(np.int64)
    order = np.argsort(ring_points)
    return ring_points[order], order // virtual_nodes


def _allocate_ring_slots(
    arc_sizes: Mapping[int, int], owners: np.ndarray, slack: float
) -> np.ndarray:
    """Return (first rank, shard, first slot, hops) for each rank range assigned to a virtual node.

    Every arc tries its own node before any overflow is placed, which minimises the number of
    displaced rows. The arc after the last node wraps around to the first.
    """
    loads = np.zeros(owners.max() + 1, np.int64)
    demand, queue, rank = loads.copy(), deque(), 0
    for arc, size in sorted(arc_sizes.items()):
        demand[owners[arc % len(owners)]] += size
        queue.append((arc, rank, size, 0))
        rank += size
    capacity = _shard_capacities(demand, slack)
    allocations = []
    while queue:
        arc, rank, size, hops = queue.popleft()
        shard = owners[(arc + hops) % len(owners)]
        num_assigned = min(size, capacity[shard] - loads[shard])
        if num_assigned:
            allocations.append((rank + size - num_assigned, shard, loads[shard], hops))
            loads[shard] += num_assigned
        if num_assigned < size:
            queue.append((arc, rank, size - num_assigned, hops + 1))
    return np.array(sorted(allocations), np.int64).reshape(-1, 4)


def _shard_capacities(demand: np.ndarray, slack: float) -> np.ndarray:
    if slack:
        return np.full(len(demand), math.ceil((1 + slack) * demand.mean()))
    base_capacity, remainder = divmod(int(demand.sum()), len(demand))
    capacity = np.full(len(demand), base_capacity)
    capacity[np.argsort(-demand, kind="stable")[:remainder]] += 1
    return capacity
