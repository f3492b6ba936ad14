from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from salesmart.llm.sharding import assign_shards, build_hash_ring, write_shards


def test_keys_skip_only_full_shards_and_resharding_moves_few_keys(spark):
    keys_df = spark.range(3000).withColumn("position", xxhash64("id"))
    assigned, resharded = (
        assign_shards(keys_df, n, "id", 16, slack=0.1).collect() for n in (10, 11)
    )
    shard_counts, (ring_positions, ring_shards) = Counter(
        row.shard for row in assigned
    ), build_hash_ring(10, 16)
    assert max(shard_counts.values()) == 330
    for row in assigned:
        start = bisect_left(ring_positions, row.position)
        *skipped_shards, final_shard = (
            ring_shards[(start + hop) % len(ring_shards)] for hop in range(row.hops + 1)
        )
        assert final_shard == row.shard and all(
            shard_counts[shard] == 330 for shard in skipped_shards
        )
    assert any(row.hops for row in assigned)
    assert (
        len({(r.id, r.shard) for r in assigned} - {(r.id, r.shard) for r in resharded})
        < 0.2 * 3000
    )


def test_shards_are_balanced_and_slots_contiguous_with_null_and_hot_keys(
    spark, table, collect, tmp_path
):
    doc_ids = [*range(300), *[7] * 200, *[None] * 3]
    sharded_df = assign_shards(
        table([(doc_id, None) for doc_id in doc_ids], "doc_id long, shard int"), 7
    )
    rows = collect(sharded_df)
    assert Counter(row["doc_id"] for row in rows) == Counter(doc_ids)
    slots_by_shard = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(7)
    ]
    assert all(slots in (list(range(71)), list(range(72))) for slots in slots_by_shard)

    write_shards(sharded_df, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards" / "shard=3")).count() == len(
        slots_by_shard[3]
    )


@pytest.mark.parametrize("size", [0, 2])
def test_fewer_rows_than_shards(table, collect, size):
    rows = collect(assign_shards(table([(n, "x" * 10**6 * n) for n in range(size)]), 5))
    assert len({row["shard"] for row in rows}) == len(rows) == size
