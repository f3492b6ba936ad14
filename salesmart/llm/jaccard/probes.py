"""Candidate generation by prefix filtering, so documents are only compared with nearby pivots.

Unrelated texts are all at Jaccard distance 1, so a pivot at that distance is useless for pruning.
Under a global shingle ordering, however, two linked sets must share one of their prefix shingles,
called *probes*. The ordering only affects the number of false candidates, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    log2,
    min_by,
    sort_array,
    struct,
)

from salesmart.llm.jaccard.space import ShingleSpace
from salesmart.llm.support.columns import (
    map_batches,
    batched_udf,
    iter_batch_slices,
    with_struct_fields,
)
from salesmart.llm.support.ragged import (
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
)
from salesmart.llm.support.sampling import top_n_cutoff
from salesmart.llm.support.steps import materialize
from salesmart.operators.joins import join_dimensions

# Number of slots in the shingle frequency sketch, and the maximum number that are populated.
_HASH_SLOTS = 1 << 23
_MAX_COMMON_SHINGLES = 1 << 19

# Each task buffers this many shingles at a time and emits those found in enough documents.
_POOL_SIZE = 1 << 21
_MIN_IN_POOL = 3

# Each set gets one spare probe per this many shingles.
_SHINGLES_PER_SPARE = 32


def compute_set_signatures(texts: DataFrame, space: ShingleSpace) -> DataFrame:
    """Replace ``text`` with its set's ``size``, ``fingerprint``, ``probes`` and ``spare`` count.

    Sets are ordered with frequent shingles last. Extending the prefix by ``n`` probes guarantees
    that linked sets share ``n + 1``, so each set can later drop ``spare`` of them.
    """
    log_frequencies = _estimate_log_frequencies(texts, space)

    def select_probes(shingles: np.ndarray) -> np.ndarray:
        size = len(shingles)
        prefix_length = size - space.least_overlap(size) + 1
        order = np.argsort(log_frequencies[shingles % _HASH_SLOTS], kind="stable")
        return shingles[order[: prefix_length + size // _SHINGLES_PER_SPARE]].view(
            np.int64
        )

    def compute_signatures(column: pa.Array) -> pa.Array:
        sets = space.sets(column)
        prefixes = [select_probes(shingles) for shingles in sets]
        return to_struct_array(
            size=np.array([len(shingles) for shingles in sets]),
            fingerprint=pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets]
            ),
            probes=to_list_array(
                np.concatenate(prefixes),
                lengths_to_offsets([len(prefix) for prefix in prefixes]),
            ),
            spare=np.array(
                [space.least_overlap(len(s)) // _SHINGLES_PER_SPARE for s in sets]
            ),
        )

    schema = "struct<size: long, fingerprint: binary, probes: array<long>, spare: long>"
    return with_struct_fields(
        texts, batched_udf(compute_signatures, schema)("text")
    ).drop("text")


def find_shared_probes(nodes: DataFrame) -> DataFrame:
    """Return the ``shared`` probes that could link each ``node``, most frequent first.

    Each probe has a ``crowd`` (the number of nodes containing it) and a ``leader`` (the one with
    the smallest id). A node drops its ``spare`` most frequent probes, which removes boilerplate
    that the sketch missed. Two linked nodes always retain the least frequent probe they share.
    """
    entries = nodes.select("node", "id", "spare", explode("probes").alias("probe"))
    probe_stats = entries.groupBy("probe").agg(
        count("*").alias("crowd"), min_by("node", "id").alias("leader")
    )
    shared = materialize(probe_stats.filter("crowd > 1"), "crowds")
    matches = join_dimensions(entries.drop("id"), {"probe": shared}, ["node"])
    ranked = sort_array(collect_list(struct("crowd", "probe", "leader")), asc=False)
    retained_probes = F.slice(ranked, col("spare") + 1, count("*"))
    node_probes = matches.groupBy("node", "spare").agg(retained_probes.alias("shared"))
    return node_probes.filter(F.size("shared") > 0).drop("spare")


def _estimate_log_frequencies(texts: DataFrame, space: ShingleSpace) -> np.ndarray:
    """Estimate the log document frequency per shingle hash slot, using 0 for rare shingles."""

    def count_frequent(buffer: list[np.ndarray]) -> pa.RecordBatch:
        shingles = np.concatenate(buffer)
        shingles.sort()
        shifted = shingles[_MIN_IN_POOL - 1 :]
        slots = shifted[shifted == shingles[: len(shifted)]] % _HASH_SLOTS
        return pa.record_batch(
            [*np.unique_counts(slots.view(np.int64))], ["slot", "count"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer += [
                np.concatenate(space.sets(batch[0][rows]))
                for rows in iter_batch_slices(batch[0])
            ]
            if sum(map(len, buffer)) >= _POOL_SIZE:
                yield count_frequent(buffer)
                buffer = []
        if buffer:
            yield count_frequent(buffer)

    partial_counts = map_batches(
        texts.select("text"), count_partition, "slot long, count long"
    )
    level = (floor(log2(F.sum("count"))) + 1).alias("level")
    levels = materialize(partial_counts.groupBy("slot").agg(level), "common-shingles")
    frequent = levels.filter(
        col("level") > top_n_cutoff(levels, "level", _MAX_COMMON_SHINGLES)
    ).toArrow()
    log_frequencies = np.zeros(_HASH_SLOTS, np.uint8)
    log_frequencies[frequent["slot"].to_numpy()] = frequent["level"].to_numpy()
    return log_frequencies
