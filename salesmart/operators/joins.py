"""Skew-aware joins between a large fact table and its dimensions."""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    sequence,
    xxhash64,
)

from salesmart.operators.frames import literal_table
from salesmart.runtime.sizes import (
    estimate_size_bytes,
    is_small,
    partial_merge_key,
    get_shuffle_partitions,
)

JoinKey = str | tuple[str, ...]

# Hot keys are salted so that about this many salt buckets fill an average shuffle partition.
_SALTS_PER_PARTITION = 4
_MAX_HOT_KEYS = 2000

# Hot keys of recently scanned tables, keyed by plan hash, size and shuffle partition count.
_hot_key_cache: deque[tuple[tuple[int, int, int], list[dict[int, int]]]] = deque(
    maxlen=64
)


def join_dimensions(
    facts: DataFrame,
    dimensions: Mapping[JoinKey, DataFrame],
    spread_by: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to each dimension on its join key in ``dimensions``.

    Small dimensions are broadcast. The rest use a shuffle join in which hot keys, including null,
    are salted by ``spread_by``: columns that distinguish fact rows. ``how`` is ``inner``,
    ``left``, ``left_semi`` or ``left_anti``.

    A streaming DataFrame cannot be scanned for hot keys, so they are detected in ``skewed_like``
    instead, for example the facts loaded so far.
    """
    joined, large_dimensions = facts, []
    for key, dimension in dimensions.items():
        columns = [key] if isinstance(key, str) else list(key)
        if is_small(dimension):
            joined = joined.join(broadcast(dimension), columns, how)
        else:
            large_dimensions.append((columns, dimension))
    if not large_dimensions:
        return joined
    skew_source = facts if skewed_like is None else skewed_like
    salt_counts_per_join = _compute_salt_counts(
        skew_source, [columns for columns, _ in large_dimensions]
    )
    for (columns, dimension), salt_counts in zip(
        large_dimensions, salt_counts_per_join
    ):
        joined = _salted_join(joined, dimension, columns, salt_counts, spread_by, how)
    return joined


def prefilter_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large ``table`` to the keys in a small, materialized ``batch``.

    Spark cannot broadcast the preserved side of an outer join, so looking up a few rows would
    otherwise shuffle the entire table. If the batch is large, the table is returned unfiltered.
    """
    keys = batch.select(key)
    if is_small(table) or not is_small(keys):
        return table
    return table.join(broadcast(keys), key, "left_semi")


def build_key_lookup(
    dimension: DataFrame,
    batch: DataFrame,
    natural_key: str,
    key: str,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Build a lookup for a materialized ``batch``: the lowest-``key`` row per natural key."""
    non_null_rows = dimension.select(natural_key, key, *attributes).dropna(
        subset=natural_key
    )
    attribute_exprs = [min_by(name, key).alias(name) for name in attributes]
    candidates = prefilter_by_keys(non_null_rows, batch, natural_key)
    return candidates.groupBy(natural_key).agg(F.min(key).alias(key), *attribute_exprs)


def _compute_salt_counts(
    facts: DataFrame, join_keys: list[list[str]]
) -> list[dict[int, int]]:
    """For each join key, map the hashes of its hot values to their number of salt buckets.

    Results are cached, so a table is rescanned only if its size has changed. Inaccurate counts
    affect only load balancing, never the join result.
    """
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    hashes = facts.select(
        *[xxhash64(*key).alias(f"key_{i}") for i, key in enumerate(join_keys)]
    )
    cache_key = (hashes.semanticHash(), estimate_size_bytes(hashes), num_partitions)
    salt_counts = dict(_hot_key_cache.copy()).get(cache_key)
    if salt_counts is None:
        salt_counts = _scan_for_hot_keys(hashes, num_partitions)
        _hot_key_cache.append((cache_key, salt_counts))
    return salt_counts


def _scan_for_hot_keys(hashes: DataFrame, width: int) -> list[dict[int, int]]:
    """Detect each column's hot keys in a single scan, using fixed-size frequent-item sketches.

    Sketches are merged in groups so that no single task receives all of them.
    """
    top_k = min(_SALTS_PER_PARTITION * width, _MAX_HOT_KEYS)
    sketches = [
        expr(f"approx_top_k({name}, {top_k}, {8 * top_k})") for name in hashes.columns
    ]
    total_rows = 0
    counters = [Counter() for _ in sketches]
    groups = hashes.groupBy(partial_merge_key(hashes.sparkSession)).agg(
        F.count("*"), *sketches
    )
    for _, group_rows, *frequent_items in groups.collect():
        total_rows += group_rows
        for counter, items in zip(counters, frequent_items):
            counter.update(dict(items))
    rows_per_salt = total_rows // (_SALTS_PER_PARTITION * width) + 1
    return [
        {
            key_hash: count // rows_per_salt + 1
            for key_hash, count in counter.items()
            if count > rows_per_salt
        }
        for counter in counters
    ]


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: list[str],
    salt_counts: dict[int, int],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    if not salt_counts:
        return facts.join(dimension, key, how)
    hot_keys = literal_table(
        facts.sparkSession, salt_counts.items(), "_hash bigint, _pieces int"
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_hash", xxhash64(*key))
        return (
            hashed.join(broadcast(hot_keys), "_hash", "left")
            .fillna({"_pieces": 1})
            .drop("_hash")
        )

    # Hashes depend on the data type, so cast the join key for both sides to match the same hot keys.
    cast_dimension = dimension.withColumns(
        {name: dimension[name].cast(_nullable_type(facts, name)) for name in key}
    )
    # Derive the salt from the row's values so that partitioning is deterministic across task retries.
    salt = pmod(xxhash64(*spread_by), "_pieces").cast("int")
    all_salts = explode(sequence(lit(0), col("_pieces") - 1))
    salted_facts = with_salt_count(facts).withColumn("_salt", salt).drop("_pieces")
    replicated_dimension = (
        with_salt_count(cast_dimension).withColumn("_salt", all_salts).drop("_pieces")
    )
    return salted_facts.join(replicated_dimension, [*key, "_salt"], how).drop("_salt")


def _nullable_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()
