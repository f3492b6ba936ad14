"""Reducing change records to current rows, and merging those into a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from salesmart.operators.joins import join_dimensions
from salesmart.operators.keys import next_key, add_surrogate_key

FIRST_SEEN = "first_seen"


def get_latest_records(
    records: DataFrame,
    natural_key: str,
    attributes: Sequence[str],
    recency: Sequence[str],
    sequence: str,
) -> DataFrame:
    """Each id's most recent attributes, and as ``FIRST_SEEN`` its smallest ``sequence`` value.

    Records without an id cannot supersede each other, so each distinct one stays. This is an
    aggregate rather than a window: an id with very many records shrinks before the shuffle.
    """
    state = struct(*attributes)
    anonymous = when(col(natural_key).isNull(), state).alias("_anonymous")
    return (
        records.groupBy(natural_key, anonymous)
        .agg(
            max_by(state, struct(*recency)).alias("_state"),
            F.min(sequence).alias(FIRST_SEEN),
        )
        .select("_state.*", FIRST_SEEN)
    )


def compute_upsert_changes(
    stored: DataFrame, incoming: DataFrame, key: str, natural_key: str
) -> DataFrame:
    """The rows that merging :func:`latest_records` into ``stored`` writes, with an ``outcome``.

    A stored row whose values change is ``updated`` and keeps its key. An unknown id is
    ``inserted`` with the next free key, in the order it was first seen.
    """
    attributes = [name for name in stored.columns if name != key]
    state = struct(*attributes)
    identified = incoming.dropna(subset=natural_key)

    offered = identified.select(natural_key, state.alias("_offered"))
    updated = (
        join_dimensions(stored, {natural_key: offered}, spread_by=[key])
        .filter(state != col("_offered"))
        .select(key, "_offered.*", lit("updated").alias("outcome"))
    )

    unknown = identified.join(
        stored.select(natural_key).distinct(), natural_key, "left_anti"
    )
    inserted = add_surrogate_key(
        unknown, [FIRST_SEEN], key, start=next_key(stored, key)
    )
    return updated.union(inserted.select(key, *attributes, lit("inserted")))
