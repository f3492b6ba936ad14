"""Pairwise comparison within groups, tiled to bound task size regardless of group size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.operators.joins import join_dimensions
from salesmart.runtime.scratch import inline_or_materialize

# Called with a tile's table, its left row indices and its right row indices.
TileFunction = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]


def compare_in_tiles(
    df: DataFrame,
    compare: TileFunction,
    schema: str,
    capacity: int,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Apply ``compare`` per tile, covering each left-right row pair in a group exactly once.

    ``df`` is read twice and needs the columns ``group``, ``weight``, ``is_left`` and ``is_right``.
    A row may be on both sides. A side whose total weight exceeds ``capacity`` is hash-partitioned
    into blocks by ``salt_cols``, and each left-right block pair is a tile. Most groups fit in one.
    """
    block_counts_df = df.groupBy("group").agg(
        _num_blocks("is_left", capacity).alias("left_parts"),
        _num_blocks("is_right", capacity).alias("right_parts"),
    )
    large_groups_df = inline_or_materialize(
        block_counts_df.where("left_parts * right_parts > 1"), "heavy-groups"
    )
    joined_df = join_dimensions(df, {"group": large_groups_df}, salt_cols, "left")
    height = coalesce("left_parts", lit(1))
    width = coalesce("right_parts", lit(1))
    left_block = pmod(xxhash64(*salt_cols), height)
    right_block = pmod(xxhash64(*salt_cols), width)
    left_tiles = sequence(left_block * width, left_block * width + width - 1)
    right_tiles = sequence(right_block, right_block + (height - 1) * width, width)
    tiles = array_union(
        when(col("is_left"), left_tiles).otherwise(array()),
        when(col("is_right"), right_tiles).otherwise(array()),
    )
    tile = col("tile")
    side_flags = {
        "is_left": col("is_left") & (tile - tile % width == left_block * width),
        "is_right": col("is_right") & (tile % width == right_block),
    }
    tiled_df = joined_df.withColumn("tile", explode(tiles)).withColumns(side_flags)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compare_tile(table: pa.Table) -> pa.Table:
        left = np.flatnonzero(table["is_left"])
        right = np.flatnonzero(table["is_right"])
        if len(left) and len(right):
            return compare(table, left, right).cast(arrow_schema)
        return arrow_schema.empty_table()

    payload_df = tiled_df.drop("weight", "left_parts", "right_parts")
    return payload_df.groupBy("group", "tile").applyInArrow(compare_tile, schema)


def _num_blocks(side_col: str, capacity: int) -> Column:
    """Count a side's blocks. Rows cannot be split, so each weight is capped at half a block."""
    total_weight = F.sum(when(col(side_col), least("weight", lit(capacity / 2))))
    return greatest(ceil(total_weight / capacity), lit(1))
