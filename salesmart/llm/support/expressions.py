"""Prefix scans over array columns using Spark SQL functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

from salesmart.functions.binding import let

Combine = Callable[[Column, Column], Column]

_BLOCK_SIZE = 256


def prefix_scan(numbers: Column, combine: Combine) -> Column:
    """Return the inclusive scan of a non-empty integer array using ``combine``, starting from 0.

    Appending to an array copies it, so the scan runs in blocks to stay efficient on long arrays.
    """

    def scan(values: Column, initial: Column) -> Column:
        def append_total(acc: Column, value: Column) -> Column:
            return array_append(acc, combine(element_at(acc, -1), value))

        return aggregate(values, array(initial).cast("array<int>"), append_total)

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values), lit(_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(values, start, _BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        block_totals = transform(
            blocks, lambda block: aggregate(block, lit(0), combine)
        )
        block_prefixes = F.slice(scan(block_totals, lit(0)), 1, size(blocks))
        return flatten(
            zip_with(
                blocks,
                block_prefixes,
                lambda block, prefix: F.slice(scan(block, prefix), 2, _BLOCK_SIZE),
            )
        )

    return let(let(numbers, split_into_blocks), scan_blocks)
