"""Build market baskets from order lines and count item co-occurrences."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from salesmart.functions.sets import after

MIN_BASKET_ITEMS = 2


def build_baskets(
    lines: DataFrame,
    group_by: Sequence[str],
    item_column: str,
    quantity_column: str,
    catalogue: Sequence | None = None,
) -> DataFrame:
    """Build one sorted ``basket`` per group from items with a positive quantity net of returns.

    A group with no such items gets an empty basket. Quantities are summed first, so an order
    contributes at most one row per item regardless of its line count. If there are few distinct
    items, passing them all as ``catalogue`` avoids one of the two shuffles.
    """
    valid_lines = lines.dropna(subset=[*group_by, item_column])
    if catalogue:
        item_arrays = [
            when(
                _net_quantity(item_column, quantity_column, item) > 0, lit([item])
            ).otherwise(array())
            for item in sorted(catalogue)
        ]
        return valid_lines.groupBy(*group_by).agg(concat(*item_arrays).alias("basket"))
    net_quantities = valid_lines.groupBy(*group_by, item_column).agg(
        F.sum(quantity_column).alias("_net")
    )
    purchased_items = collect_list(when(col("_net") > 0, col(item_column)))
    return net_quantities.groupBy(*group_by).agg(
        sort_array(purchased_items).alias("basket")
    )


def build_basket_matrix(
    lines: DataFrame,
    order_column: str,
    item_column: str,
    quantity_column: str,
    items: Sequence[str],
) -> DataFrame:
    """Pivot to one row per order, with net quantity ``qty_<item>`` and flag ``has_<item>``."""
    net_quantities = {
        item.lower(): _net_quantity(item_column, quantity_column, item)
        for item in items
    }
    return (
        lines.dropna(subset=[order_column, item_column])
        .groupBy(order_column)
        .agg(
            *[
                quantity.alias(f"qty_{item}")
                for item, quantity in net_quantities.items()
            ],
            *[
                (quantity > 0).alias(f"has_{item}")
                for item, quantity in net_quantities.items()
            ],
        )
    )


def one_hot_baskets(df: DataFrame, outputs: Mapping[str, str]) -> DataFrame:
    """Add a basket membership flag per item; ``outputs`` maps items to output column names."""
    return df.withColumns(
        {name: array_contains("basket", item) for item, name in outputs.items()}
    )


def multi_item_baskets(df: DataFrame, min_items: int = MIN_BASKET_ITEMS) -> DataFrame:
    return df.filter(size("basket") >= min_items)


def count_distinct_baskets(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``orders`` per distinct basket. These counts are the input to all basket mining."""
    return df.groupBy(*by, "basket").agg(count("*").alias("orders"))


def basket_totals(basket_counts: DataFrame) -> DataFrame:
    """Return a single row with ``total_orders`` and ``multi_item_orders``."""
    multi_item_orders = when(size("basket") >= MIN_BASKET_ITEMS, col("orders"))
    return basket_counts.agg(
        F.sum("orders").alias("total_orders"),
        F.sum(multi_item_orders).alias("multi_item_orders"),
    ).fillna(0)


def pair_counts(basket_counts: DataFrame) -> DataFrame:
    """Count the baskets containing each item pair, where ``item_a`` < ``item_b``."""
    return _co_occurrences(basket_counts).filter(col("item_a") < col("item_b"))


def pair_counts_with_margins(basket_counts: DataFrame) -> DataFrame:
    """Return :func:`pair_counts` with each item's marginal count over multi-item baskets."""
    item_count = F.max(when(col("item_a") == col("item_b"), col("basket_count")))
    marginals = {
        f"baskets_{side}": item_count.over(Window.partitionBy(f"item_{side}"))
        for side in "ab"
    }
    return (
        _co_occurrences(basket_counts)
        .withColumns(marginals)
        .filter(col("item_a") < col("item_b"))
    )


def _net_quantity(item_column: str, quantity_column: str, item: object) -> Column:
    return coalesce(F.sum(when(col(item_column) == item, col(quantity_column))), lit(0))


def _co_occurrences(basket_counts: DataFrame) -> DataFrame:
    """Compute the upper triangle of the item co-occurrence matrix, including the diagonal.

    Each task partially aggregates its own baskets, so shuffle size is bounded by the catalogue
    size rather than by the number or size of the baskets.
    """
    exploded = multi_item_baskets(basket_counts).select(
        "*", posexplode("basket").alias("place", "item_a")
    )
    item_b = explode(after(col("basket"), col("place") - 1)).alias("item_b")
    return (
        exploded.select("item_a", item_b, "orders")
        .groupBy("item_a", "item_b")
        .agg(F.sum("orders").alias("basket_count"))
    )
