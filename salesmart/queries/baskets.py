"""Market basket queries: frequent itemsets, association rules and cross-sell recommendations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from salesmart.operators.mining import baskets
from salesmart.plans.mining import market_basket
from salesmart.plans.mining.market_basket import basket_tally
from salesmart.plans.reporting.view import join_all_dimensions
from salesmart.queries.workspace import open_tables
from salesmart.schemas import DIM_PRODUCT
from salesmart.vocabulary import COFFEE_CLASSES

_RULE_COLUMNS = (
    "antecedent",
    "consequent",
    "basket_count",
    "support",
    "confidence",
    "lift",
)


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coffee types in each order, net of returns."""
    size = F.size("basket")
    size_columns = {
        "basket_size": size,
        "is_multi_item": size >= baskets.MIN_BASKET_ITEMS,
    }
    return _load_baskets(spark, data_dir).withColumns(size_columns)


def basket_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's net quantity of the four coffee types, and whether it is positive."""
    lines = _lines(spark, data_dir)
    coffee_types = sorted(COFFEE_CLASSES)
    return baskets.build_basket_matrix(
        lines, "order_id", "coffee_type", "quantity", coffee_types
    )


def one_hot_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the four coffee types for each multi-item order."""
    multi_item = baskets.multi_item_baskets(_load_baskets(spark, data_dir))
    flags = {name: f"has_{name.lower()}" for name in sorted(COFFEE_CLASSES)}
    return baskets.one_hot_baskets(multi_item, flags).drop("basket")


def market_basket_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basket counts, the six strongest rules and the six most frequent coffee type pairs."""
    return market_basket.analysis_table(
        market_basket.analyse_baskets(_load_baskets(spark, data_dir))
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coffee type itemsets with at least 8% support among multi-item orders."""
    itemsets = market_basket.type_itemsets(basket_tally(_load_baskets(spark, data_dir)))
    size = F.size("itemset").alias("itemset_size")
    return itemsets.select("itemset", size, "basket_count", "support")


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coffee type association rules that meet the support and lift thresholds."""
    return market_basket.type_rules(
        basket_tally(_load_baskets(spark, data_dir))
    ).select(*_RULE_COLUMNS)


def rules_by_location_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six strongest coffee type rules per shipping country and year."""
    group_keys = ["ship_country", "cal_year"]
    rules = market_basket.type_rules(
        basket_tally(_load_baskets(spark, data_dir, group_keys), group_keys), group_keys
    )
    return market_basket.top_rules(rules, by=group_keys).select(
        col("ship_country").alias("country"),
        "cal_year",
        "rank_no",
        "antecedent",
        "consequent",
        col("total_baskets").alias("multi_item_orders"),
        "support",
        "confidence",
        "lift",
    )


def type_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders containing each pair of coffee types."""
    basket_counts = baskets.count_distinct_baskets(_load_baskets(spark, data_dir))
    return baskets.pair_counts(basket_counts).withColumnsRenamed(
        {"item_a": "type_a", "item_b": "type_b"}
    )


def product_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders containing each product pair, with marginal counts for both products."""
    orders = market_basket.product_baskets(_lines(spark, data_dir))
    pairs = baskets.pair_counts_with_margins(baskets.count_distinct_baskets(orders))
    return pairs.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})


def product_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product-level association rules for itemsets of up to four products."""
    return market_basket.product_rules(_lines(spark, data_dir)).select(*_RULE_COLUMNS)


def cross_sell_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three products per customer based on their purchase history."""
    return market_basket.suggest_products(_lines(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_all_dimensions(open_tables(spark, data_dir))


def _load_baskets(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    products = open_tables(spark, data_dir).read(DIM_PRODUCT.name)
    return market_basket.type_baskets(_lines(spark, data_dir), products, by)
