"""Numeric features for the coffee type decision tree and the sales regression model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from salesmart.functions.text import all_not_null
from salesmart.operators.mining.encoding import Codebook, encode_fixed
from salesmart.plans.reporting.view import join_all_dimensions
from salesmart.runtime.scratch import materialize
from salesmart.sources.tables import Tables
from salesmart.vocabulary import COFFEE_CLASSES, NO_LOYALTY_CARD

# Features and labels of the two models. Categorical features are ordinal-encoded.
TREE_LABEL = "coffee_enc"
TREE_FEATURES = (
    "roast_enc",
    "size_kg",
    "unit_price",
    "quantity",
    "country_enc",
    "loyalty_enc",
    "price_per_100g",
)
SALES_LABEL = "sales_amount"
SALES_FEATURES = (
    "quantity",
    "size_kg",
    "coffee_enc",
    "roast_enc",
    "cal_month",
    "loyalty_enc",
    "price_per_100g",
)

# Joined line columns used for training. MODEL_COLUMNS adds those needed by the model reports.
TRAINING_COLUMNS = (
    "sale_id",
    "coffee_type",
    "roast_type",
    "country",
    "loyalty_card",
    "cal_month",
    "size_kg",
    "price_per_100g",
    "unit_price",
    "quantity",
    "sales_amount",
)
MODEL_COLUMNS = (*TRAINING_COLUMNS, "product_sk", "ship_country", "cal_year")

_ENCODED_COLUMN_NAMES = {
    "roast_type": "roast_enc",
    "country": "country_enc",
    "loyalty_card": "loyalty_enc",
}
_SHARED_FEATURES = ("coffee_enc", "size_kg", "price_per_100g", "quantity")


@dataclass(frozen=True)
class EncodedLines:
    """Joined order lines with encoded categorical columns, and the codebook used to encode them."""

    rows: DataFrame
    codebook: Codebook

    @classmethod
    def from_lines(cls, materialized_lines: DataFrame) -> EncodedLines:
        codebook = Codebook.fit(
            with_loyalty_default(materialized_lines), list(_ENCODED_COLUMN_NAMES)
        )
        return cls(encode_categories(materialized_lines, codebook), codebook)

    @classmethod
    def from_warehouse(cls, warehouse: Tables) -> EncodedLines:
        """Encode the star join, materializing it first because training scans it several times."""
        return cls.from_lines(
            materialize(join_all_dimensions(warehouse).select(*MODEL_COLUMNS), "lines")
        )

    @property
    def tree_rows(self) -> DataFrame:
        return self.rows.filter(is_valid_tree_row())

    @property
    def regression_rows(self) -> DataFrame:
        return self.rows.filter(is_valid_regression_row())


def get_usable_keys(warehouse: Tables, is_usable: Column) -> DataFrame:
    """Return the key and class label of each usable line, which is all a train/test split needs."""
    lines = _with_class_label(join_all_dimensions(warehouse)).filter(is_usable)
    return materialize(lines.select("sale_id", TREE_LABEL), "keys")


def with_loyalty_default(lines: DataFrame) -> DataFrame:
    return lines.fillna({"loyalty_card": NO_LOYALTY_CARD})


def encode_categories(lines: DataFrame, codebook: Codebook) -> DataFrame:
    """Encode coffee type with fixed codes, and any other categorical features with ``codebook``."""
    output_names = {
        name: out
        for name, out in _ENCODED_COLUMN_NAMES.items()
        if name in lines.columns
    }
    return codebook.encode(_with_class_label(with_loyalty_default(lines)), output_names)


def is_valid_tree_row() -> Column:
    """Check that a line has the decision tree's label and all its features. Nothing is imputed."""
    return all_not_null([*_SHARED_FEATURES, "unit_price"])


def is_valid_regression_row() -> Column:
    return all_not_null([*_SHARED_FEATURES, SALES_LABEL])


def _with_class_label(lines: DataFrame) -> DataFrame:
    return encode_fixed(lines, "coffee_type", COFFEE_CLASSES, TREE_LABEL)
