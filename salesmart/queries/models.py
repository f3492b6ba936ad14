"""Features, training, evaluation and scoring for the coffee type classifier and sales model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesmart.operators.mining.tree import feature_importances
from salesmart.plans.mining import classification, regression
from salesmart.plans.mining.classification import TypeModel
from salesmart.plans.mining.features import (
    EncodedLines,
    is_valid_regression_row,
    is_valid_tree_row,
    get_usable_keys,
)
from salesmart.plans.mining.regression import SalesModel
from salesmart.queries.workspace import new_store, open_tables
from salesmart.vocabulary import COFFEE_CLASSES


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the category encodings and return each order line's features and model eligibility."""
    encoded_lines = _lines(spark, data_dir)
    new_store(spark, "models").replace({"category_codes": encoded_lines.codebook.table})
    return encoded_lines.rows.select(
        "sale_id",
        "coffee_enc",
        "roast_enc",
        "country_enc",
        "loyalty_enc",
        col("size_kg").cast("double"),
        col("price_per_100g").cast("double"),
        "cal_month",
        col("unit_price").cast("double"),
        "quantity",
        col("sales_amount").cast("double"),
        is_valid_tree_row().alias("tree_row"),
        is_valid_regression_row().alias("regression_row"),
    )


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exact, deterministic 80/20 train/test split of the regression rows."""
    keys = get_usable_keys(open_tables(spark, data_dir), is_valid_regression_row())
    return regression.with_split(keys).select("sale_id", "split_name")


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an 80/20 train/test split of the classification rows, stratified by coffee type."""
    return classification.with_split(
        get_usable_keys(open_tables(spark, data_dir), is_valid_tree_row())
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the classification rows to five unshuffled folds, stratified by coffee type."""
    return classification.with_folds(
        get_usable_keys(open_tables(spark, data_dir), is_valid_tree_row())
    )


def coffee_type_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout and cross-validation accuracy; save the importances and class report."""
    evaluation = classification.evaluate(_lines(spark, data_dir))
    reports = {
        "importances": evaluation.importances,
        "class_report": evaluation.class_report,
    }
    new_store(spark, "reports").replace(reports)
    return evaluation.summary


def fit_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the decision tree on all valid order lines, save it and return the saved nodes."""
    model_store = new_store(spark, "models")
    TypeModel.fit(_lines(spark, data_dir)).save(model_store)
    return model_store.snapshot().read(classification.NODES_TABLE)


def tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tree on the training set and return each order line's leaf and predicted class."""
    predictions = classification.held_out_predictions(_lines(spark, data_dir))
    return predictions.select(
        "sale_id", "coffee_enc", "split_name", "leaf_id", "predicted"
    )


def tree_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the coffee type classifier's features by importance."""
    return feature_importances(spark, TypeModel.fit(_lines(spark, data_dir)).tree)


def tree_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix, precision, recall and F1 per coffee type on the test set."""
    confusion_columns = [
        col("predicted_as")[code].alias(f"as_{name.lower()}")
        for code, name in enumerate(COFFEE_CLASSES)
    ]
    return classification.held_out_report(_lines(spark, data_dir)).select(
        col("class").alias("coffee_type"),
        col("code").alias("coffee_enc"),
        "support",
        *confusion_columns,
        *[
            col(metric).alias(f"{metric}_score")
            for metric in ("precision", "recall", "f1")
        ],
    )


def tree_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the decision tree and return the accuracy per fold."""
    return classification.cross_validate(_lines(spark, data_dir))


def tree_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validation accuracy for tree depths 2 to 8 and identify the best depth."""
    return classification.search_depth(_lines(spark, data_dir))


def classify_untyped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the saved tree to predict a coffee type for blends and products without one."""
    encoded_lines = _lines(spark, data_dir)
    model_store = new_store(spark, "models")
    TypeModel.fit(encoded_lines).save(model_store)
    scored_df = TypeModel.load(model_store.snapshot()).score(
        encoded_lines.rows.filter("coffee_enc IS NULL")
    )
    prediction_columns = ("is_scored", "leaf_id", "predicted_type", "leaf_share")
    return scored_df.select("sale_id", "product_sk", "coffee_type", *prediction_columns)


def sales_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales model's ranked coefficients and test metrics for an 80/20 split."""
    return regression.evaluate(_lines(spark, data_dir))


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the sales model on all valid order lines, save it and return its ranked terms."""
    model = SalesModel.fit(_lines(spark, data_dir))
    model.save(new_store(spark, "models"))
    return model.terms()


def regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on the training set and return each order line's prediction and residual."""
    predictions = regression.held_out_predictions(_lines(spark, data_dir))
    return predictions.select(
        "sale_id", "sales_amount", "split_name", "predicted", "residual"
    )


def regression_by_location_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one sales model per shipping country and year."""
    return regression.fit_markets(_lines(spark, data_dir))


def regression_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's error metrics for a sales model trained on all prior years."""
    return regression.backtest(_lines(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> EncodedLines:
    return EncodedLines.from_warehouse(open_tables(spark, data_dir))
