"""Customer features, clusters and segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.mining.scaling import fit_scales, standardize
from salesmart.plans.loading import staging
from salesmart.plans.mining import customers, segmentation
from salesmart.plans.mining.segmentation import (
    POINT,
    SCALES_TABLE,
    Z_SCORES,
    Segmentation,
)
from salesmart.queries.workspace import new_store, open_tables
from salesmart.schemas import ORDERS


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total spend, order line count, mean line amount and loyalty code."""
    features = customers.customer_features(
        customers.account_spending(open_tables(spark, data_dir))
    )
    return features.select("customer_id", *Z_SCORES)


def standardized_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the four customer features to z-scores using saved means and standard deviations."""
    features = _load_customer_features(spark, data_dir)
    model_store = new_store(spark, "models")
    model_store.replace({SCALES_TABLE: fit_scales(features, list(Z_SCORES))})
    scaler_stats = model_store.snapshot().read(SCALES_TABLE)
    return standardize(features, scaler_stats, Z_SCORES).select("customer_id", *POINT)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cluster and centroid distance using the saved k=3 model."""
    features = _load_customer_features(spark, data_dir)
    model_store = new_store(spark, "models")
    Segmentation.fit(features).save(model_store)
    assignments = Segmentation.load(model_store.snapshot()).assign(features)
    return assignments.select("customer_id", "cluster_id", "distance")


def customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three customer segments: size, spend, label and overall silhouette score."""
    features = _load_customer_features(spark, data_dir)
    scored_df = segmentation.rate_customers(Segmentation.fit(features), features)
    return segmentation.segment_profile(scored_df)


def customer_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's silhouette score, from -1 to 1."""
    features = _load_customer_features(spark, data_dir)
    scored_df = segmentation.rate_customers(Segmentation.fit(features), features)
    return scored_df.select("customer_id", "cluster_id", "silhouette")


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inertia of the best clustering for each k from 2 to 6."""
    model = Segmentation.fit(
        _load_customer_features(spark, data_dir), segmentation.ELBOW_RANGE
    )
    return segmentation.elbow_curve(model)


def clusters_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers using a separate model for each home country."""
    features = _load_customer_features(spark, data_dir, by=["country"])
    assignments = Segmentation.fit(features, by=["country"]).assign(features)
    return assignments.select(
        "country", "customer_id", "total_spent", "total_orders", "cluster_id"
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer segment changes under the saved model after adding the new order lines."""
    features = _load_customer_features(spark, data_dir)
    model_store = new_store(spark, "models")
    Segmentation.fit(features).save(model_store)
    raw_df = open_tables(spark, data_dir).read(ORDERS.table_name)
    new_lines = staging.valid_order_lines(
        raw_df, ["customer_id", "order_id", "sales_amount"]
    )
    return segmentation.migration(
        Segmentation.load(model_store.snapshot()), features, new_lines
    )


def _load_customer_features(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    return segmentation.clusterable(
        customers.account_spending(open_tables(spark, data_dir)), by
    )
