"""Queries that train models on historical orders and apply them to later data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.models import forecast, segments, unusual_orders
from orderlake.models.delivery_time import delivery_time
from orderlake.models.recommendations import recommend
from orderlake.models.repeat_purchase import repeat_purchase
from orderlake.models.returns import return_risk
from orderlake.plans.common import HOLDOUT_START, SNAPSHOT_DATE
from orderlake.sources.dataset import Dataset
from orderlake.sources.scratch import create_scratch_folder


def return_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict the return probability of each order on or after the cutoff."""
    return return_risk(
        Dataset(spark, data_dir), cutoff, create_scratch_folder(spark, "model")
    ).rows


def delivery_time_model(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return predicted and actual days to delivery for each order on or after the cutoff."""
    return delivery_time(
        Dataset(spark, data_dir), cutoff, create_scratch_folder(spark, "model")
    ).rows


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict each existing buyer's probability of ordering within 60 days of the cutoff."""
    return repeat_purchase(
        Dataset(spark, data_dir), cutoff, create_scratch_folder(spark, "model")
    ).rows


def revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return forecast and actual revenue by category for the two weeks starting at the cutoff."""
    model_dir = create_scratch_folder(spark, "model")
    return forecast.revenue_forecast(Dataset(spark, data_dir), cutoff, model_dir).rows


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Recommend five products per customer, excluding those they bought before the cutoff."""
    return recommend(
        Dataset(spark, data_dir), cutoff, create_scratch_folder(spark, "model")
    ).rows


def customer_clusters(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value."""
    model_dir = create_scratch_folder(spark, "model")
    return segments.customer_clusters(Dataset(spark, data_dir), as_of, model_dir)


def unusual_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's anomaly score against its product and customer baselines."""
    return unusual_orders.unusual_order_scores(Dataset(spark, data_dir))
