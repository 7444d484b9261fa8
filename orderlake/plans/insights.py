"""Analytics queries for customers, products, trends and deliveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.analytics import (
    customers,
    deliveries,
    demand,
    estimates,
    products,
    trends,
)
from orderlake.plans.common import SNAPSHOT_DATE
from orderlake.sources.csv_files import read_extract, write_extract
from orderlake.sources.dataset import Dataset
from orderlake.sources.scratch import create_scratch_folder
from orderlake.sources.table import save_result


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    dataset = Dataset(spark, data_dir)
    return customers.customer_rfm(dataset.orders, dataset.customers, as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first purchase month."""
    dataset = Dataset(spark, data_dir)
    return customers.cohort_retention(
        dataset.orders, dataset.customers, dataset.calendar
    )


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders chronologically, with time gaps and cumulative spend."""
    return customers.customer_order_sequence(Dataset(spark, data_dir).orders)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history table of customer tier and address changes."""
    dataset = Dataset(spark, data_dir)
    history_df = customers.customer_history(dataset.messages, dataset.customers)
    return save_result(
        history_df, create_scratch_folder(spark, "history"), "customer_history"
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that belong to the same person (identity resolution)."""
    return customers.customer_identity_groups(Dataset(spark, data_dir).customers)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each category and month."""
    return products.top_products(Dataset(spark, data_dir))


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes."""
    dataset = Dataset(spark, data_dir)
    return products.product_abc(dataset.orders, dataset.products)


def discount_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, margin and returns by category and discount level."""
    dataset = Dataset(spark, data_dir)
    return products.discount_margins(dataset.orders, dataset.products)


def brand_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brands purchased by the same customer on the same day."""
    return products.brand_affinity(Dataset(spark, data_dir))


def orders_at_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each incoming order's price with the list price as of its send time."""
    dataset = Dataset(spark, data_dir)
    return products.orders_at_list_price(dataset.messages, dataset.products)


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, cancellations, returns and order share by payment method and month."""
    dataset = Dataset(spark, data_dir)
    return demand.payment_mix(dataset.orders, dataset.calendar)


def buyer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buyers and sales by gender and ten-year age band."""
    dataset = Dataset(spark, data_dir)
    return demand.buyer_demographics(dataset.orders, dataset.customers)


def weekly_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by day of week and hour of day."""
    return demand.weekly_rhythm(Dataset(spark, data_dir).orders)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's monthly revenue change into assortment, volume and price effects."""
    return demand.revenue_bridge(Dataset(spark, data_dir))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up category sales by week, month, quarter and year, with growth."""
    return trends.calendar_rollup(Dataset(spark, data_dir))


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue by category and region, with rolling and year-to-date totals."""
    return trends.rolling_revenue(Dataset(spark, data_dir))


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in daily category revenue against a trailing four-week baseline."""
    return trends.revenue_anomalies(Dataset(spark, data_dir))


def delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact delivery-time percentiles and overdue orders by month and region."""
    dataset = Dataset(spark, data_dir)
    return deliveries.delivery_times(dataset.orders, dataset.locations)


def orders_in_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders in transit at the end of each day, by region."""
    return deliveries.orders_in_transit(Dataset(spark, data_dir))


def carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate parcel counts and transit times by carrier."""
    return deliveries.carrier_performance(Dataset(spark, data_dir).messages)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by category and week, month or year from stored daily sketches."""
    sketch_df = estimates.daily_buyer_sketches(Dataset(spark, data_dir))
    stored_df = save_result(
        sketch_df, create_scratch_folder(spark, "sketches"), "daily_buyer_sketches"
    )
    return estimates.distinct_buyers(stored_df)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value by category and region."""
    return estimates.order_value_quantiles(Dataset(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least 1% of their category's orders."""
    dataset = Dataset(spark, data_dir)
    return products.best_sellers(dataset.orders, dataset.products)


def profile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and distinct counts for each order column by load month."""
    return estimates.profile_orders(Dataset(spark, data_dir).orders)


def sample_orders_extract(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Write a weighted, reproducible stratified sample of orders to CSV and read it back."""
    sample_df = estimates.stratified_sample(Dataset(spark, data_dir), seed)
    path = write_extract(
        sample_df, create_scratch_folder(spark, "sample"), "Orders_Sample"
    )
    return read_extract(spark, path, sample_df.schema)
