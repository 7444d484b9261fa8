"""Data quality checks and audits of the stored orders and the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderlake.analytics import feed_audits, order_audits
from orderlake.analytics.quality import check_orders
from orderlake.operators.keys import union_all
from orderlake.sources.dataset import Dataset
from orderlake.sources.scratch import materialize


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three data quality checks on the stored orders, with and without the backlog."""
    data = Dataset(spark, data_dir)
    backlog = feed_audits.backlog_orders(data.messages, data, "final_amount")
    with_backlog = union_all([data.orders, materialize(backlog)])
    return union_all(
        check_orders(orders).select(lit(stage).alias("stage"), "*")
        for stage, orders in (("stored", data.orders), ("loaded", with_backlog))
    )


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, dangling and unreferenced keys between the orders and each dimension."""
    return order_audits.foreign_key_audit(Dataset(spark, data_dir))


def pricing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored amounts that violate the pricing rules."""
    data = Dataset(spark, data_dir)
    return order_audits.pricing_audit(data.orders, data.products)


def milestone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shipping and delivery timestamps inconsistent with the order status or each other."""
    return order_audits.milestone_audit(Dataset(spark, data_dir).orders)


def reconcile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the health report, the category report and the daily aggregate."""
    return order_audits.reconcile_reports(Dataset(spark, data_dir))


def late_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, the late-arriving orders and revenue missed by a previous-day refresh."""
    return order_audits.late_order_gap(Dataset(spark, data_dir))


def field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation failures per message field, with their count and first occurrence."""
    return feed_audits.field_violations(Dataset(spark, data_dir).messages)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload keys that producers send but the loader ignores."""
    return feed_audits.schema_drift(Dataset(spark, data_dir).messages)


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps and duplicate deliveries per topic partition."""
    return feed_audits.offset_audit(Dataset(spark, data_dir).messages)


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order messages whose customer or product never arrives."""
    data = Dataset(spark, data_dir)
    return feed_audits.orphan_orders(data.messages, data)


def ignored_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report updates to stored orders that the first-write-wins load discards."""
    data = Dataset(spark, data_dir)
    return feed_audits.ignored_order_changes(data.messages, data.orders)


def message_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the streaming load outcome of all messages, per topic and day."""
    data = Dataset(spark, data_dir)
    return feed_audits.reconcile_messages(data.messages, data)
