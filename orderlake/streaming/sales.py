"""Incremental sales aggregates over the loaded-order stream, using order values as of load time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, window

from orderlake.functions.money import sum_or_zero
from orderlake.functions.times import is_in_dates, month_of
from orderlake.jobs.daily_sales import stamped
from orderlake.operators.joins import with_location, with_product, with_sale_date
from orderlake.operators.keys import union_all
from orderlake.operators.skew import prefilter_by_batch_keys
from orderlake.operators.totals import (
    TOTAL_TYPES,
    TOTAL_INPUT_COLUMNS,
    aggregate_order_totals,
    roll_up,
    with_avg_order_value,
)
from orderlake.schemas import DAILY_SALES, MONEY_TOTAL, TIMESTAMP, Schema
from orderlake.sources.dataset import StarSchema
from orderlake.sources.staging import ChangeSet
from orderlake.sources.table import Table
from orderlake.sources.warehouse import daily_sales_table
from orderlake.streaming.job import StreamJob

# The rounded average is not additive, so its additive components are stored in a separate table.
RUNNING_TOTALS = Schema(
    "daily_sales_totals",
    DAILY_SALES.key,
    sale_date="date",
    category="string",
    region="string",
    **TOTAL_TYPES,
    sale_month="date",
)

SALES_VELOCITY = Schema(
    "sales_velocity",
    ["window_start", "category"],
    window_start=TIMESTAMP,
    category="string",
    total_orders="bigint",
    total_revenue=MONEY_TOTAL,
    cancelled_orders="bigint",
)


class LiveDailySales(StreamJob):
    """Adds each batch of orders to the daily aggregate by sale date, however late they arrive.

    Earlier orders are never reread, and only the dates in the batch are rewritten. Dimensions
    are reloaded for every batch and filtered to its id range. Orders that already have a
    ``region``, such as the warehouse's ``loaded_orders``, skip the location join.
    """

    name = "daily-sales"
    columns = ["time_id", "product_id", "location_id", *TOTAL_INPUT_COLUMNS]

    def __init__(self, spark: SparkSession, folder: str, dimensions: StarSchema):
        self.table = daily_sales_table(spark, folder)
        self._totals = Table(
            spark, folder, RUNNING_TOTALS, "sale_month", small_partitions=True
        )
        self._dimensions = dimensions
        super().__init__(spark, folder, self.table, self._totals)

    def prepare(self, stream: DataFrame) -> DataFrame:
        orders_with_location = stream.filter("location_id IS NOT NULL")
        return orders_with_location.select(
            *self.columns, *{"region"}.intersection(stream.columns)
        )

    def process(self, batch: DataFrame, change: ChangeSet) -> None:
        batch_totals = change.stage(self._batch_totals(change.stage(batch), change))
        sale_dates = self.table.partitions_of(batch_totals)
        stored_totals = self._totals.read_partitions(
            {day.replace(day=1) for day in sale_dates}
        )
        totals = roll_up(union_all([batch_totals, stored_totals]), *DAILY_SALES.key)
        totals = change.stage(totals.withColumn("sale_month", month_of("sale_date")))
        change.replace_partitions(self._totals, totals)
        updated_sales = with_avg_order_value(
            totals.filter(is_in_dates("sale_date", sale_dates))
        )
        change.replace_partitions(self.table, stamped(updated_sales, datetime.now()))

    def _batch_totals(self, orders: DataFrame, change: ChangeSet) -> DataFrame:
        star = self._dimensions.afresh()
        if "region" not in orders.columns:
            locations = prefilter_by_batch_keys(star.locations, orders, "location_id")
            orders = with_location(orders, locations, "region")
        dated_orders = with_sale_date(orders, star.calendar)
        product_totals = change.stage(
            aggregate_order_totals(dated_orders, "sale_date", "region", "product_id")
        )
        return roll_up(_with_category(product_totals, star), *DAILY_SALES.key)


class SalesVelocity(StreamJob):
    """Aggregates orders and revenue per category in 24-hour load-time windows sliding by six hours.

    Each batch is pre-aggregated by six-hour slot and product, then joined to products and merged
    into the stored windows. Open windows are written too. There is no watermark, so late orders
    are never dropped.
    """

    name = "sales-velocity"
    columns = ["product_id", "final_amount", "order_status", "ingested_at"]

    def __init__(self, spark: SparkSession, folder: str, dimensions: StarSchema):
        schema = SALES_VELOCITY.plus(start_month="date")
        self.table = Table(spark, folder, schema, "start_month", small_partitions=True)
        self._dimensions = dimensions
        super().__init__(spark, folder, self.table)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("ingested_at IS NOT NULL").select(
            window("ingested_at", "6 hours").start.alias("slot"),
            "product_id",
            lit(1).alias("total_orders"),
            col("final_amount").alias("total_revenue"),
            expr("int(order_status <=> 'CANCELLED') AS cancelled_orders"),
        )

    def process(self, batch: DataFrame, change: ChangeSet) -> None:
        product_totals = change.stage(_aggregate_velocity(batch, "slot", "product_id"))
        enriched = _with_category(product_totals, self._dimensions.afresh())
        slot_totals = _aggregate_velocity(enriched, "slot", "category")
        windows = slot_totals.withColumn(
            "window_start", window("slot", "24 hours", "6 hours").start
        )
        batch_totals = change.stage(
            windows.withColumn("start_month", month_of("window_start"))
        )
        stored_totals = self.table.read_partitions(
            self.table.partitions_of(batch_totals)
        )
        totals = _aggregate_velocity(
            union_all([batch_totals, stored_totals]), *SALES_VELOCITY.key, "start_month"
        )
        change.replace_partitions(self.table, totals)


def _with_category(totals: DataFrame, star: StarSchema) -> DataFrame:
    return with_product(
        totals, prefilter_by_batch_keys(star.products, totals, "product_id"), "category"
    )


def _aggregate_velocity(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("total_orders").alias("total_orders"),
        sum_or_zero("total_revenue").alias("total_revenue"),
        F.sum("cancelled_orders").alias("cancelled_orders"),
    )
