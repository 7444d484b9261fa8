"""Streaming jobs that track each order's delivery status and alert on missing shipping updates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct

from orderlake import topics
from orderlake.analytics.deliveries import UPDATE_ORDER, status_updates, time_if_status
from orderlake.functions.times import day_of, timestamp_literal, time_bucket
from orderlake.operators.decoding import feed
from orderlake.operators.keys import skip_existing, union_all
from orderlake.schemas import MONEY, TIMESTAMP, Schema
from orderlake.sources.staging import ChangeSet
from orderlake.sources.table import Table
from orderlake.sources.versioned import VersionedTable
from orderlake.streaming.arrivals import (
    BATCH_TIME,
    deduplicate_order_stream,
    with_batch_time,
)
from orderlake.streaming.job import StreamJob

DELIVERY_STATES = Schema(
    "delivery_states",
    ["order_uuid"],
    order_uuid="string",
    status="string",
    carrier="string",
    tracking_no="string",
    updated_at=TIMESTAMP,
    first_shipped_at=TIMESTAMP,
    first_delivered_at=TIMESTAMP,
)

SHIPPING_ALERTS = Schema(
    "shipping_alerts",
    ["order_uuid"],
    order_uuid="string",
    customer_uuid="string",
    final_amount=MONEY,
    sent_at=TIMESTAMP,
    deadline=TIMESTAMP,
)
_WATCHED_ORDERS = Schema(
    "watched_orders", ["order_uuid"], **SHIPPING_ALERTS.types, due_date="date"
)
_SHIPPING_UPDATES = Schema(
    "shipping_news",
    ["order_uuid", "first_at", "last_at"],
    order_uuid="string",
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    news_date="date",
)
_ALERT_CLOCK = Schema("alert_clock", ["clock"], clock=TIMESTAMP)

SHIPPING_UPDATE_STATUSES = ("SHIPPED", "DELIVERED", "CANCELLED")


class DeliveryState(StreamJob):
    """Tracks each order's latest delivery update and when it was first shipped and delivered.

    The streaming aggregation has no watermark, so late updates are never dropped. Each batch
    appends the states it changed, partitioned by the date the order was first seen.
    """

    name = "delivery-state"

    def __init__(self, spark: SparkSession, folder: str):
        schema = DELIVERY_STATES.plus(first_heard="date")
        self.table = VersionedTable(spark, folder, schema, "first_heard")
        super().__init__(spark, folder, self.table.log)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        states = (
            with_batch_time(status_updates(stream_df))
            .groupBy("order_uuid")
            .agg(
                F.max(struct(*UPDATE_ORDER, "status", "carrier", "tracking_no")).alias(
                    "newest"
                ),
                F.min(time_if_status("SHIPPED")).alias("first_shipped_at"),
                F.min(time_if_status("DELIVERED")).alias("first_delivered_at"),
                min_by(day_of("sent_at"), struct(BATCH_TIME, "sent_at")).alias(
                    "first_heard"
                ),
            )
        )
        return self.table.schema.conform(states.select("*", "newest.*"))

    def process(self, batch_df: DataFrame, change: ChangeSet) -> None:
        self.table.update(change, batch_df)


class ShippingAlerts(StreamJob):
    """Emits one alert for each order that has no shipping update by its deadline.

    The event-time clock is the latest send time across all topics. Each batch checks the orders
    whose deadline has just passed for updates between ``lookback`` before the order and its
    deadline. Deduplication state never expires, so resending an order does not reset its timeout.
    """

    name = "shipping-alerts"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeout: timedelta = timedelta(hours=48),
        lookback: timedelta = timedelta(hours=1),
    ):
        self.table = Table(spark, folder, SHIPPING_ALERTS)
        self._watched = Table(spark, folder, _WATCHED_ORDERS, "due_date")
        self._news = Table(spark, folder, _SHIPPING_UPDATES, "news_date")
        self._clock = Table(spark, folder, _ALERT_CLOCK)
        self._wait, self._lead = timeout, lookback
        super().__init__(
            spark, folder, self.table, self._watched, self._news, self._clock
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Union new orders (``deadline``), updates (``news_at``) and event times (``clock``)."""
        orders = (
            deduplicate_order_stream(
                stream_df, "customer_uuid", "final_amount", "order_status"
            )
            .filter("NOT order_status <=> 'CANCELLED'")
            .withColumn("deadline", col("sent_at") + lit(self._wait))
        )
        updates = feed(stream_df, topics.DELIVERIES).filter(
            col("status").isin(*SHIPPING_UPDATE_STATUSES)
        )
        return union_all(
            [
                SHIPPING_ALERTS.conform(orders),
                updates.selectExpr("order_uuid", "sent_at AS news_at"),
                stream_df.selectExpr("sent_at AS clock"),
            ]
        )

    def process(self, batch_df: DataFrame, change: ChangeSet) -> None:
        batch_df = change.stage(batch_df)
        event_times = union_all(
            [batch_df, self._clock.read().selectExpr("clock", "clock AS was")]
        )
        previous_clock, current_clock, min_deadline = event_times.selectExpr(
            "nvl(max(was), min(clock))", "max(clock)", "min(deadline)"
        ).first()
        if current_clock is None:
            return
        orders = batch_df.filter("deadline IS NOT NULL").select(SHIPPING_ALERTS.columns)
        updates = change.stage(self._condensed(batch_df.filter("news_at IS NOT NULL")))

        pending_orders = self._watched.read_since(previous_clock.date()).filter(
            col("deadline") >= timestamp_literal(previous_clock)
        )
        due_orders = union_all([orders, pending_orders]).filter(
            col("deadline") < timestamp_literal(current_clock)
        )
        scan_start = (
            min(previous_clock, min_deadline or previous_clock)
            - self._wait
            - self._lead
        )
        time_range = col("sent_at") - lit(self._lead), col("deadline")
        on_time_updates = (
            union_all([updates, self._news.read_since(scan_start.date())])
            .join(due_orders, "order_uuid")
            .filter(
                col("first_at").between(*time_range)
                | col("last_at").between(*time_range)
            )
        )
        change.append(
            self.table, skip_existing(due_orders, on_time_updates, "order_uuid")
        )

        new_pending_orders = orders.filter(
            col("deadline") >= timestamp_literal(current_clock)
        )
        change.append(
            self._watched, new_pending_orders.withColumn("due_date", day_of("deadline"))
        )
        change.append(self._news, updates)
        change.replace(self._clock, event_times.agg(F.max("clock").alias("clock")))

    def _condensed(self, updates: DataFrame) -> DataFrame:
        """Aggregate updates to the first and last timestamp per order and time bucket.

        Buckets are as long as an order's update window (timeout plus lookback), so a window that
        contains any update from a bucket also contains its first or last. An order with many
        updates therefore contributes only a few rows to the join.
        """
        return (
            updates.groupBy(
                "order_uuid", time_bucket("news_at", self._wait + self._lead)
            )
            .agg(F.min("news_at").alias("first_at"), F.max("news_at").alias("last_at"))
            .select(
                "order_uuid",
                "first_at",
                "last_at",
                day_of("last_at").alias("news_date"),
            )
        )
