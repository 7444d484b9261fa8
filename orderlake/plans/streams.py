"""Queries that replay an input table through a streaming job and return the job's output table.

Each job is stopped and restarted from its checkpoint between micro-batches. Results do not depend
on the number of micro-batches.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr, length

from orderlake import schemas
from orderlake.jobs.daily_sales import refresh_days
from orderlake.operators.joins import (
    with_customer,
    with_location,
    with_product,
    with_sale_date,
)
from orderlake.plans.common import get_added_rows, copy_warehouse
from orderlake.sources.dataset import Dataset
from orderlake.sources.scratch import create_scratch_folder
from orderlake.streaming import deliveries, feeds, sales, sessions
from orderlake.streaming.ingest import Ingest
from orderlake.streaming.replay import Replay

BATCHES = 2


def stream_ingest(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Return the orders added by streaming ingestion, joined to their dimension attributes."""
    dataset = Dataset(spark, data_dir)
    warehouse = copy_warehouse(spark, dataset)
    Replay(dataset.messages, "sent_at").run(Ingest(warehouse), batches)

    star = warehouse.star()
    customer_cols = ["customer_uuid", "membership_tier"]
    product_cols = ["product_uuid", "category"]
    locations_df = get_added_rows(warehouse.locations, dataset.locations)
    df = with_location(
        get_added_rows(warehouse.orders, dataset.orders), locations_df, "region"
    )
    df = with_product(
        with_customer(df, star.customers, *customer_cols), star.products, *product_cols
    )
    fact_cols = ["ordered_at", "final_amount", "order_status", "is_returned"]
    return with_sale_date(df, star.calendar, "left").select(
        "order_uuid", *customer_cols, *product_cols, "region", "sale_date", *fact_cols
    )


def stream_late_orders(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Refresh the daily aggregate for every date with streamed orders, however late they arrive."""
    dataset = Dataset(spark, data_dir)
    warehouse = copy_warehouse(spark, dataset)
    Replay(dataset.messages, "sent_at").run(Ingest(warehouse), batches)

    star = warehouse.star()
    table = warehouse.daily_sales
    new_orders_df = with_sale_date(
        get_added_rows(warehouse.orders, dataset.orders), star.calendar
    )
    refresh_days(star, table, table.partitions_of(new_orders_df), datetime.now())
    return table.read().drop("agg_id", "computed_at")


def stream_rejects(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Return the log position, reason and size of each message rejected by streaming ingestion."""
    dataset = Dataset(spark, data_dir)
    warehouse = copy_warehouse(spark, dataset, schemas.CUSTOMERS, schemas.PRODUCTS)
    Replay(dataset.messages, "sent_at").run(
        Ingest(warehouse, store_orders=False), batches
    )
    return warehouse.rejected.read().selectExpr(
        *schemas.MESSAGES.key, "reason", "bigint(length(msg_value)) AS value_bytes"
    )


def stream_route_topics(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Archive raw messages and summarize the archive by topic and day."""
    job = feeds.Archive(spark, create_scratch_folder(spark, "stream"))
    Replay(Dataset(spark, data_dir).messages, "sent_at").run(job, batches)
    return (
        job.table.read()
        .withColumn("size", length("msg_value"))
        .groupBy("topic", "sent_date")
        .agg(
            count("*").alias("messages"),
            count_distinct("msg_key").alias("distinct_keys"),
            expr("count_if(size IS NULL) AS null_values"),
            expr("nvl(sum(size), 0) AS value_bytes"),
        )
    )


def stream_dedupe_orders(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Deduplicate new orders, keeping the first valid message for each."""
    dataset = Dataset(spark, data_dir)
    job = feeds.DedupeOrders(
        spark, create_scratch_folder(spark, "stream"), dataset.orders
    )
    Replay(dataset.messages, "sent_at").run(job, batches)
    return job.table.read()


def stream_feed_monitor(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Report message volume, malformed messages and late orders by topic and hour."""
    job = feeds.FeedMonitor(spark, create_scratch_folder(spark, "stream"))
    Replay(Dataset(spark, data_dir).messages, "sent_at").run(job, batches)
    return job.table.read().select(feeds.FEED_HOURS.columns)


def stream_daily_sales(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Build the daily aggregate incrementally as orders are ingested."""
    dataset = Dataset(spark, data_dir)
    job = sales.LiveDailySales(spark, create_scratch_folder(spark, "stream"), dataset)
    Replay(dataset.orders.select(*job.columns, "ingested_at"), "ingested_at").run(
        job, batches
    )
    return job.table.read().drop("agg_id", "computed_at")


def stream_sales_velocity(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Aggregate orders and revenue by category over a 24-hour sliding window of ingestion time."""
    dataset = Dataset(spark, data_dir)
    job = sales.SalesVelocity(spark, create_scratch_folder(spark, "stream"), dataset)
    Replay(dataset.orders.select(job.columns), "ingested_at").run(job, batches)
    return job.table.read().select(sales.SALES_VELOCITY.columns)


def stream_delivery_state(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Return the current delivery status of each order."""
    job = deliveries.DeliveryState(spark, create_scratch_folder(spark, "stream"))
    Replay(Dataset(spark, data_dir).messages, "sent_at").run(job, batches)
    return job.table.read().select(deliveries.DELIVERY_STATES.columns)


def stream_shipping_alerts(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Return orders with no shipping event within 48 hours."""
    job = deliveries.ShippingAlerts(spark, create_scratch_folder(spark, "stream"))
    Replay(Dataset(spark, data_dir).messages, "sent_at").run(job, batches)
    return job.table.read()


def stream_customer_sessions(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Sessionize each customer's shopping activity using a 30-minute inactivity gap."""
    job = sessions.CustomerSessions(spark, create_scratch_folder(spark, "stream"))
    Replay(Dataset(spark, data_dir).messages, "sent_at").run(job, batches)
    return job.table.read().select(sessions.SESSIONS.columns)
