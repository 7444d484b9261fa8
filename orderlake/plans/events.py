"""Queries that decode the message log or produce events from listings, drafts and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake import topics
from orderlake.jobs import publish
from orderlake.operators import producing
from orderlake.operators.decoding import (
    decode_distinct_events,
    decode_without_validation,
    with_payload,
)
from orderlake.sources.dataset import Dataset
from orderlake.sources.messages import MessageFolder
from orderlake.sources.scratch import create_scratch_folder


def decode_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid order messages into typed rows with their log positions."""
    return decode_distinct_events(Dataset(spark, data_dir).messages, topics.ORDERS)


def decode_customer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid customer messages into typed rows with their log positions."""
    return decode_distinct_events(Dataset(spark, data_dir).messages, topics.CUSTOMERS)


def decode_product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid product messages into typed rows with their log positions."""
    return decode_distinct_events(Dataset(spark, data_dir).messages, topics.PRODUCTS)


def decode_delivery_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid delivery messages into typed rows with their log positions."""
    return decode_distinct_events(Dataset(spark, data_dir).messages, topics.DELIVERIES)


def derive_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert catalogue listings to product records."""
    return producing.derive_products(Dataset(spark, data_dir).listings)


def publish_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish catalogue listings as product events and decode them from the sink."""
    dataset = Dataset(spark, data_dir)
    sink = _create_sink(spark)
    publish.publish_listings(
        dataset.listings, sink, create_scratch_folder(spark, "listings")
    )
    return decode_without_validation(sink.read(spark), topics.PRODUCTS)


def price_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price draft orders using each product's list price and cost."""
    dataset = Dataset(spark, data_dir)
    input_cols = [
        "order_uuid",
        "product_uuid",
        "quantity",
        "discount_pct",
        "unit_price",
    ]
    priced_df = producing.price_orders(dataset.drafts, dataset.products)
    return priced_df.select(*input_cols, "total_amount", "final_amount", "profit")


def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive shipping and delivery timestamps for draft orders based on their status."""
    orders_df = producing.with_order_milestones(Dataset(spark, data_dir).drafts)
    return orders_df.select(
        "order_uuid", "order_status", "ordered_at", "shipped_at", "delivered_at"
    )


def delivery_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish delivery events for draft orders and read them back without validation."""
    sink = _create_sink(spark)
    publish.publish_deliveries(Dataset(spark, data_dir).drafts, sink)
    return decode_without_validation(sink.read(spark), topics.DELIVERIES).drop(
        "msg_key"
    )


def publish_draft_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish draft orders as order events and decode them from the sink."""
    dataset = Dataset(spark, data_dir)
    sink = _create_sink(spark)
    publish.publish_drafts(
        dataset.drafts, dataset, sink, create_scratch_folder(spark, "drafts")
    )
    return decode_without_validation(sink.read(spark), topics.ORDERS)


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the warehouse as events, with each payload's field count, nulls and raw timestamp."""
    sink = _create_sink(spark)
    publish.publish_warehouse(Dataset(spark, data_dir), sink)
    return with_payload(sink.read(spark)).selectExpr(
        "topic",
        "string(msg_key) AS msg_key",
        "string(msg_value) AS msg_value",
        "size(payload) AS field_count",
        "size(payload) - size(array_compact(map_values(payload))) AS null_fields",
        "nvl(payload['ordered_at'], payload['created_at']) AS time_text",
    )


def _create_sink(spark: SparkSession) -> MessageFolder:
    return MessageFolder(create_scratch_folder(spark, "topics"))
