"""Publish events for new orders and listings, or replay the warehouse as events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake import topics
from orderlake.operators import producing
from orderlake.operators.decoding import first_invalid_field_sql
from orderlake.operators.encoding import encode_events
from orderlake.operators.joins import with_customer, with_location, with_product
from orderlake.operators.keys import union_all
from orderlake.sources.dataset import StarSchema
from orderlake.sources.messages import MessageLog
from orderlake.sources.scratch import materialize
from orderlake.sources.table import save_result


def publish_warehouse(star: StarSchema, sink: MessageLog) -> None:
    """Publish all customers and products, then all orders, so consumers can resolve references."""
    dimensions = {topics.CUSTOMERS: star.customers, topics.PRODUCTS: star.products}
    sink.publish(
        union_all(
            encode_events(df, topic, "created_at") for topic, df in dimensions.items()
        )
    )
    orders = with_location(
        star.orders, star.locations, "region", "city", "country", how="left"
    )
    orders = with_customer(orders, star.customers, "customer_uuid", how="left")
    orders = with_product(orders, star.products, "product_uuid", how="left")
    sink.publish(encode_events(orders, topics.ORDERS))


def publish_listings(listings: DataFrame, sink: MessageLog, folder: str) -> DataFrame:
    """Publish catalogue listings as product events.

    Products that would fail validation on load (e.g. the name is too long) are written to
    ``rejected_listings`` under ``folder`` with a rejection reason, and returned.
    """
    reason_expr = f"'bad_' || {first_invalid_field_sql(topics.PRODUCTS)} AS reason"
    products = producing.derive_products(listings).selectExpr("*", reason_expr)
    sink.publish(
        encode_events(products.filter("reason IS NULL"), topics.PRODUCTS, "created_at")
    )
    return save_result(
        products.filter("reason IS NOT NULL"), folder, "rejected_listings"
    )


def publish_deliveries(drafts: DataFrame, sink: MessageLog) -> None:
    """Publish delivery booking events for draft orders."""
    sink.publish(
        encode_events(producing.build_delivery_events(drafts), topics.DELIVERIES)
    )


def publish_drafts(
    drafts: DataFrame, star: StarSchema, sink: MessageLog, folder: str
) -> DataFrame:
    """Price draft orders and publish their order and delivery events.

    Drafts with an unknown customer or product, or an amount too large for an order, are written
    to ``rejected_drafts`` under ``folder`` with a rejection reason, and returned.
    """
    enriched_df = materialize(
        producing.enrich_drafts(drafts, star.customers, star.products)
    )
    valid_df = enriched_df.filter("reason IS NULL")
    sink.publish(encode_events(valid_df, topics.ORDERS))
    publish_deliveries(valid_df, sink)
    rejected_df = enriched_df.filter("reason IS NOT NULL").select(
        *drafts.columns, "reason"
    )
    return save_result(rejected_df, folder, "rejected_drafts")
