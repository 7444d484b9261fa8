"""Merge jobs that update existing rows, which the insert-only load never does.

Merges record which days of the daily aggregate they invalidate, for ``restate_revised_days``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, nvl, struct

from orderlake import topics
from orderlake.analytics.deliveries import UPDATE_ORDER, status_updates
from orderlake.functions.times import timestamp_literal
from orderlake.jobs.daily_sales import counted_days
from orderlake.operators.decoding import feed
from orderlake.operators.keys import (
    assign_surrogate_keys,
    last_per_key,
    skip_existing,
    union_all,
)
from orderlake.operators.skew import prefilter_by_batch_keys, with_group_aggregates
from orderlake.sources.scratch import materialize
from orderlake.sources.warehouse import Warehouse

_FOREIGN_KEYS = ["time_id", "product_id", "location_id"]
LOCATION_NATURAL_KEY = ["city", "state", "country", "region", "postal_code"]


def merge_delivery_status(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Update existing orders to their latest delivery status, rewriting only affected partitions.

    Returns the IDs and ``old_status`` of the changed orders, along with the applied update.
    """
    updates = status_updates(messages).select(
        "order_uuid", "status", "carrier", *UPDATE_ORDER
    )
    with warehouse.staging.change("delivery-status") as change:
        latest = change.stage(last_per_key(updates, "order_uuid", UPDATE_ORDER))
        existing = warehouse.orders.read().selectExpr(
            "order_id",
            "order_uuid",
            *_FOREIGN_KEYS,
            "sale_day",
            "order_status AS old_status",
        )
        candidates = prefilter_by_batch_keys(existing, latest, "order_uuid")
        changed = materialize(
            candidates.join(latest, "order_uuid").filter("NOT old_status <=> status")
        )
        if days := warehouse.orders.partitions_of(changed):
            warehouse.revise_days(change, counted_days(changed, warehouse.star()))
            orders = warehouse.orders.read_partitions(days)
            merged = orders.join(
                changed.select("order_id", "status"), "order_id", "left"
            )
            change.replace_partitions(
                warehouse.orders,
                merged.withColumn("order_status", nvl("status", "order_status")),
            )
    return changed


def upsert_latest_products(
    warehouse: Warehouse, messages: DataFrame, load_time: datetime
) -> DataFrame:
    """Upsert the latest message per product. Existing products keep their ID and ``created_at``.

    Returns the upserted rows, with an ``outcome`` of ``inserted`` or ``updated``.
    """
    attributes = struct(*topics.PRODUCTS.columns)
    with warehouse.staging.change("product-upsert") as change:
        existing = warehouse.products.read()
        latest = change.stage(
            last_per_key(feed(messages, topics.PRODUCTS), "product_uuid")
        )
        previous = existing.select(
            "product_uuid", "product_id", "created_at", attributes.alias("was")
        )
        updated = latest.join(previous, "product_uuid").filter(attributes != col("was"))
        inserted = assign_surrogate_keys(
            skip_existing(latest, existing, "product_uuid"),
            "product_uuid",
            product_id=warehouse.last_id(change, "product_id"),
        ).withColumn("created_at", timestamp_literal(load_time))
        upserted = materialize(
            union_all(
                warehouse.products.schema.conform(df, f"'{outcome}' AS outcome")
                for outcome, df in (("updated", updated), ("inserted", inserted))
            )
        )
        if not upserted.isEmpty():
            unchanged = skip_existing(existing, upserted, "product_id")
            products = warehouse.take_ids(change, union_all([unchanged, upserted]))
            change.replace(warehouse.products, products)
            change.append(
                warehouse.product_keys, upserted.filter("outcome = 'inserted'")
            )
        recategorized = change.stage(
            updated.filter("NOT category <=> was.category").select("product_id")
        )
        if change.measured(recategorized):
            orders = prefilter_by_batch_keys(
                warehouse.orders.read().select(_FOREIGN_KEYS),
                recategorized,
                "product_id",
            )
            affected_orders = change.stage(
                orders.join(recategorized, "product_id", "left_semi")
            )
            warehouse.revise_days(
                change, counted_days(affected_orders, warehouse.star())
            )
    return upserted


def conform_locations(warehouse: Warehouse) -> DataFrame:
    """Deduplicate locations by natural key, keeping the lowest ID, and remap orders to that ID.

    Returns the mapping from each original ``location_id`` to its canonical ``place_id``.
    """
    with warehouse.staging.change("conform-locations") as change:
        locations = materialize(
            with_group_aggregates(
                warehouse.locations.read(),
                LOCATION_NATURAL_KEY,
                "location_id",
                place_id=F.min("location_id"),
            )
        )
        id_mapping = locations.select("location_id", "place_id")
        duplicates = id_mapping.filter("location_id != place_id")
        if not duplicates.isEmpty():
            orders = warehouse.orders.read().join(duplicates, "location_id", "left")
            remapped = orders.withColumn(
                "location_id", coalesce("place_id", "location_id")
            )
            change.replace_partitions(warehouse.orders, remapped)
            change.replace(
                warehouse.locations,
                locations.filter("location_id = place_id"),
                last=True,
            )
    return id_mapping
