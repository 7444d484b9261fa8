"""Producer-side transformations that build event records from listings and draft orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from orderlake.functions import money
from orderlake.functions.times import plus_days
from orderlake.operators.loading import UNKNOWN_CUSTOMER, UNKNOWN_PRODUCT
from orderlake.schemas import MONEY

AMOUNT_OVERFLOW = "amount_overflow"
DAYS_TO_SHIP = 1
_AMOUNTS = ["total_amount", "final_amount", "profit"]


def derive_products(listings: DataFrame) -> DataFrame:
    """Build product records from catalogue listings, deriving a display name and a cost price."""
    return listings.selectExpr(
        "product_uuid",
        "concat(brand, ' ', item_name) AS product_name",
        "category",
        "item_name AS subcategory",
        "brand",
        "unit_price",
        "CAST(round(unit_price * cost_ratio, 2) AS decimal(11,2)) AS cost_price",
        "listed_at AS created_at",
    )


def price_orders(drafts: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product id, prices, total and final amounts and profit; null for unknown products."""
    prices = products.select("product_uuid", "product_id", "unit_price", "cost_price")
    quantity = col("quantity")
    total = money.total_amount(col("unit_price"), quantity)
    final = money.final_amount(total, col("discount_pct"))
    profit = money.profit(final, col("cost_price"), quantity)
    return drafts.join(prices, "product_uuid", "left").withColumns(
        {"total_amount": total, "final_amount": final, "profit": profit}
    )


def with_order_milestones(drafts: DataFrame) -> DataFrame:
    """Add ``shipped_at`` (null if ``PLACED``) and ``delivered_at`` (null unless ``DELIVERED``)."""
    status = col("order_status")
    shipped_at = when(
        ~status.eqNullSafe("PLACED"), plus_days("ordered_at", lit(DAYS_TO_SHIP))
    )
    delivered_at = when(
        status == "DELIVERED", plus_days("shipped_at", col("transit_days"))
    )
    return drafts.withColumn("shipped_at", shipped_at).withColumn(
        "delivered_at", delivered_at
    )


def build_delivery_events(drafts: DataFrame) -> DataFrame:
    """Build deduplicated delivery events from draft orders."""
    return drafts.selectExpr(
        "delivery_uuid",
        "order_uuid",
        "order_status AS status",
        "carrier",
        "upper(tracking_no) AS tracking_no",
        "updated_at",
    ).distinct()


def enrich_drafts(
    drafts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Deduplicate drafts, add all order event fields, and set ``reason`` on invalid ones."""
    locations = customers.select("customer_uuid", "customer_id", "city", "country")
    priced = price_orders(drafts.distinct(), products).join(
        locations, "customer_uuid", "left"
    )
    overflow = " OR ".join(
        f"NOT (try_cast({name} AS {MONEY}) <=> {name})" for name in _AMOUNTS
    )
    reason = (
        when(col("customer_id").isNull(), UNKNOWN_CUSTOMER)
        .when(col("product_id").isNull(), UNKNOWN_PRODUCT)
        .when(expr(overflow), AMOUNT_OVERFLOW)
    )
    return with_order_milestones(priced).withColumn("reason", reason)
