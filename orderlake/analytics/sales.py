"""Sales reports and dashboard datasets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, lit

from orderlake.functions.calendar import is_weekend
from orderlake.operators.joins import (
    join_sales_dimensions,
    with_customer,
    with_location,
    with_product,
    with_sale_date,
)
from orderlake.operators.keys import union_all
from orderlake.operators.skew import hint_sort_merge_join
from orderlake.operators.totals import (
    SALES_MEASURES,
    VALUE_MEASURES,
    aggregate_order_totals,
    roll_up,
    sort_by_revenue,
    rollup_aggregates,
    with_avg_order_value,
)
from orderlake.schemas import DAILY_SALES
from orderlake.sources.dataset import StarSchema

DAILY_COLUMNS = [*DAILY_SALES.key, *SALES_MEASURES]

_CUSTOMER_COLUMNS = ["customer_uuid", "full_name", "age", "gender", "membership_tier"]
_PRODUCT_COLUMNS = ["product_uuid", "product_name", "category", "subcategory", "brand"]
_LOCATION_COLUMNS = ["city", "country", "region"]
_ORDER_COLUMNS = [
    "quantity",
    "unit_price",
    "total_amount",
    "discount_pct",
    "final_amount",
    "profit",
    "order_status",
    "payment_method",
    "delivery_days",
    "is_returned",
    "ordered_at",
    "shipped_at",
    "delivered_at",
]


def daily_totals(star: StarSchema) -> DataFrame:
    """Aggregate additive totals by sale date, category and region."""
    return aggregate_order_totals(join_sales_dimensions(star), *DAILY_SALES.key)


def daily_sales(star: StarSchema) -> DataFrame:
    """Aggregate sales by day, category and region for orders that match all three dimensions."""
    return with_avg_order_value(daily_totals(star)).select(DAILY_COLUMNS)


def product_group_totals(
    orders: DataFrame, products: DataFrame, *attributes: str
) -> DataFrame:
    """Return additive totals by product attribute, pre-aggregating per product before the join."""
    per_product = aggregate_order_totals(orders, "product_id")
    return roll_up(with_product(per_product, products, *attributes), *attributes)


def revenue_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return all-time sales by category, highest revenue first."""
    report = with_avg_order_value(product_group_totals(orders, products, "category"))
    return sort_by_revenue(report.select("category", *VALUE_MEASURES), "category")


def revenue_by_brand(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return all-time sales by category and brand, highest revenue first.

    The average order value has 16 decimal places.
    """
    keys = ["category", "brand"]
    report = with_avg_order_value(
        product_group_totals(orders, products, *keys), places=16
    ).selectExpr(
        *keys,
        *VALUE_MEASURES,
        "cancelled_orders AS cancelled",
        "returned_orders AS returned",
    )
    return sort_by_revenue(report, *keys)


def order_health(orders: DataFrame) -> DataFrame:
    """Return one row of all-time metrics, including orders with no matching dimension rows."""
    return with_avg_order_value(aggregate_order_totals(orders)).selectExpr(
        "total_orders",
        "total_revenue",
        "avg_order_value",
        "delivered_orders AS delivered",
        "cancelled_orders AS cancelled",
        "returned_orders AS returned",
    )


def orders_full(star: StarSchema) -> DataFrame:
    """Denormalize orders by left-joining all four dimensions. Unmatched keys get null attributes.

    Products are joined before customers: that join's output is sorted by product, and since each
    product has many orders, its repeated strings compress well in the next shuffle.
    """
    locations = hint_sort_merge_join(star.locations)
    joined = with_location(star.orders, locations, *_LOCATION_COLUMNS, how="left")
    joined = with_product(
        joined, hint_sort_merge_join(star.products), *_PRODUCT_COLUMNS, how="left"
    )
    joined = with_customer(
        joined, hint_sort_merge_join(star.customers), *_CUSTOMER_COLUMNS, how="left"
    )
    return with_sale_date(joined, star.calendar, "left").select(
        "order_uuid",
        "sale_date",
        is_weekend("sale_date").alias("is_weekend"),
        *_CUSTOMER_COLUMNS,
        *_PRODUCT_COLUMNS,
        *_LOCATION_COLUMNS,
        *_ORDER_COLUMNS,
    )


def customer_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return lifetime sales for each customer with at least one order."""
    time_aggs = {
        "first_ordered_at": F.min("ordered_at"),
        "last_ordered_at": F.max("ordered_at"),
    }
    attributes = ["customer_uuid", "full_name", "membership_tier", "country"]
    totals = with_avg_order_value(
        aggregate_order_totals(orders, "customer_id", **time_aggs)
    )
    return with_customer(totals, customers, *attributes).select(
        *attributes, *VALUE_MEASURES, *time_aggs
    )


def revenue_by_dimension(
    star: StarSchema, attributes: Sequence[str] = ("country", "brand", "category")
) -> DataFrame:
    """Aggregate revenue and profit by every subset of the given location and product attributes.

    The cube runs on totals pre-aggregated at the finest grain, so it expands groups, not orders.
    """
    joined = with_location(star.orders, star.locations, *_LOCATION_COLUMNS, how="left")
    joined = with_product(joined, star.products, *_PRODUCT_COLUMNS, how="left")
    grouping_flags = {f"by_{name}": grouping(name) == 0 for name in attributes}
    return (
        aggregate_order_totals(joined, *attributes)
        .cube(*attributes)
        .agg(
            *[flag.alias(name) for name, flag in grouping_flags.items()],
            *rollup_aggregates(),
        )
        .select(
            *grouping_flags,
            *attributes,
            "total_orders",
            "total_revenue",
            "total_profit",
        )
    )


def status_breakdown(orders: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and returns by status, with each status's share of all orders."""
    share = col("total_orders") / orders.agg(count("*")).scalar()
    return aggregate_order_totals(orders, "order_status").select(
        "order_status",
        "total_orders",
        "total_revenue",
        "returned_orders",
        share.alias("order_share"),
    )


def tier_segments(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate customers, buyers and sales by membership tier, including tiers without orders."""
    tiers = (
        customers.join(
            aggregate_order_totals(orders, "customer_id"), "customer_id", "left"
        )
        .fillna(0, "total_orders")
        .groupBy("membership_tier")
        .agg(
            count("*").alias("customers"),
            count_if(col("total_orders") > 0).alias("buyers"),
            *rollup_aggregates(),
        )
    )
    return with_avg_order_value(tiers).select(
        "membership_tier", "customers", "buyers", *VALUE_MEASURES
    )


def regional_performance(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate sales by delivery region. Orders without a location fall under a null region."""
    totals = aggregate_order_totals(
        with_location(orders, locations, "region", how="left"), "region"
    )
    return with_avg_order_value(totals).select("region", *SALES_MEASURES)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return union_all(
        df.select(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )
