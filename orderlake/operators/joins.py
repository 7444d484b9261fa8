"""Joins from orders to their dimensions.

Only the calendar is broadcast: it has one row per day regardless of data volume. Customers,
products and locations grow with the orders, so Spark picks their join strategy from size stats.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from orderlake.functions.times import is_in_dates
from orderlake.sources.dataset import StarSchema


def with_sale_date(
    orders: DataFrame, calendar: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``sale_date``, the calendar date of ``time_id``."""
    date_lookup = calendar.select("time_id", col("full_date").alias("sale_date"))
    return orders.join(broadcast(date_lookup), "time_id", how)


def with_product(
    orders: DataFrame, products: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    return orders.join(products.selectExpr("product_id", *columns), "product_id", how)


def with_customer(
    orders: DataFrame, customers: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    return orders.join(
        customers.selectExpr("customer_id", *columns), "customer_id", how
    )


def with_location(
    orders: DataFrame, locations: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    return orders.join(
        locations.selectExpr("location_id", *columns), "location_id", how
    )


def join_sales_dimensions(star: StarSchema) -> DataFrame:
    """Return the orders counted by the daily aggregate, with ``sale_date``, category and region."""
    orders = with_sale_date(star.orders, star.calendar)
    return with_product(
        with_location(orders, star.locations, "region"), star.products, "category"
    )


def filter_days(star: StarSchema, days: Collection[date]) -> StarSchema:
    """Filter orders to the given sale dates, using predicates that skip most files.

    The dates prune warehouse partitions and are resolved to literal ``time_id`` values, which skip
    row groups in other tables. Location ids are assigned in load order, so filtering on these
    orders' id range skips most of the locations table too.
    """
    calendar_rows = star.calendar.filter(is_in_dates("full_date", days)).collect()
    time_ids = ", ".join(str(row.time_id) for row in calendar_rows)
    orders = star.orders.filter(f"time_id IN ({time_ids or 'NULL'})")
    if "sale_day" in orders.columns:
        orders = orders.filter(is_in_dates("sale_day", days))
    min_id, max_id = orders.agg(F.min("location_id"), F.max("location_id")).first()
    locations = star.locations.filter(col("location_id").between(min_id, max_id))
    return star.replacing(orders=orders, locations=locations)
