"""Audits of stored orders for constraint violations and rows excluded from reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from orderlake.functions import money
from orderlake.functions.money import sum_or_zero
from orderlake.functions.times import day_of
from orderlake.operators.joins import (
    join_sales_dimensions,
    with_location,
    with_product,
    with_sale_date,
)
from orderlake.operators.keys import union_all
from orderlake.sources.dataset import StarSchema

_MILESTONE_PROBLEMS = {
    "missing_ship_time": "order_status IN ('SHIPPED', 'DELIVERED') AND shipped_at IS NULL",
    "unexpected_ship_time": "order_status = 'PLACED' AND shipped_at IS NOT NULL",
    "missing_delivery_time": "order_status = 'DELIVERED' AND delivered_at IS NULL",
    "unexpected_delivery_time": "NOT order_status <=> 'DELIVERED' AND delivered_at IS NOT NULL",
    "shipped_before_ordered": "shipped_at < ordered_at",
    "delivered_before_shipped": "delivered_at < shipped_at",
}

# Each order is assigned to the first bucket whose condition matches.
_REPORT_BUCKETS = {
    "no_product": "has_product IS NULL",
    "no_order_time": "sale_date IS NULL AND ordered_at IS NULL",
    "off_calendar": "sale_date IS NULL",
    "no_location": "has_location IS NULL",
    "aggregated": "true",
}


def foreign_key_audit(star: StarSchema) -> DataFrame:
    """Count null, dangling and matched references, and unused dimension rows, per foreign key."""
    dimensions = {
        "customer_id": star.customers,
        "product_id": star.products,
        "time_id": star.calendar,
        "location_id": star.locations,
    }
    return union_all(
        _audit_key(star.orders, table, key) for key, table in dimensions.items()
    )


def _audit_key(orders: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    fact_keys = orders.selectExpr(f"{key} AS id", "true AS is_order")
    dimension_keys = dimension.selectExpr(f"{key} AS id", "false AS is_order")
    key_counts = (
        fact_keys.union(dimension_keys)
        .groupBy("id")
        .agg(
            expr("count_if(is_order) AS orders"),
            expr("count_if(NOT is_order) AS members"),
        )
    )
    is_dangling = "id IS NOT NULL AND members = 0"
    return key_counts.selectExpr(
        f"'{key}' AS key_name",
        "nvl(sum(orders) FILTER (WHERE id IS NULL), 0) AS null_orders",
        f"nvl(sum(orders) FILTER (WHERE {is_dangling}), 0) AS dangling_orders",
        f"count_if({is_dangling}) AS dangling_ids",
        "nvl(sum(orders) FILTER (WHERE members > 0), 0) AS matched_orders",
        "nvl(sum(members), 0) AS dimension_rows",
        "count_if(orders = 0) AS unused_rows",
    )


def pricing_audit(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Find amounts that violate the pricing rules by recomputing each from its stored inputs.

    Allows a one-cent tolerance because producers round binary floating-point values.
    """
    quantity = col("quantity")
    expected = {
        "total_amount": money.total_amount(col("unit_price"), quantity),
        "final_amount": money.final_amount(col("total_amount"), col("discount_pct")),
        "profit": money.profit(col("final_amount"), col("cost_price"), quantity),
    }
    checks = [
        struct(
            lit(name).alias("amount_name"),
            col(name).alias("stored_value"),
            value.alias("expected_value"),
        )
        for name, value in expected.items()
    ]
    difference = col("stored_value") - col("expected_value")
    return (
        with_product(orders, products, "cost_price", how="left")
        .select("order_uuid", inline(array(*checks)))
        .withColumn("difference", difference.cast(money.WIDE_MONEY))
        .filter(F.abs("difference") > lit(money.CENT))
    )


def milestone_audit(orders: DataFrame) -> DataFrame:
    """Check order timestamps against the status and each other, returning one row per violation."""
    checks = [
        when(expr(condition), name) for name, condition in _MILESTONE_PROBLEMS.items()
    ]
    violation = explode(array(*checks)).alias("problem")
    return orders.select("order_uuid", violation, "order_status").filter(
        "problem IS NOT NULL"
    )


def reconcile_reports(star: StarSchema) -> DataFrame:
    """Reconcile report totals by bucketing orders by the first join that drops them.

    The health report includes all buckets, the category report excludes ``no_product``, and the
    daily aggregate includes only ``aggregated``.
    """
    orders = with_sale_date(star.orders, star.calendar, "left")
    orders = with_location(orders, star.locations, "true AS has_location", how="left")
    orders = with_product(orders, star.products, "true AS has_product", how="left")
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in _REPORT_BUCKETS.items()
    )
    all_buckets = orders.sparkSession.tvf.explode(lit(list(_REPORT_BUCKETS))).toDF(
        "bucket"
    )
    return (
        union_all([orders.withColumn("bucket", expr(f"CASE {cases} END")), all_buckets])
        .groupBy("bucket")
        .agg(
            count("order_id").alias("total_orders"),
            sum_or_zero("final_amount").alias("total_revenue"),
            sum_or_zero("profit").alias("total_profit"),
        )
    )


def late_order_gap(star: StarSchema) -> DataFrame:
    """Summarize late-arriving orders missed by each sale date's nightly refresh."""
    delay_days = datediff(day_of("ingested_at"), "sale_date")
    is_late = delay_days >= 1
    return (
        join_sales_dimensions(star)
        .groupBy("sale_date")
        .agg(
            count("*").alias("total_orders"),
            count_if(is_late).alias("missed_orders"),
            sum_or_zero("final_amount").alias("total_revenue"),
            sum_or_zero(when(is_late, col("final_amount"))).alias("missed_revenue"),
            F.max(when(is_late, delay_days)).alias("max_delay_days"),
        )
    )
