"""Demand analytics: payment mix, demographics, hourly sales and the monthly revenue bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, hour, lit, when

from orderlake.functions.calendar import day_of_week
from orderlake.functions.money import CENT, sum_or_zero
from orderlake.functions.times import day_of, month_of
from orderlake.operators.joins import with_customer, with_product, with_sale_date
from orderlake.operators.totals import (
    SALES_MEASURES,
    VALUE_MEASURES,
    aggregate_order_totals,
    rollup_aggregates,
    with_avg_order_value,
)
from orderlake.sources.dataset import StarSchema
from orderlake.sources.scratch import materialize

# Ages outside this range are data entry errors and are treated as unknown.
YOUNGEST, OLDEST = 13, 110


def payment_mix(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute sales, cancellations, returns and order share per month and payment method."""
    month = month_of("sale_date").alias("month_start")
    totals = aggregate_order_totals(
        with_sale_date(orders, calendar), month, "payment_method"
    )
    share = col("total_orders") / F.sum("total_orders").over(
        Window.partitionBy("month_start")
    )
    return with_avg_order_value(totals).select(
        "month_start", "payment_method", *SALES_MEASURES, share.alias("order_share")
    )


def buyer_demographics(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate buyers and sales by gender and 10-year age bucket (``age_from`` 30 is 30-39)."""
    age = col("age")
    age_from = when(age.between(YOUNGEST, OLDEST), age - age % 10).alias("age_from")
    segments = (
        with_customer(
            aggregate_order_totals(orders, "customer_id"), customers, "age", "gender"
        )
        .groupBy(age_from, "gender")
        .agg(count("*").alias("buyers"), *rollup_aggregates())
    )
    return with_avg_order_value(segments).select(
        "age_from", "gender", "buyers", *VALUE_MEASURES
    )


def weekly_rhythm(orders: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by day of week and hour of day for shift planning."""
    dated_orders = orders.filter("ordered_at IS NOT NULL").withColumn(
        "day", day_of("ordered_at")
    )
    group_cols = [
        day_of_week("day").alias("day_of_week"),
        hour("ordered_at").alias("hour"),
    ]
    return with_avg_order_value(
        aggregate_order_totals(dated_orders, *group_cols)
    ).select("day_of_week", "hour", *VALUE_MEASURES)


def revenue_bridge(star: StarSchema) -> DataFrame:
    """Decompose each category's month-over-month revenue change into four additive components.

    Products sold in only one of the two months count toward ``new_products`` or ``lost_products``.
    For the others, ``volume_effect`` is the change in units times the previous month's revenue per
    unit, rounded to cents (half away from zero). ``price_effect`` is the residual and includes
    discounts. Only orders with a non-null amount and a positive quantity are included.

    Each product-month row is also emitted as the next month's prior period, which aligns
    consecutive months without a self-join.
    """
    valid_orders = star.orders.filter("quantity > 0 AND final_amount IS NOT NULL")
    sales = with_sale_date(valid_orders, star.calendar)
    monthly_sales = sales.groupBy(
        "product_id", month_of("sale_date").alias("month")
    ).agg(
        F.sum("quantity").alias("units"), sum_or_zero("final_amount").alias("revenue")
    )
    stack_expr = "stack(2, month, true, add_months(month, 1), false) AS (month_start, is_current)"
    pivot_exprs = [
        f"max({measure}) FILTER (WHERE {condition}) AS {prefix}{measure}"
        for measure in ("units", "revenue")
        for prefix, condition in (("", "is_current"), ("old_", "NOT is_current"))
    ]
    month_pairs = (
        with_product(monthly_sales, star.products, "category")
        .selectExpr("*", stack_expr)
        .groupBy("product_id", "category", "month_start")
        .agg(*map(expr, pivot_exprs))
    )
    revenue_change = col("revenue") - col("old_revenue")
    tenths_of_cents = expr("old_revenue * 1000 * (units - old_units) div old_units")
    volume_effect = F.round(tenths_of_cents * lit(CENT / 10), 2)
    measures = {
        "previous_revenue": col("old_revenue"),
        "new_products": when(col("old_units").isNull(), col("revenue")),
        "lost_products": when(col("units").isNull(), -col("old_revenue")),
        "volume_effect": volume_effect,
        "price_effect": revenue_change - volume_effect,
        "total_revenue": col("revenue"),
    }
    sums = [sum_or_zero(measure).alias(name) for name, measure in measures.items()]
    bridge = materialize(
        month_pairs.groupBy("month_start", "category").agg(
            *sums, count("units").alias("sellers")
        )
    )
    last_month = bridge.filter("sellers > 0").agg(F.max("month_start")).scalar()
    return bridge.filter(col("month_start") <= last_month).drop("sellers")
