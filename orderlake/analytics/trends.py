"""Revenue time series.

Orders are pre-aggregated by day, so each window partition has at most one row per calendar day,
regardless of how many orders a category has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    lag,
    lead,
    sequence,
    stddev_samp,
    try_divide,
    unix_date,
    when,
    year,
)

from orderlake.functions.calendar import explode_periods
from orderlake.functions.money import sum_or_zero
from orderlake.operators.joins import (
    join_sales_dimensions,
    with_product,
    with_sale_date,
)
from orderlake.operators.totals import aggregate_order_totals
from orderlake.schemas import MONEY_TOTAL
from orderlake.sources.dataset import StarSchema
from orderlake.sources.scratch import materialize

GRAINS = ("week", "month", "quarter", "year")


def category_orders(star: StarSchema) -> DataFrame:
    """Add the sale date and product category to orders, dropping unmatched orders."""
    return with_product(
        with_sale_date(star.orders, star.calendar), star.products, "category"
    )


def daily_revenue(orders: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    revenue = sum_or_zero("final_amount").alias("day_revenue")
    return orders.groupBy(*series_keys, "sale_date").agg(revenue)


def fill_missing_days(
    daily: DataFrame, series_keys: Sequence[str], end_date: Column
) -> DataFrame:
    """Fill missing days with zero revenue, from each series' first date through ``end_date``."""
    next_sale_date = lead("sale_date").over(
        Window.partitionBy(*series_keys).orderBy("sale_date")
    )
    return (
        daily.withColumn("until", coalesce(date_sub(next_sale_date, 1), end_date))
        .withColumn(
            "day", explode(sequence(unix_date("sale_date"), unix_date("until")))
        )
        .selectExpr(
            *series_keys,
            "date_from_unix_date(day) AS sale_date",
            "IF(day = unix_date(sale_date), day_revenue, 0) AS day_revenue",
        )
    )


def _gap_filled_revenue(orders: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    daily = materialize(daily_revenue(orders, series_keys))
    return fill_missing_days(daily, series_keys, daily.agg(F.max("sale_date")).scalar())


def calendar_rollup(star: StarSchema) -> DataFrame:
    """Roll up category sales by week, month, quarter and year, with period-over-period growth."""
    periods = (
        aggregate_order_totals(category_orders(star), "sale_date", "category")
        .select("*", explode_periods("sale_date", GRAINS))
        .groupBy("grain", "period_start", "category")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            sum_or_zero("total_revenue").alias("total_revenue"),
            sum_or_zero("total_profit").alias("total_profit"),
        )
    )
    window = Window.partitionBy("grain", "category").orderBy("period_start")
    is_consecutive = lag("period_start").over(window) == expr(
        "trunc(period_start - 1, grain)"
    )
    growth = (
        "try_divide(double(total_revenue - previous_revenue), double(previous_revenue))"
    )
    return periods.withColumn(
        "previous_revenue", when(is_consecutive, lag("total_revenue").over(window))
    ).withColumn("growth", expr(growth))


def rolling_revenue(star: StarSchema) -> DataFrame:
    """Return gap-filled daily revenue by category and region, with 7-day, 28-day and YTD sums."""
    series_keys = ["category", "region"]
    daily_window = Window.partitionBy(*series_keys).orderBy("sale_date")
    windows = {
        "revenue_7d": daily_window.rowsBetween(-6, 0),
        "revenue_28d": daily_window.rowsBetween(-27, 0),
        "revenue_ytd": Window.partitionBy(*series_keys, year("sale_date")).orderBy(
            "sale_date"
        ),
    }
    return _gap_filled_revenue(join_sales_dimensions(star), series_keys).withColumns(
        {
            name: F.sum("day_revenue").over(spec).cast(MONEY_TOTAL)
            for name, spec in windows.items()
        }
    )


def revenue_anomalies(
    star: StarSchema, baseline_days: int = 28, z_threshold: float = 3.0
) -> DataFrame:
    """Return days when a category's revenue is a z-score outlier against its trailing baseline."""
    window = (
        Window.partitionBy("category")
        .orderBy("sale_date")
        .rowsBetween(-baseline_days, -1)
    )
    revenue = col("day_revenue").cast("double")
    is_complete = count("*").over(window) == baseline_days
    has_variance = F.min("day_revenue").over(window) < F.max("day_revenue").over(window)
    z_score = try_divide(revenue - col("baseline_mean"), col("baseline_stddev"))
    return (
        _gap_filled_revenue(category_orders(star), ["category"])
        .withColumns(
            {
                "baseline_mean": avg(revenue).over(window),
                "baseline_stddev": when(
                    is_complete & has_variance, stddev_samp(revenue).over(window)
                ),
            }
        )
        .withColumn("z_score", z_score)
        .filter(F.abs("z_score") > z_threshold)
    )
