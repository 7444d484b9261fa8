"""Short-term forecast of daily revenue per category.

A few large orders make revenue noisy, so it is decomposed into more stable components:

    recent orders per day  x  weekday seasonality factor  x  average order value

Weekday seasonality is estimated across all categories.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, explode, expr, lit, pmod

from orderlake.analytics.trends import category_orders
from orderlake.models.outcome import ModelResult, record_metrics
from orderlake.operators.totals import aggregate_order_totals
from orderlake.schemas import MONEY_TOTAL
from orderlake.sources.dataset import StarSchema
from orderlake.sources.scratch import materialize
from orderlake.sources.table import save_result

LEVEL_WINDOW_DAYS = 28
SEASONALITY_WINDOW_DAYS = 26 * 7
# Pseudocount added to every weekday, which keeps seasonality flat when data is sparse.
PRIOR_ORDERS = 50


def revenue_forecast(
    star: StarSchema, first_day: date, folder: str, days: int = 14
) -> ModelResult:
    """Forecast ``days`` days from ``first_day`` using earlier data, and compare with actuals."""
    daily_totals = materialize(
        aggregate_order_totals(category_orders(star), "category", "sale_date").select(
            "category",
            datediff("sale_date", lit(first_day)).alias("day"),
            col("total_orders").alias("orders"),
            col("total_revenue").alias("revenue"),
        )
    )

    def trailing_sum(window_days: int, column: str) -> str:
        return f"double(nvl(sum({column}) FILTER (WHERE day BETWEEN -{window_days} AND -1), 0))"

    agg_exprs = [
        "min(day) AS first_sale",
        f"{trailing_sum(LEVEL_WINDOW_DAYS, 'orders')} / {LEVEL_WINDOW_DAYS} AS orders_per_day",
        f"{trailing_sum(SEASONALITY_WINDOW_DAYS, 'revenue')} / greatest({trailing_sum(SEASONALITY_WINDOW_DAYS, 'orders')}, 1) AS value",
        f"{trailing_sum(LEVEL_WINDOW_DAYS, 'revenue')} / {LEVEL_WINDOW_DAYS} AS baseline_revenue",
        f"collect_list((day, revenue)) FILTER (WHERE day BETWEEN 0 AND {days - 1}) AS actuals",
    ]
    seasonality = lit(_compute_weekday_factors(daily_totals))[col("day") % 7]
    actual_revenue = expr("nvl(map_from_entries(actuals)[day], 0)").cast(MONEY_TOTAL)
    forecast = (
        daily_totals.groupBy("category")
        .agg(*map(expr, agg_exprs))
        .filter("first_sale < 0")
        .withColumn("day", explode(lit(list(range(days)))))
        .select(
            "category",
            date_add(lit(first_day), "day").alias("sale_date"),
            actual_revenue.alias("actual_revenue"),
            (expr("orders_per_day * greatest(value, 0)") * seasonality).alias(
                "forecast_revenue"
            ),
            "baseline_revenue",
        )
    )
    saved_forecast = save_result(forecast, folder, "forecast")
    metrics_df = saved_forecast.selectExpr(
        "sum(abs(actual_revenue - forecast_revenue)) AS absolute_error",
        "sum(abs(actual_revenue - baseline_revenue)) AS baseline_error",
    )
    return record_metrics(saved_forecast.drop("baseline_revenue"), metrics_df, folder)


def _compute_weekday_factors(daily_totals: DataFrame) -> list[float]:
    """Return seven seasonality factors with mean 1, starting at the first forecast weekday."""
    recent_totals = daily_totals.filter(
        col("day").between(-SEASONALITY_WINDOW_DAYS, -1)
    )
    order_counts = dict(
        recent_totals.groupBy(pmod("day", 7)).agg(F.sum("orders")).collect()
    )
    smoothed_counts = [
        order_counts.get(weekday, 0) + PRIOR_ORDERS for weekday in range(7)
    ]
    return [7 * count / sum(smoothed_counts) for count in smoothed_counts]
