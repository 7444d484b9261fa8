"""Measures shared by all sales reports.

Revenue and profit include cancelled and returned orders. Totals are additive, so orders can be
pre-aggregated per dimension id before a join and rolled up after it. The average is derived last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_first, expr

from orderlake.functions.money import mean_amount
from orderlake.schemas import MONEY_TOTAL

_TOTAL_SPECS = {
    "total_orders": ("count(*)", "bigint"),
    "total_revenue": ("sum(final_amount)", MONEY_TOTAL),
    "total_profit": ("sum(profit)", MONEY_TOTAL),
    "priced_orders": ("count(final_amount)", "bigint"),
    "cancelled_orders": ("sum(IF(order_status = 'CANCELLED', 1, 0))", "bigint"),
    "returned_orders": ("sum(IF(is_returned, 1, 0))", "bigint"),
    "delivered_orders": ("sum(IF(order_status = 'DELIVERED', 1, 0))", "bigint"),
}

TOTAL_INPUT_COLUMNS = ["final_amount", "profit", "order_status", "is_returned"]
TOTAL_TYPES = {name: dtype for name, (_, dtype) in _TOTAL_SPECS.items()}
VALUE_MEASURES = ["total_orders", "total_revenue", "total_profit", "avg_order_value"]
SALES_MEASURES = [*VALUE_MEASURES, "cancelled_orders", "returned_orders"]


def aggregate_order_totals(
    orders: DataFrame, *keys: Column | str, **extra: Column
) -> DataFrame:
    """Aggregate order totals by ``keys``. Totals that the caller does not select are pruned."""
    totals = [expr(f"{sql} AS {name}") for name, (sql, _) in _TOTAL_SPECS.items()]
    return orders.groupBy(*keys).agg(
        *totals, *[agg.alias(name) for name, agg in extra.items()]
    )


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that sum pre-aggregated totals."""
    return [
        expr(f"CAST(sum({name}) AS {dtype}) AS {name}")
        for name, dtype in TOTAL_TYPES.items()
    ]


def roll_up(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll totals up to the coarser grain given by ``keys``."""
    return totals.groupBy(*keys).agg(*rollup_aggregates())


def with_avg_order_value(totals: DataFrame, places: int = 2) -> DataFrame:
    """Add ``avg_order_value``, the mean over orders with a non-null amount."""
    mean = mean_amount(col("total_revenue"), col("priced_orders"), places)
    return totals.withColumn("avg_order_value", mean)


def sort_by_revenue(report: DataFrame, *tie_breakers: str) -> DataFrame:
    """Sort by revenue descending, with nulls first so that groups without amounts stand out."""
    return report.orderBy(desc_nulls_first("total_revenue"), *tie_breakers)
