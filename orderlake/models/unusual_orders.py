"""Anomaly scores for orders, relative to their product and customer.

Each signal is compared with leave-one-out statistics for the same product or customer, so an
outlier cannot mask itself by inflating its own baseline. Small groups are shrunk towards the
global statistics. All statistics are additive, so hot keys are pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, sqrt

from orderlake.operators.joins import with_customer, with_product
from orderlake.sources.dataset import StarSchema
from orderlake.sources.scratch import materialize

# Weight of the global prior, as an equivalent number of orders in the group.
PRIOR_ORDERS = 10
# Floor the standard deviation at about 5%, or any deviation from a fixed price would be extreme.
MIN_STDDEV = 0.05

# Signal expressions per grouping key. asinh is a log-like transform defined for values <= 0 too.
SIGNALS = {
    "product_id": {
        "price": "asinh(unit_price) - asinh(list_price)",
        "quantity": "asinh(quantity)",
        "paid": "asinh(final_amount) - asinh(unit_price * quantity)",
        "cost": "asinh(final_amount - profit) - asinh(cost_price * quantity)",
    },
    "customer_id": {"spend": "asinh(final_amount)"},
}


def unusual_order_scores(star: StarSchema) -> DataFrame:
    """Return each order's z-score per signal, their root sum of squares, and the strongest signal.

    A signal with null inputs is null and does not contribute to the score.
    """
    signals = {name: sql for group in SIGNALS.values() for name, sql in group.items()}
    product_columns = ["product_uuid", "unit_price AS list_price", "cost_price"]
    orders = materialize(
        with_product(
            star.orders, star.products, *product_columns, how="left"
        ).selectExpr(
            "order_id",
            "order_uuid",
            "product_uuid",
            *SIGNALS,
            *[f"{sql} AS {name}" for name, sql in signals.items()],
        )
    )
    global_stats = orders.agg(*map(_sufficient_stats, signals)).first()
    product_stats = _compute_group_stats(orders, "product_id")
    customer_stats = with_customer(
        _compute_group_stats(orders, "customer_id"),
        star.customers,
        "customer_uuid",
        how="left",
    )
    scored = _with_z_scores(orders, product_stats, "product_id", global_stats)
    scored = _with_z_scores(scored, customer_stats, "customer_id", global_stats)

    magnitudes = ", ".join(
        f"named_struct('z', abs({name}_z), 'name', '{name}')" for name in signals
    )
    sum_of_squares = " + ".join(f"nvl({name}_z * {name}_z, 0)" for name in signals)
    return scored.selectExpr(
        "order_id",
        "order_uuid",
        "customer_uuid",
        "product_uuid",
        *[f"{name}_z" for name in signals],
        f"sqrt({sum_of_squares}) AS unusual_score",
        f"CASE WHEN {sum_of_squares} > 0 THEN greatest({magnitudes}).name END AS main_signal",
    )


def _compute_group_stats(orders: DataFrame, key: str) -> DataFrame:
    return orders.groupBy(key).agg(*map(_sufficient_stats, SIGNALS[key]))


def _with_z_scores(
    orders: DataFrame, stats: DataFrame, key: str, global_stats: Row
) -> DataFrame:
    """Add the z-scores within ``key``, so its statistics need not be shuffled in the next join.

    The statistics are materialized first so that Spark can split skewed join partitions.
    """
    z_scores = {
        f"{name}_z": _z_score(name, global_stats[f"{name}_sums"])
        for name in SIGNALS[key]
    }
    return orders.join(materialize(stats), key, "left").withColumns(z_scores)


def _sufficient_stats(name: str) -> Column:
    return expr(
        f"struct(count({name}) AS n, sum({name}) AS s, sum({name} * {name}) AS q) AS {name}_sums"
    )


def _z_score(name: str, global_stats: Row) -> Column:
    value = col(name)
    group_stats = col(f"{name}_sums")
    weight = coalesce(group_stats.n - 1, lit(0)) + PRIOR_ORDERS

    def smoothed_mean(leave_one_out_sum: Column, global_sum: float | None) -> Column:
        prior = PRIOR_ORDERS * (global_sum or 0) / max(global_stats.n, 1)
        return (coalesce(leave_one_out_sum, lit(0)) + prior) / weight

    mean = smoothed_mean(group_stats.s - value, global_stats.s)
    variance = (
        smoothed_mean(group_stats.q - value * value, global_stats.q) - mean * mean
    )
    return (value - mean) / sqrt(greatest(variance, lit(MIN_STDDEV**2)))
