"""Approximate analytics using bounded-size sketches and stratified sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from orderlake import schemas
from orderlake.analytics.trends import category_orders
from orderlake.functions.calendar import explode_periods
from orderlake.functions.times import month_of
from orderlake.operators.joins import with_location, with_product
from orderlake.operators.ordered import RowNumber, scan_in_order
from orderlake.operators.skew import with_group_aggregates
from orderlake.sources.dataset import StarSchema
from orderlake.sources.scratch import materialize

# 2^14 HyperLogLog buckets: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Expected number of candidate rows to sort per stratum when sampling.
_TICKET_CUT_OFF = "wanted + 100 + 10 * sqrt(wanted)"


def daily_buyer_sketches(star: StarSchema) -> DataFrame:
    """Compute order counts and a mergeable HyperLogLog sketch of buyers per day and category."""
    return (
        category_orders(star)
        .filter("customer_id IS NOT NULL")
        .groupBy("sale_date", "category")
        .agg(
            count("*").alias("total_orders"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
        )
    )


def distinct_buyers(
    sketches: DataFrame, grains: Sequence[str] = ("week", "month", "year")
) -> DataFrame:
    """Estimate distinct buyers per period and category by merging the daily sketches."""
    return (
        sketches.select("*", explode_periods("sale_date", grains))
        .groupBy("grain", "period_start", "category")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers_estimate"),
        )
    )


def order_value_quantiles(
    star: StarSchema, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate order value percentiles and exact min/max per category and region."""
    priced_orders = star.orders.filter("final_amount IS NOT NULL")
    orders_with_region = with_location(
        priced_orders, star.locations, "region", how="left"
    )
    quantiles = percentile_approx(
        "final_amount", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        with_product(orders_with_region, star.products, "category")
        .groupBy("category", "region")
        .agg(
            count("*").alias("total_orders"),
            F.min("final_amount").alias("min_amount"),
            *[
                quantiles[index].alias(f"p{p}_amount")
                for index, p in enumerate(percentiles)
            ],
            F.max("final_amount").alias("max_amount"),
        )
    )


def profile_orders(orders: DataFrame) -> DataFrame:
    """Compute null counts and approximate distinct counts for each order column by load month.

    A single scan builds a sketch per column; only the monthly aggregates are unpivoted to rows.
    """
    profile_exprs = [f"""named_struct(
            'column_name', '{name}',
            'total_orders', count(*),
            'null_values', count(*) - count({name}),
            'distinct_estimate', hll_sketch_estimate(
                hll_sketch_agg(nvl2({name}, xxhash64({name}), NULL), {SKETCH_BITS})
            )
        )""" for name in schemas.ORDERS.columns]
    return (
        orders.groupBy(month_of("ingested_at").alias("load_month"))
        .agg(expr(f"array({', '.join(profile_exprs)}) AS profiles"))
        .select("load_month", inline("profiles"))
    )


def stratified_sample(
    star: StarSchema, seed: int, one_in_n: int = 100, min_rows: int = 20
) -> DataFrame:
    """Return an exact-size sample stratified by category and region, with sampling weights.

    Selects the orders with the lowest seeded hash of ``order_id`` in each stratum. Only hashes
    below a threshold are sorted (Meng, "Scalable Simple Random Sampling and Stratified Sampling",
    ICML 2013). By the Chernoff bound, the probability of too few candidates is below e^-50. In that
    case, the job raises ``RuntimeError`` instead of returning an undersized sample.
    """
    strata_cols = ["category", "region"]
    orders = with_location(star.orders, star.locations, "region", how="left")
    orders = with_product(orders, star.products, "category", how="left")
    orders = materialize(orders.select("order_id", *strata_cols, "final_amount"))
    sample_size = f"least(stratum_orders, greatest({min_rows}, ceil(stratum_orders / {one_in_n})))"
    candidates = (
        with_group_aggregates(
            orders, strata_cols, "order_id", stratum_orders=count("*")
        )
        .withColumns(
            {"wanted": expr(sample_size), "ticket": xxhash64(lit(seed), "order_id")}
        )
        .filter(f"(ticket / pow(2, 64) + 0.5) * stratum_orders < {_TICKET_CUT_OFF}")
    )
    ranked = scan_in_order(
        candidates, strata_cols, ["ticket", "order_id"], draw=RowNumber()
    )
    sample = ranked.filter("draw <= wanted")
    strata_counts = orders.groupBy(strata_cols).agg(count("*").alias("stratum_orders"))
    if (
        sample.count()
        != strata_counts.selectExpr(f"nvl(sum({sample_size}), 0)").first()[0]
    ):
        raise RuntimeError(
            f"seed {seed} leaves a stratum short of tickets; choose another"
        )
    return sample.selectExpr(
        *orders.columns, "stratum_orders", "stratum_orders / wanted AS weight"
    )
