"""Product recommendations based on each customer's brand affinity.

A customer is modelled as choosing a brand and then one of its products by popularity. Global brand
shares act as a prior that is updated with the customer's own orders, which gives

    score = popularity * (prior orders / total popularity + own brand orders / brand popularity)

Within a brand, and across the brands a customer has not purchased, the score is monotonic in
popularity. The best new products therefore rank near the top of the customer's own brands or of the
whole catalogue. Limiting candidates to those is exact and avoids a customer-product cross join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from orderlake.functions.times import timestamp_literal
from orderlake.models.outcome import ModelResult, record_metrics
from orderlake.operators.joins import with_product
from orderlake.operators.keys import skip_existing, union_all
from orderlake.operators.ordered import GroupSum, RowNumber, scan_in_order
from orderlake.session import shuffle_partitions
from orderlake.sources.dataset import StarSchema
from orderlake.sources.scratch import materialize
from orderlake.sources.table import save_result

# A customer's own orders outweigh the global prior once their count exceeds this value.
PRIOR_ORDERS = 12
_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]
# Each product is in two candidate groups (``shelf``): [brand], and [] for the whole catalogue.
_CANDIDATE_GROUPS_EXPR = (
    "explode(array(array(brand), CAST(array() AS array<string>))) AS shelf"
)
_RANKS_PER_ROW = 1024


def recommend(
    star: StarSchema, cutoff: date, folder: str, count: int = 5
) -> ModelResult:
    """Recommend unpurchased products using orders before ``cutoff``, and count held-out hits."""
    orders = star.orders.dropna(subset=["customer_id", "ordered_at"])
    before_cutoff = col("ordered_at") < timestamp_literal(cutoff)
    purchases = materialize(
        with_product(
            orders.filter(before_cutoff).groupBy(*_CUSTOMER_PRODUCT_KEY).count(),
            star.products,
            "brand",
        )
    )
    candidates = materialize(_generate_candidates(purchases, count))
    recommendations = save_result(
        _select_top_candidates(candidates, "score", count), folder, "recommendations"
    )

    baseline = _select_top_candidates(
        candidates.filter("popularity IS NOT NULL"), "popularity", count
    )
    hits = union_all([recommendations, baseline]).join(
        orders.filter(~before_cutoff).select(_CUSTOMER_PRODUCT_KEY).distinct(),
        _CUSTOMER_PRODUCT_KEY,
    )
    metrics_df = hits.selectExpr(
        "count(score) AS hits", "count(popularity) AS baseline_hits"
    )
    return record_metrics(recommendations, metrics_df, folder)


def _generate_candidates(purchases: DataFrame, count: int) -> DataFrame:
    """Score enough top products per customer and group to cover ``count`` unpurchased products.

    ``popularity`` is set only for candidates from the catalogue-wide group.
    """
    products = purchases.groupBy("product_id", "brand").agg(
        F.count("*").alias("buyers")
    )
    ranked_products = scan_in_order(
        products.selectExpr("*", _CANDIDATE_GROUPS_EXPR, "-buyers AS falling"),
        ["shelf"],
        ["falling", "product_id"],
        place=RowNumber(),
        shelf_buyers=GroupSum("buyers"),
    )
    candidate_ranks = (
        purchases.selectExpr("*", _CANDIDATE_GROUPS_EXPR)
        .groupBy("customer_id", "shelf")
        .agg(F.sum("count").alias("orders"), (F.count("*") + count).alias("depth"))
        .selectExpr("*", f"explode(sequence(1, depth, {_RANKS_PER_ROW})) AS start")
        .repartition(
            shuffle_partitions(purchases.sparkSession), "customer_id", "shelf", "start"
        )
        .selectExpr(
            "*",
            f"explode(sequence(start, least(depth, start + {_RANKS_PER_ROW - 1}))) AS place",
        )
    )
    prior_score = col("buyers") * PRIOR_ORDERS / purchases.agg(F.count("*")).scalar()
    affinity_score = expr("IF(size(shelf) = 0, 0, buyers * orders / shelf_buyers)")
    scored_candidates = (
        candidate_ranks.join(materialize(ranked_products), ["shelf", "place"])
        .withColumn("score", prior_score + affinity_score)
        .groupBy(*_CUSTOMER_PRODUCT_KEY)
        .agg(
            F.max("score").alias("score"),
            expr("max(buyers) FILTER (WHERE size(shelf) = 0) AS popularity"),
        )
    )
    return skip_existing(scored_candidates, purchases, *_CUSTOMER_PRODUCT_KEY)


def _select_top_candidates(
    candidates: DataFrame, score_col: str, count: int
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc(score_col), "product_id")
    )
    ranked = candidates.select(
        "customer_id", rank.alias("rank_no"), "product_id", score_col
    )
    return ranked.filter(col("rank_no") <= count)
