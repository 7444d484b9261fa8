"""Predict an order's return probability from features available at order time."""

from __future__ import annotations

from datetime import date

from pyspark.sql.functions import col, lit

from orderlake.functions.times import timestamp_literal
from orderlake.models.linear import LinearModel, area_under_roc, clamp_sql
from orderlake.models.outcome import ModelResult, record_metrics
from orderlake.operators.joins import with_product
from orderlake.sources.dataset import StarSchema
from orderlake.sources.table import save_result

MODEL = LinearModel(
    "return_risk",
    "binomial",
    levels=["category", "payment_method"],
    numbers={
        "discount": f"{clamp_sql('double(discount_pct)', 0, 40)} / 10",
        "quoted_days": clamp_sql("delivery_days", 0, 15),
        "quantity": f"ln({clamp_sql('quantity', 1, 10)})",
        "amount": f"ln({clamp_sql('double(final_amount)', 1, 10_000)})",
    },
    guess=0.05,
)


def return_risk(star: StarSchema, cutoff: date, folder: str) -> ModelResult:
    """Train on orders placed before ``cutoff`` and score those placed on or after it."""
    orders = with_product(star.orders, star.products, "category", how="left")
    is_train = col("ordered_at") < timestamp_literal(cutoff)
    MODEL.train(
        orders.filter(is_train & col("is_returned").isNotNull()), "is_returned", folder
    )

    scored = MODEL.score(orders.filter(~is_train), folder, ["order_id", "is_returned"])
    scores = save_result(
        scored.withColumnRenamed("prediction", "return_probability"), folder, "scores"
    )
    metrics = scores.filter("is_returned IS NOT NULL").selectExpr(
        "avg(int(is_returned)) AS share_returned",
        "avg(return_probability) AS mean_probability",
    )
    auc = area_under_roc(scores, "is_returned", "return_probability")
    return record_metrics(scores, metrics.withColumn("auc", lit(auc)), folder)
