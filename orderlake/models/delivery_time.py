"""Predict delivery time from the quoted days, destination region and product category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, expr, var_pop, when

from orderlake.functions.times import (
    SECONDS_PER_DAY,
    timestamp_literal,
    seconds_between,
)
from orderlake.models.linear import LinearModel, clamp_sql
from orderlake.models.outcome import ModelResult, record_metrics
from orderlake.operators.joins import with_location, with_product
from orderlake.sources.dataset import StarSchema
from orderlake.sources.table import save_result

MODEL = LinearModel(
    "delivery_time",
    "gaussian",
    levels=["region", "category"],
    numbers={"quoted_days": clamp_sql("delivery_days", 0, 30)},
    guess=5.0,
)


def delivery_time(star: StarSchema, cutoff: date, folder: str) -> ModelResult:
    """Train on orders delivered before ``cutoff`` and score orders placed on or after it."""
    seconds = seconds_between("ordered_at", "delivered_at")
    is_delivered = (col("order_status") == "DELIVERED") & (seconds >= 0)
    labeled_df = star.orders.withColumn(
        "actual_days", when(is_delivered, seconds.cast("double") / SECONDS_PER_DAY)
    )
    train_df = labeled_df.filter(
        is_delivered & (col("delivered_at") < timestamp_literal(cutoff))
    )
    test_df = labeled_df.filter(col("ordered_at") >= timestamp_literal(cutoff))

    def add_features(orders: DataFrame) -> DataFrame:
        orders_with_region = with_location(orders, star.locations, "region", how="left")
        return with_product(orders_with_region, star.products, "category", how="left")

    MODEL.train(add_features(train_df), "actual_days", folder)
    passthrough_cols = ["order_id", "delivery_days", "actual_days"]
    predictions = MODEL.score(
        add_features(test_df), folder, passthrough_cols
    ).selectExpr(*passthrough_cols, "greatest(prediction, 0) AS predicted_days")
    scores = save_result(predictions, folder, "scores")
    return record_metrics(
        scores.drop("delivery_days"), _compute_error_metrics(scores, train_df), folder
    )


def _compute_error_metrics(scores: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute RMSE for the model and a baseline: the training mean for the same quoted days."""
    baseline = train_df.groupBy(col("delivery_days").alias("quoted")).agg(
        avg("actual_days")
    )
    moments = scores.groupBy("delivery_days").agg(
        count("actual_days").alias("orders"),
        avg("actual_days").alias("mean"),
        var_pop("actual_days").alias("variance"),
        expr("sum(pow(actual_days - predicted_days, 2)) AS squares"),
    )
    return (
        moments.join(
            baseline.toDF("quoted", "usual"), expr("delivery_days <=> quoted"), "left"
        )
        .withColumn(
            "usual", coalesce("usual", train_df.agg(avg("actual_days")).scalar())
        )
        .withColumn("usual_squares", expr("orders * (variance + pow(mean - usual, 2))"))
        .selectExpr(
            "sqrt(try_divide(sum(squares), sum(orders))) AS rmse",
            "sqrt(try_divide(sum(usual_squares), sum(orders))) AS baseline_rmse",
        )
    )
