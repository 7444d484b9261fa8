"""Predict repeat purchases to identify customers at risk of churn."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, datediff, explode, expr, lit

from orderlake.functions.times import day_of
from orderlake.models.linear import LinearModel, area_under_roc, clamp_sql
from orderlake.models.outcome import ModelResult, record_metrics
from orderlake.operators.joins import with_customer
from orderlake.sources.dataset import StarSchema
from orderlake.sources.scratch import materialize
from orderlake.sources.table import save_result

# Training snapshot offsets, in number of horizons before the cutoff.
SNAPSHOT_OFFSETS = (1, 2, 3)

MODEL = LinearModel(
    "repeat_purchase",
    "binomial",
    levels=["membership_tier"],
    numbers={
        "orders": f"ln({clamp_sql('past_orders', 1, 200)})",
        "quiet_months": f"{clamp_sql('quiet_days', 1, 365)} / 30",
        "tenure": f"ln({clamp_sql('tenure_days', 1, 730)})",
        "recent_orders": f"ln(1 + {clamp_sql('recent_orders', 0, 100)})",
    },
    guess=0.5,
)


def repeat_purchase(
    star: StarSchema, cutoff: date, folder: str, horizon_days: int = 60
) -> ModelResult:
    """Predict whether each customer with an order before ``cutoff`` reorders within the horizon.

    The model is trained on snapshots taken whole horizons earlier, so every training label is
    also observed before ``cutoff``.
    """
    snapshots = materialize(_build_snapshots(star, cutoff, horizon_days))
    MODEL.train(snapshots.filter("rewind > 0"), "bought_again", folder)
    passthrough_columns = ["customer_id", "past_orders", "bought_again", "quiet_days"]
    scored = MODEL.score(snapshots.filter("rewind = 0"), folder, passthrough_columns)
    scored = scored.withColumnRenamed("prediction", "buy_probability")
    scores = save_result(scored, folder, "scores")
    metrics = scores.select(
        lit(area_under_roc(scores, "bought_again", "buy_probability")).alias("auc"),
        lit(area_under_roc(scores, "bought_again", "-quiet_days")).alias("recency_auc"),
        expr("avg(int(bought_again)) AS share_buying"),
        avg("buy_probability").alias("mean_probability"),
    )
    return record_metrics(scores.drop("quiet_days"), metrics, folder)


def _build_snapshots(star: StarSchema, cutoff: date, horizon_days: int) -> DataFrame:
    """Build per-customer features and labels as of the cutoff and each snapshot offset."""
    aggregates = [
        "count_if(days_ago > 0) AS past_orders",
        "min(days_ago) FILTER (WHERE days_ago > 0) AS quiet_days",
        "max(days_ago) AS tenure_days",
        f"sum(exp(-days_ago / {horizon_days})) FILTER (WHERE days_ago > 0) AS recent_orders",
        "bool_or(days_ago <= 0) AS bought_again",
    ]
    days_ago = (
        datediff(lit(cutoff), day_of("ordered_at")) - col("rewind") * horizon_days
    )
    snapshots = (
        star.orders.withColumn("rewind", explode(lit([0, *SNAPSHOT_OFFSETS])))
        .withColumn("days_ago", days_ago)
        .filter(col("days_ago") > -horizon_days)
        .groupBy("customer_id", "rewind")
        .agg(*map(expr, aggregates))
        .filter("past_orders > 0")
    )
    return with_customer(snapshots, star.customers, "membership_tier")
