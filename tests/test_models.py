"""Tests for model accuracy on held-out orders, data leakage and edge-case inputs."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from orderlake.functions.times import timestamp_literal
from orderlake.models import recommendations
from orderlake.models.delivery_time import delivery_time
from orderlake.models.forecast import revenue_forecast
from orderlake.models.linear import LinearModel
from orderlake.models.repeat_purchase import repeat_purchase
from orderlake.models.returns import return_risk
from orderlake.models.segments import customer_clusters
from orderlake.models.unusual_orders import unusual_order_scores
from orderlake.sources.dataset import Dataset
from tests import shop
from tests.compare import collect_by_key, run_sql, values

CUTOFF = date(2026, 2, 1)
PAST = datetime(2026, 1, 5)
# Rows that every model must score: nulls, unmatched IDs, unseen categories and extreme values.
EDGE_CASE_ORDERS = [
    {"order_id": 1001, "ordered_at": shop.NOON},
    shop.order(1002, product_id=99, location_id=99, payment_method="IOU"),
    shop.order(
        1003, quantity=-(2**31), delivery_days=2**31 - 1, final_amount="-99999999.99"
    ),
]


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture
def large(spark, large_dir) -> Dataset:
    return Dataset(spark, large_dir)


def compute_roc_auc(labeled_scores) -> float:
    """Compute ROC AUC from (label, score) pairs, giving half credit to tied scores."""
    positives = np.array([score for label, score in labeled_scores if label])
    negatives = np.sort([score for label, score in labeled_scores if label is False])
    rank_sums = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return rank_sums.sum() / 2 / len(positives) / len(negatives)


@pytest.mark.parametrize("family", ["gaussian", "binomial"])
def test_linear_model_learns_dominant_and_rare_levels_at_high_cardinality(
    spark, tmp_path, family
):
    level = "CASE WHEN id < 60 THEN 'rare' WHEN id < 100000 THEN 'dominant' ELSE hex(id % 5000) END"
    train_df = spark.range(450_000).selectExpr(
        f"{level} AS level", "id < 100000 AS label"
    )
    model = LinearModel("test", family, levels=["level"], numbers={}, guess=0.5)
    model.train(train_df, "label", str(tmp_path))
    test_df = shop.frame(spark, "level string", [("rare",), ("dominant",), ("7",)])
    predicted = collect_by_key(
        model.score(test_df, str(tmp_path), ["level"]), "level", "prediction"
    )
    assert (
        predicted["dominant"] > 0.99
        and predicted["rare"] > 0.5
        and predicted["7"] < 0.05
    )


def test_close_feature_values_are_not_merged_before_training(spark, tmp_path):
    train_df = spark.range(50_000).selectExpr("id % 5 / 10 AS x", "id % 5 AS label")
    model = LinearModel("test", "gaussian", levels=[], numbers={"x": "x"}, guess=0)
    model.train(train_df, "label", str(tmp_path))
    scored_df = model.score(train_df.limit(5), str(tmp_path), ["label"])
    predicted = collect_by_key(scored_df, "label", "prediction")
    assert predicted == pytest.approx({label: label for label in range(5)}, abs=0.05)


def test_return_risk_beats_category_baseline_and_is_calibrated(
    large, large_dir, tmp_path
):
    result = return_risk(large, CUTOFF, str(tmp_path))
    _, baseline_scores = run_sql(
        f"""SELECT is_returned,
            avg(is_returned::int) FILTER (ordered_at < '{CUTOFF}') OVER (PARTITION BY category)
        FROM fact_orders LEFT JOIN dim_products USING (product_id)
        QUALIFY ordered_at >= '{CUTOFF}'""",
        large_dir,
    )
    scores = values(result.rows, "is_returned", "return_probability")
    assert len(scores) == len(baseline_scores)
    baseline_auc = compute_roc_auc(
        [(label, rate or 0) for label, rate in baseline_scores]
    )
    assert compute_roc_auc(scores) > max(0.65, baseline_auc)
    assert result.quality["auc"] == pytest.approx(compute_roc_auc(scores), abs=0.002)
    assert (
        abs(result.quality["mean_probability"] - result.quality["share_returned"])
        < 0.015
    )


def test_delivery_time_beats_quoted_days_baseline(large, tmp_path):
    result = delivery_time(large, CUTOFF, str(tmp_path))
    errors = values(result.rows.dropna(), "actual_days - predicted_days")
    assert result.quality["rmse"] == pytest.approx(
        math.sqrt(np.mean(np.square(errors)))
    )
    assert result.quality["rmse"] < result.quality["baseline_rmse"]


def test_repeat_purchase_beats_recency_baseline_without_leakage(large, tmp_path):
    result = repeat_purchase(large, CUTOFF, str(tmp_path / "all"))
    auc = compute_roc_auc(values(result.rows, "bought_again", "buy_probability"))
    assert auc > max(0.62, result.quality["recency_auc"])

    history = large.replacing(
        orders=large.orders.filter(col("ordered_at") < timestamp_literal(CUTOFF))
    )
    history_result = repeat_purchase(history, CUTOFF, str(tmp_path / "history"))
    assert collect_by_key(
        history_result.rows, "customer_id", "buy_probability"
    ) == pytest.approx(collect_by_key(result.rows, "customer_id", "buy_probability"))


def test_forecast_beats_monthly_mean_baseline_without_leakage(large, tmp_path):
    result = revenue_forecast(large, CUTOFF, str(tmp_path / "all"))
    assert result.quality["absolute_error"] < result.quality["baseline_error"]

    history = large.replacing(
        orders=large.orders.filter(col("ordered_at") < timestamp_literal(CUTOFF))
    )
    history_result = revenue_forecast(history, CUTOFF, str(tmp_path / "history"))
    assert values(history_result.rows.drop("actual_revenue")) == values(
        result.rows.drop("actual_revenue")
    )


def test_forecast_is_zero_for_short_history_with_negative_revenue(spark, tmp_path):
    orders = [
        shop.order(1, ordered_at=PAST, final_amount=-5),
        shop.order(2, product_id=2),
    ]
    forecast_df = revenue_forecast(shop.star(spark, orders), CUTOFF, str(tmp_path)).rows
    assert values(forecast_df, "category", "forecast_revenue") == [("Books", 0)] * 14


def test_recommendations_beat_best_seller_baseline(large, tmp_path):
    metrics = recommendations.recommend(large, CUTOFF, str(tmp_path)).quality
    assert metrics["hits"] >= 1.1 * metrics["baseline_hits"] > 0


def test_recommendations_match_brute_force_scoring(spark, tmp_path, many_partitions):
    rng = random.Random(5)
    brands = {product: rng.choice(["a", "a", "b", "", None]) for product in range(25)}
    purchases = [
        (rng.randrange(1, 20), int(25 * rng.random() ** 2)) for _ in range(150)
    ]
    purchases += [(0, product) for product in range(22)]
    buyer_counts = Counter(product for _, product in set(purchases))
    brand_counts = Counter(brands[product] for _, product in set(purchases))
    customer_brand_counts = Counter(
        (customer, brands[product]) for customer, product in purchases
    )

    def compute_score(customer: int, product: int) -> float:
        affinity = (
            customer_brand_counts[customer, brands[product]]
            / brand_counts[brands[product]]
        )
        return buyer_counts[product] * (
            recommendations.PRIOR_ORDERS / len(set(purchases)) + affinity
        )

    orders = [
        shop.order(order_id, customer_id=customer, product_id=product, ordered_at=PAST)
        for order_id, (customer, product) in enumerate(purchases)
    ]
    products = [
        {"product_id": product, "brand": brand} for product, brand in brands.items()
    ]
    star = shop.star(spark, orders, products=products)
    recs = values(recommendations.recommend(star, CUTOFF, str(tmp_path)).rows)
    for customer in {customer for customer, _ in purchases}:
        expected = {
            p: compute_score(customer, p)
            for p in buyer_counts
            if (customer, p) not in purchases
        }
        actual = [
            (product, score)
            for customer_id, _, product, score in recs
            if customer_id == customer
        ]
        assert [score for _, score in actual] == pytest.approx(
            sorted(expected.values())[::-1][:5]
        )
        assert all(
            score == pytest.approx(expected[product]) for product, score in actual
        )


@pytest.mark.parametrize("model", [return_risk, delivery_time])
def test_edge_case_orders_are_scored_with_constant_training_data(
    spark, tmp_path, model
):
    delivered_fields = {
        "order_status": "DELIVERED",
        "delivered_at": PAST + timedelta(days=3),
    }
    history = [
        shop.order(order_id, ordered_at=PAST, **delivered_fields)
        for order_id in range(5)
    ]
    scores = values(
        model(shop.star(spark, history + EDGE_CASE_ORDERS), CUTOFF, str(tmp_path)).rows
    )
    assert [row[0] for row in scores] == [1001, 1002, 1003]
    expected = 0 if model is return_risk else 3
    assert [row[-1] for row in scores] == pytest.approx([expected] * 3, abs=0.05)


def test_return_risk_uses_default_prediction_without_training_data(spark, tmp_path):
    scored_df = return_risk(
        shop.star(spark, EDGE_CASE_ORDERS), CUTOFF, str(tmp_path)
    ).rows
    assert [row.return_probability for row in scored_df.collect()] == pytest.approx(
        [0.05] * 3, 0.01
    )


def test_clusters_are_compact_converged_and_numbered_by_revenue(large, tmp_path):
    assignments_df = customer_clusters(large, date(2026, 4, 5), str(tmp_path))
    data = np.array(
        values(
            assignments_df,
            "recency_days",
            "total_orders",
            "total_revenue",
            "cluster_no",
        ),
        dtype=float,
    )
    features, labels = np.log1p(np.maximum(data[:, :3], 0)), data[:, 3].astype(int) - 1
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = np.square(features[:, None] - centroids).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        np.square(features - centroids[labels]).sum() <= 0.4 * np.square(features).sum()
    )
    revenues = [data[labels == label, 2].mean() for label in range(5)]
    assert revenues == sorted(revenues, reverse=True)


@pytest.mark.parametrize("kinds", [1, 3, 5, 6])
def test_cluster_count_is_distinct_profile_count_capped_at_five(spark, tmp_path, kinds):
    spend = {
        customer_id: 10 ** max(kinds - customer_id, 1) for customer_id in range(300)
    }
    orders = [
        shop.order(n, customer_id=n, final_amount=amount) for n, amount in spend.items()
    ]
    star = shop.star(
        spark, orders, customers=[{"customer_id": customer_id} for customer_id in spend]
    )
    assignments_df = customer_clusters(star, date(2026, 4, 5), str(tmp_path))
    revenue_clusters_df = assignments_df.select(
        "total_revenue", "cluster_no"
    ).distinct()
    clusters = collect_by_key(revenue_clusters_df, *revenue_clusters_df.columns)
    assert set(clusters.values()) == set(range(1, min(kinds, 5) + 1))


def test_injected_anomalies_score_highest(spark):
    anomalies = {
        901: ("price", {"unit_price": 1000, "final_amount": 1000, "profit": 994}),
        902: ("paid", {"final_amount": "0.10", "profit": "-5.90"}),
        903: ("cost", {"profit": -500}),
    }
    orders = [shop.order(order_id, customer_id=order_id % 7) for order_id in range(300)]
    orders += [
        shop.order(n, customer_id=n, **overrides)
        for n, (_, overrides) in anomalies.items()
    ]
    scored_df = unusual_order_scores(shop.star(spark, [*orders, EDGE_CASE_ORDERS[0]]))
    ranked = scored_df.orderBy(desc("unusual_score")).collect()
    assert len(ranked) == 304 and all(
        math.isfinite(row.unusual_score) for row in ranked
    )
    assert {row.order_id: row.main_signal for row in ranked[:3]} == {
        order_id: signal for order_id, (signal, _) in anomalies.items()
    }
