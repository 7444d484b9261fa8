"""Tests that compare sketch estimates and samples with exact results."""

import math
from collections import defaultdict

import pytest

from orderlake import schemas
from orderlake.analytics import estimates, products
from orderlake.plans import insights
from tests import shop
from tests.compare import collect_by_key, run_sql, values


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def query_exact_results(sql: str, data_dir: str, num_key_cols: int) -> dict:
    return {row[:num_key_cols]: row[num_key_cols:] for row in run_sql(sql, data_dir)[1]}


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_approx_distinct_buyers_are_within_five_percent(spark, large_dir):
    expected = query_exact_results(
        """SELECT grain, date_trunc(grain, full_date)::date, category,
            count(*), count(DISTINCT customer_id)
        FROM fact_orders JOIN dim_time USING (time_id) JOIN dim_products USING (product_id),
            unnest(['week', 'month', 'year']) grains(grain)
        WHERE customer_id IS NOT NULL GROUP BY ALL""",
        large_dir,
        3,
    )
    for row in values(insights.approx_distinct_buyers(spark, large_dir)):
        order_count, buyer_count = expected.pop(row[:3])
        assert row[3] == order_count and is_within_tolerance(row[4], buyer_count)
    assert not expected


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, large_dir):
    expected = query_exact_results(
        """SELECT category, region, list(final_amount ORDER BY final_amount)
        FROM fact_orders JOIN dim_products USING (product_id)
        LEFT JOIN dim_locations USING (location_id)
        WHERE final_amount IS NOT NULL GROUP BY ALL""",
        large_dir,
        2,
    )
    for row in values(insights.approx_order_value_quantiles(spark, large_dir)):
        [amounts] = expected.pop(row[:2])
        count, min_amount, *quantiles, max_amount = row[2:]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for percentile, amount in zip((50, 90, 99), quantiles):
            rank = math.ceil(percentile * count / 100)
            tolerance = 1 + count // 500
            assert amount in amounts[max(rank - tolerance - 1, 0) : rank + tolerance]
    assert not expected


def test_best_sellers_match_exact_result_at_one_percent_threshold(spark, large_dir):
    _, expected = run_sql(
        """SELECT product_id, category, sum(count(*)) OVER (PARTITION BY category) AS n, count(*)
        FROM fact_orders JOIN dim_products USING (product_id)
        GROUP BY product_id, category QUALIFY count(*) * 100 >= n ORDER BY product_id""",
        large_dir,
    )
    assert values(insights.approx_best_sellers(spark, large_dir)) == expected


def test_best_sellers_include_null_category_product_at_threshold(spark):
    orders = [
        shop.order(order_id, product_id=1 if order_id else 2) for order_id in range(100)
    ]
    star = shop.star(spark, orders, products=[{"product_id": 1}, {"product_id": 2}])
    best_sellers_df = products.best_sellers(star.orders, star.products)
    assert values(best_sellers_df) == [(1, None, 100, 99), (2, None, 100, 1)]


def test_profile_has_exact_null_counts_and_approximate_distinct_counts(
    spark, large_dir
):
    column_queries = [f"""SELECT date_trunc('month', ingested_at)::date, '{name}',
            count(*), count(*) - count({name}), count(DISTINCT {name})
        FROM fact_orders GROUP BY 1""" for name in schemas.ORDERS.columns]
    expected = query_exact_results(" UNION ALL ".join(column_queries), large_dir, 2)
    for row in values(insights.profile_orders(spark, large_dir)):
        *counts, distinct_count = expected.pop(row[:2])
        assert list(row[2:4]) == counts and is_within_tolerance(row[4], distinct_count)
    assert not expected


def test_profile_distinguishes_empty_string_from_null(spark):
    orders = [
        shop.order(n, order_status=status)
        for n, status in enumerate(["", " ", None, None])
    ]
    profile_df = estimates.profile_orders(shop.star(spark, orders).orders)
    column_stats = collect_by_key(
        profile_df, "column_name", "null_values", "distinct_estimate"
    )
    assert (column_stats["order_status"], column_stats["shipped_at"]) == (
        (2, 2),
        (4, 0),
    )


def test_sample_has_expected_size_and_weight_per_stratum(spark, large_dir):
    stratum_sizes = query_exact_results(
        """SELECT category, region, count(*) FROM fact_orders
        LEFT JOIN dim_products USING (product_id) LEFT JOIN dim_locations USING (location_id)
        GROUP BY ALL""",
        large_dir,
        2,
    )
    sample = insights.sample_orders_extract(spark, large_dir).collect()
    rows_by_stratum = defaultdict(list)
    for row in sample:
        rows_by_stratum[row.category, row.region].append(row)
    assert rows_by_stratum.keys() == stratum_sizes.keys()
    for stratum, rows in rows_by_stratum.items():
        [size] = stratum_sizes[stratum]
        assert len({row.order_id for row in rows}) == min(
            size, max(20, math.ceil(size / 100))
        )
        assert sum(row.weight for row in rows) == pytest.approx(size)

    [(median, total)] = run_sql(
        "SELECT median(order_id), count(*) FROM fact_orders", large_dir
    )[1]
    assert (
        0.4 < sum(row.weight for row in sample if row.order_id <= median) / total < 0.6
    )


def test_sample_depends_on_seed_but_not_row_order(spark):
    orders = [shop.order(order_id, location_id=None) for order_id in range(500)]
    baseline, reordered, reseeded = (
        values(estimates.stratified_sample(shop.star(spark, rows), seed), "order_id")
        for rows, seed in ((orders, 1), (orders[::-1], 1), (orders, 2))
    )
    assert baseline == reordered != reseeded


def test_sample_raises_when_stratum_has_too_few_candidates(spark, monkeypatch):
    monkeypatch.setattr(estimates, "_TICKET_CUT_OFF", "wanted / 4")
    with pytest.raises(RuntimeError, match="short of tickets"):
        estimates.stratified_sample(
            shop.star(spark, [shop.order(n) for n in range(500)]), 1
        )
