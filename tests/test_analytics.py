"""Tests for customer, product, trend and delivery analytics: ties, nulls, gaps, transitive links."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations

import pytest

from orderlake.analytics import (
    customers,
    deliveries,
    demand,
    feed_audits,
    products,
    trends,
)
from tests import shop
from tests.compare import collect_by_key, values


def on(day: int, month: int = 1) -> datetime:
    return datetime(2026, month, 1) + timedelta(days=day - 1)


def test_rfm_gives_tied_customers_equal_scores(spark, many_partitions):
    spend = {1: -5, 2: None, 3: 10, 4: 10, 5: 10, 6: 20, 7: 99}
    orders = [
        shop.order(n, customer_id=n, final_amount=amount) for n, amount in spend.items()
    ]
    orders.append(shop.order(8, customer_id=1, ordered_at=datetime(2026, 4, 5)))
    star = shop.star(
        spark,
        orders,
        customers=[{"customer_id": customer_id} for customer_id in range(9)],
    )
    scores_df = customers.customer_rfm(star.orders, star.customers, date(2026, 4, 5))
    assert collect_by_key(
        scores_df, "customer_id", "r_score", "f_score", "m_score"
    ) == {
        customer_id: (1, 1, score)
        for customer_id, score in zip(spend, [1, 1, 2, 2, 2, 4, 5])
    }


def test_order_sequences_break_ties_by_id_and_round_gaps_down(spark, many_partitions):
    later = shop.NOON + timedelta(seconds=1, microseconds=999_999)
    orders = [
        shop.order(3),
        shop.order(2, final_amount=None),
        shop.order(1, ordered_at=later),
        shop.order(4, ordered_at=None),
        shop.order(5, customer_id=None),
    ]
    sequence_df = customers.customer_order_sequence(shop.star(spark, orders).orders)
    assert collect_by_key(
        sequence_df, "order_id", "order_no", "gap_seconds", "running_revenue"
    ) == {
        2: (1, None, 0),
        3: (2, 0, 10),
        1: (3, 1, 20),
    }


def test_customer_history_keeps_reverted_values_and_zero_duration_versions(
    spark, many_partitions
):
    log = shop.Log()
    first_ts = on(5, 4)
    second_ts = on(6, 4)
    location = {"city": "Oslo", "country": "Norway"}
    log.customer("c1", first_ts, membership_tier="PRIME", age=31, **location)
    log.repeat(log.customer("c1", second_ts, membership_tier=None, **location))
    log.customer("c1", second_ts, membership_tier="PRIME", **location)
    history_df = customers.customer_history(
        log.frame(spark), shop.star(spark).customers
    )
    assert values(history_df.drop("city", "country")) == [
        ("c1", 1, "PRIME", None, second_ts, False),
        ("c1", 2, None, second_ts, second_ts, False),
        ("c1", 3, "PRIME", second_ts, None, True),
        ("c2", 1, "FREE", None, None, True),
    ]


def test_identity_resolution_links_accounts_transitively_by_email_and_name(spark):
    accounts = [
        (5, " Ann@Shop.example", "Ann", "Oslo", "Norway"),
        (3, "ann@shop.example", "A. Berg", "Oslo", "Norway"),
        (9, None, "a. berg ", "OSLO", "Norway"),
        (1, "NONE@shop.example", "Éva", "Pécs", "Hungary"),
        (2, "none@shop.example", "éva", "Pécs", "Hungary"),
        (7, "", "Bo", None, "Peru"),
        (8, " ", "Bo", None, "Peru"),
    ]
    schema = "customer_id bigint, email string, full_name string, city string, country string"
    groups_df = customers.customer_identity_groups(shop.frame(spark, schema, accounts))
    singletons = {customer_id: (customer_id, 1) for customer_id in (1, 2, 7, 8)}
    linked = dict.fromkeys((3, 5, 9), (3, 3))
    assert (
        collect_by_key(groups_df, "customer_id", "person_id", "group_size")
        == singletons | linked
    )


def test_abc_classes_change_at_exact_thresholds(spark, many_partitions):
    revenue = {1: 15, 2: 40, 3: 40, 4: 5, 5: -3}
    orders = [
        shop.order(n, product_id=n, final_amount=amount)
        for n, amount in revenue.items()
    ]
    star = shop.star(
        spark,
        orders,
        products=[{"product_id": product_id} for product_id in range(1, 7)],
    )
    ranked_df = products.product_abc(star.orders, star.products)
    assert collect_by_key(
        ranked_df, "product_id", "rank_no", "cumulative_share", "abc_class"
    ) == {
        2: (1, 0.4, "A"),
        3: (2, 0.8, "A"),
        1: (3, 0.95, "B"),
        4: (4, 1.0, "C"),
        5: (None, None, "C"),
        6: (None, None, "C"),
    }


def test_brand_affinity_matches_brute_force_basket_counts(spark):
    rng = random.Random(3)
    brands = ["", "Zed", "abe", "Émile", "📦", "\uffee", None]
    orders = [
        shop.order(
            order_id,
            customer_id=rng.choice([1, 1, None, rng.randrange(30)]),
            product_id=rng.randrange(len(brands)),
            ordered_at=on(rng.randint(1, 9)),
        )
        for order_id in range(300)
    ]
    baskets = {}
    for row in orders:
        if row["customer_id"] is not None and brands[row["product_id"]] is not None:
            basket = baskets.setdefault((row["customer_id"], row["time_id"]), set())
            basket.add(brands[row["product_id"]])
    brand_counts = Counter(brand for basket in baskets.values() for brand in basket)
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in combinations(sorted(basket), 2)
    )

    product_rows = [
        {"product_id": product_id, "brand": brand}
        for product_id, brand in enumerate(brands)
    ]
    assert values(
        products.brand_affinity(shop.star(spark, orders, products=product_rows))
    ) == [
        (
            a,
            b,
            n,
            brand_counts[a],
            brand_counts[b],
            pytest.approx(n * len(baskets) / brand_counts[a] / brand_counts[b]),
        )
        for (a, b), n in sorted(pair_counts.items())
        if n >= 3
    ]


def test_list_price_is_latest_as_of_order_message(spark, many_partitions):
    log = shop.Log()
    first_ts = on(6, 4)
    second_ts = on(7, 4)
    log.order("stored price")
    log.order("same instant", first_ts)
    log.product("p1", first_ts, unit_price=12)
    log.product("p1", second_ts, unit_price=None)
    log.order("null price")
    log.order("stored price")
    log.order("no price", product_uuid="p9")
    priced_df = products.orders_at_list_price(
        log.frame(spark), shop.star(spark).products
    )
    assert collect_by_key(
        priced_df, "order_uuid", "list_price", "listed_at", "price_gap"
    ) == {
        "stored price": (10, None, 0),
        "same instant": (12, first_ts, -2),
        "null price": (None, second_ts, None),
        "no price": (None, None, None),
    }


def test_calendar_rollup_compares_only_consecutive_periods(spark):
    amounts = {1: 0, 2: 10, 3: 15, 5: 20}
    orders = [
        shop.order(m, ordered_at=on(1, m), final_amount=amount)
        for m, amount in amounts.items()
    ]
    monthly_df = trends.calendar_rollup(shop.star(spark, orders)).filter(
        "grain = 'month'"
    )
    assert values(monthly_df, "month(period_start)", "previous_revenue", "growth") == [
        (1, None, None),
        (2, 0, None),
        (3, 10, 0.5),
        (5, None, None),
    ]


def test_revenue_bridge_components_sum_to_revenue_change(spark):
    orders = [
        shop.order(1, ordered_at=on(1), quantity=3, final_amount=10),
        shop.order(2, ordered_at=on(1), product_id=2, final_amount=7),
        shop.order(3, ordered_at=on(1, 2), quantity=4, final_amount=12),
        shop.order(4, ordered_at=on(1, 2), product_id=3, final_amount=5),
        shop.order(5, ordered_at=on(1, 2), quantity=0),
    ]
    product_rows = [{"product_id": product_id} for product_id in (1, 2, 3)]
    assert values(
        demand.revenue_bridge(shop.star(spark, orders, products=product_rows))
    ) == [
        (date(2026, 1, 1), None, 0, 17, 0, 0, 0, 17),
        (date(2026, 2, 1), None, 17, 5, -7, Decimal("3.33"), Decimal("-1.33"), 17),
    ]


@pytest.mark.parametrize("units, volume_effect", [(3, "0.03"), (1, "-0.03")])
def test_volume_effect_rounds_half_away_from_zero(spark, units, volume_effect):
    orders = [
        shop.order(1, ordered_at=on(1), quantity=2, final_amount="0.05"),
        shop.order(2, ordered_at=on(1, 2), quantity=units),
    ]
    effect_by_month = collect_by_key(
        demand.revenue_bridge(shop.star(spark, orders)), "month_start", "volume_effect"
    )
    assert effect_by_month[date(2026, 2, 1)] == Decimal(volume_effect)


def test_rolling_revenue_fills_date_gaps_through_common_end_date(spark):
    orders = [
        shop.order(1, ordered_at=on(1)),
        shop.order(2, ordered_at=on(9), product_id=2),
    ]
    rolling_df = trends.rolling_revenue(shop.star(spark, orders)).filter(
        "category = 'Books'"
    )
    assert values(rolling_df, "day(sale_date)", "revenue_7d", "revenue_ytd") == [
        (day, 10 if day <= 7 else 0, 10) for day in range(1, 10)
    ]


def test_delivery_percentiles_use_nearest_rank(spark, many_partitions):
    delivery_seconds = [*range(1, 100), 3 * 86_400 + 1, -1]
    orders = [
        shop.order(
            n, order_status="DELIVERED", delivered_at=shop.NOON + timedelta(seconds=n)
        )
        for n in delivery_seconds
    ]
    star = shop.star(spark, orders, locations=[])
    assert values(deliveries.delivery_times(star.orders, star.locations)) == [
        (date(2026, 4, 1), None, 100, 50, 90, 99, 1)
    ]


def test_out_of_range_transit_dates_are_clamped_to_calendar(spark):
    orders = [
        shop.order(1, shipped_at=datetime(1970, 1, 1), delivered_at=on(3)),
        shop.order(2, shipped_at=on(31, 12), delivered_at=datetime(9999, 1, 1)),
        shop.order(3, shipped_at=on(2), delivered_at=on(2) + timedelta(hours=23)),
    ]
    in_transit_df = deliveries.orders_in_transit(shop.star(spark, orders))
    expected_dates = [on(1).date(), on(2).date(), on(31, 12).date()]
    assert collect_by_key(
        in_transit_df, "full_date", "transit_orders"
    ) == dict.fromkeys(expected_dates, 1)


def test_offset_audit_matches_brute_force_gap_counts(spark, many_partitions):
    rng = random.Random(4)
    offsets = [-65, -1, 0, 63, 64, 64, 2**40, *rng.choices(range(100, 900), k=700)]
    rows = [
        {"topic": "any", "partition_no": 0, "offset_no": offset} for offset in offsets
    ]
    distinct_offsets = sorted(set(offsets))
    gaps = [
        curr - prev - 1 for prev, curr in zip(distinct_offsets, distinct_offsets[1:])
    ]
    audit_df = feed_audits.offset_audit(
        shop.frame(spark, "topic string, partition_no int, offset_no bigint", rows)
    )
    duplicate_count = len(offsets) - len(distinct_offsets)
    gap_count = len(gaps) - gaps.count(0)
    assert values(audit_df) == [
        (
            "any",
            0,
            len(distinct_offsets),
            duplicate_count,
            -65,
            2**40,
            gap_count,
            sum(gaps),
            max(gaps),
        )
    ]


def test_schema_drift_reports_unknown_top_level_keys_in_any_json_object(spark):
    log = shop.Log()
    log.repeat(log.order("a", channel=None, Region="x", extra={"deep": 1}))
    log.order("b", quantity="many", channel="kiosk")
    assert collect_by_key(
        feed_audits.schema_drift(log.frame(spark)), "field_name", "messages"
    ) == {
        "channel": 2,
        "Region": 1,
        "extra": 1,
    }
