"""Tests for the sales reports, using five orders with hand-calculated expected values."""

from decimal import Decimal as D

from orderlake.analytics import order_audits, sales
from tests import shop
from tests.compare import collect_by_key, values


def test_daily_sales_includes_cancelled_orders_and_excludes_dates_outside_calendar(
    spark,
):
    assert values(sales.daily_sales(shop.star(spark))) == [
        (shop.DAY, "Books", "North", 2, D("29.50"), D("11.50"), D("14.75"), 1, 0),
        (shop.DAY, "Home", "South", 2, D("165.17"), D("65.17"), D("82.59"), 0, 1),
    ]


def test_daily_sales_matches_strings_exactly_and_ignores_null_amounts(spark):
    locations = [
        {"location_id": 1, "region": "North "},
        {"location_id": 2, "region": None},
    ]
    orders = [
        shop.order(1, order_status="cancelled", is_returned=None),
        shop.order(2, final_amount=None, profit=None),
        shop.order(3, location_id=2, final_amount=None, profit=None),
        shop.order(4, location_id=None),
        shop.order(5, product_id=99),
    ]
    assert values(sales.daily_sales(shop.star(spark, orders, locations=locations))) == [
        (shop.DAY, "Books", None, 1, None, None, None, 0, 0),
        (shop.DAY, "Books", "North ", 2, 10, 4, 10, 0, 0),
    ]


def test_categories_and_brands_sort_by_revenue_desc_nulls_first(spark):
    products = [*shop.PRODUCTS, {"product_id": 3, "category": "Toys"}]
    null_amount_order = shop.order(6, product_id=3, final_amount=None)
    star = shop.star(spark, [*shop.ORDERS, null_amount_order], products=products)
    assert list(
        map(tuple, sales.revenue_by_category(star.orders, star.products).collect())
    ) == [
        ("Toys", 1, None, 4, None),
        ("Home", 2, D("165.17"), D("65.17"), D("82.59")),
        ("Books", 3, D("59.50"), D("23.50"), D("19.83")),
    ]
    brands = sales.revenue_by_brand(star.orders, star.products).collect()
    assert [(row.brand, row.avg_order_value) for row in brands] == [
        (None, None),
        ("Hearth", D("82.585")),
        ("Inkwell", D("19.8333333333333333")),
    ]


def test_order_health_includes_all_orders_and_handles_empty_input(spark):
    orders = shop.star(spark).orders
    assert values(sales.order_health(orders)) == [(5, D("224.67"), D("44.93"), 2, 1, 1)]
    assert values(sales.order_health(orders.limit(0))) == [
        (0, None, None, None, None, None)
    ]


def test_orders_full_keeps_orders_with_unmatched_dimensions(spark):
    orphan_order = shop.order(
        6, customer_id=None, product_id=99, location_id=None, time_id=9999
    )
    enriched_df = sales.orders_full(shop.star(spark, [shop.ORDERS[0], orphan_order]))
    assert collect_by_key(
        enriched_df, "order_uuid", "is_weekend", "full_name", "brand", "city"
    ) == {
        "o1": (True, "Ada One", "Inkwell", "Oslo"),
        "o6": (None, None, None, None),
    }


def test_revenue_by_dimension_distinguishes_grand_total_from_null_group(spark):
    star = shop.star(spark, [shop.order(1), shop.order(2, location_id=None)])
    cube_df = sales.revenue_by_dimension(star, ["country"])
    assert values(cube_df, "by_country", "country", "total_orders") == [
        (False, None, 2),
        (True, None, 1),
        (True, "Norway", 1),
    ]


def test_tier_segments_includes_tiers_without_orders(spark):
    star = shop.star(
        spark, [shop.order(1), shop.order(2), shop.order(3, customer_id=None)]
    )
    assert values(sales.tier_segments(star.orders, star.customers)) == [
        ("FREE", 1, 0, 0, None, None, None),
        ("PRIME", 1, 1, 2, 20, 8, 10),
    ]


def test_reconciliation_accounts_for_aggregated_and_excluded_orders(spark):
    orphan_orders = [shop.order(6, product_id=None), shop.order(7, location_id=99)]
    buckets_df = order_audits.reconcile_reports(
        shop.star(spark, [*shop.ORDERS, *orphan_orders])
    )
    assert collect_by_key(buckets_df, "bucket", "total_orders", "total_revenue") == {
        "aggregated": (4, D("194.67")),
        "off_calendar": (1, 30),
        "no_order_time": (0, 0),
        "no_product": (1, 10),
        "no_location": (1, 10),
    }


def test_pricing_audit_has_one_cent_tolerance(spark):
    orders = [
        *shop.ORDERS,
        shop.order(6, profit="4.01"),
        shop.order(7, profit="3.98"),
        shop.order(8, quantity=2**31 - 1, unit_price="99999999.99", product_id=None),
    ]
    star = shop.star(spark, orders)
    findings_df = order_audits.pricing_audit(star.orders, star.products)
    assert collect_by_key(
        findings_df, "order_uuid", "amount_name", "expected_value"
    ) == {
        "o7": ("profit", 4),
        "o8": ("total_amount", D("99999999.99") * (2**31 - 1)),
    }
