"""Tests for the built-in queries, using small tables with hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from orderlake import schemas
from orderlake.plans.catalog import all_queries
from tests import shop
from tests.compare import values
from tests.shop import DAY, NOON, order

JANUARY, MARCH, APRIL = (date(2026, month, 1) for month in (1, 3, 4))
START_OF_DAY = datetime(2026, 4, 4)
END_OF_DAY = datetime(2026, 4, 4, 23, 59, 59, 999999)
HOUR = timedelta(hours=1)


def to_decimals(*amounts: str) -> tuple[Decimal, ...]:
    return tuple(map(Decimal, amounts))


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query on the sample shop data, with optional table overrides, and return sorted rows."""

    def run_query(
        name: str, log: shop.Log | None = None, listings=(), **overrides
    ) -> list[tuple]:
        star = shop.star(spark, **overrides)
        star_dfs = [
            star.customers,
            star.products,
            star.calendar,
            star.locations,
            star.orders,
        ]
        input_rows = {
            schemas.MESSAGES: log.rows if log else [],
            schemas.CATALOG_ENTRIES: listings,
        }
        input_dfs = {
            schema: shop.frame(spark, schema, rows)
            for schema, rows in input_rows.items()
        }
        for schema, df in (
            input_dfs | dict(zip(schemas.STAR_TABLES, star_dfs))
        ).items():
            pq.write_table(df.toArrow(), tmp_path / f"{schema.name}.parquet")
        return values(all_queries()[name](spark, str(tmp_path)))

    return run_query


def test_customer_summary(answer):
    orders = [*shop.ORDERS, order(6, customer_id=None), order(7, customer_id=9)]
    ada = ("c1", "Ada One", "PRIME", "Norway")
    bo = ("c2", "Bo Two", "FREE", "Peru")
    assert answer("customer_summary", orders=orders) == [
        (
            *ada,
            3,
            *to_decimals("125.08", "45.08", "41.69"),
            START_OF_DAY,
            datetime(2027, 1, 2, 9),
        ),
        (*bo, 2, *to_decimals("99.59", "43.59", "49.80"), NOON, END_OF_DAY),
    ]


def test_status_breakdown(answer):
    orders = [order(1), order(2, is_returned=True), order(3, order_status="placed")]
    orders.append(order(4, order_status=None, final_amount=None, is_returned=None))
    assert answer("status_breakdown", orders=orders) == [
        (None, 1, None, 0, 0.25),
        ("PLACED", 2, 20, 1, 0.5),
        ("placed", 1, 10, 0, 0.25),
    ]


def test_regional_performance(answer):
    orders = [
        *shop.ORDERS,
        order(6, location_id=None),
        order(7, location_id=9, final_amount=None),
    ]
    assert answer("regional_performance", orders=orders) == [
        (None, 2, 10, 8, 10, 0, 0),
        ("North", 3, *to_decimals("59.50", "23.50", "19.83"), 1, 0),
        ("South", 2, *to_decimals("165.17", "65.17", "82.59"), 0, 1),
    ]


def test_payment_mix(answer):
    orders = [order(1), order(2, order_status="CANCELLED"), order(3, is_returned=True)]
    orders += [
        order(4, payment_method=None),
        order(5, ordered_at=datetime(2026, 3, 31)),
    ]
    assert answer("payment_mix", orders=orders) == [
        (MARCH, "CARD", 1, 10, 4, 10, 0, 0, 1.0),
        (APRIL, None, 1, 10, 4, 10, 0, 0, 0.25),
        (APRIL, "CARD", 3, 30, 12, 10, 1, 1, 0.75),
    ]


def test_buyer_demographics(answer):
    ages = {1: 30, 2: 39, 3: 40, 4: 12, 5: 111, 6: 35}
    customers = [
        {"customer_id": n, "age": age, "gender": "Other"} for n, age in ages.items()
    ]
    orders = [
        order(n, customer_id=buyer_id)
        for n, buyer_id in enumerate([1, 1, 2, 3, 4, 5, 9])
    ]
    assert answer("buyer_demographics", orders=orders, customers=customers) == [
        (None, "Other", 2, 2, 20, 8, 10),
        (30, "Other", 2, 3, 30, 12, 10),
        (40, "Other", 1, 1, 10, 4, 10),
    ]


def test_sales_by_weekday_hour_includes_orders_outside_calendar_range(answer):
    orders = [
        order(1),
        order(2, ordered_at=datetime(2027, 1, 2, 12, 59), final_amount=5),
    ]
    orders += [
        order(3, ordered_at=datetime(2026, 3, 8, 2, 30)),
        order(4, ordered_at=None),
    ]
    assert answer("weekly_rhythm", orders=orders) == [
        (0, 2, 1, 10, 4, 10),
        (6, 12, 2, 15, 8, 7.5),
    ]


def test_cohort_retention(answer):
    orders = [
        order(1, ordered_at=datetime(2026, 1, 31)),
        order(2, ordered_at=datetime(2026, 1, 1), customer_id=2),
        order(3, final_amount=None),
        order(4, final_amount=7),
        order(5, customer_id=9),
        order(6, ordered_at=datetime(2025, 12, 1)),
    ]
    assert answer("cohort_retention", orders=orders) == [
        (JANUARY, 0, 2, 2, 20, 1.0),
        (JANUARY, 3, 2, 1, 7, 0.5),
    ]


def test_top_products(answer):
    products = [{"product_id": n, "product_name": "Same"} for n in range(1, 13)]
    orders = [order(n, product_id=n) for n in range(2, 13)]
    orders += [order(1, product_id=1, final_amount=None), order(13, product_id=12)]
    assert answer("top_products", orders=orders, products=products) == [
        (APRIL, None, 1, 12, "Same", 2, 20),
        *[(APRIL, None, n, n, "Same", 1, 10) for n in range(2, 11)],
    ]


def test_discount_margins(answer):
    orders = [
        order(1, discount_pct=10, final_amount=9, profit=3, quantity=2),
        order(2, discount_pct=10, final_amount=None, profit=-1, is_returned=True),
        order(3, discount_pct=None, final_amount=0, quantity=None),
        order(4, product_id=9),
    ]
    assert answer("discount_margins", orders=orders) == [
        ("Books", None, 1, 0, 0, None, 10, None),
        ("Books", 10, 2, 1, 1, 1.5, 1, pytest.approx(1 / 3)),
    ]


def test_revenue_anomalies(answer):
    days = [datetime(2026, 1, day) for day in range(1, 30)]
    alternate_day_orders = [
        order(n, ordered_at=day) for n, day in enumerate(days[:28:2])
    ]
    daily_orders = [
        order(100 + n, ordered_at=day, product_id=2) for n, day in enumerate(days[:28])
    ]
    spikes = [
        order(200 + n, ordered_at=days[28], product_id=n, final_amount=30)
        for n in (1, 2)
    ]
    stddev = math.sqrt(28 * 5**2 / 27)
    assert answer(
        "revenue_anomalies", orders=alternate_day_orders + daily_orders + spikes
    ) == [
        ("Books", date(2026, 1, 29), 30, *map(pytest.approx, (5, stddev, 25 / stddev)))
    ]


def test_carrier_performance(answer):
    log = shop.Log()
    for shipment_id, status, updated_at in [
        ("a", "DELIVERED", "2026-04-07 06:00:00"),
        ("a", "SHIPPED", "2026-04-06 12:00:00"),
        ("a", "SHIPPED", "2026-04-06"),
        ("b", "SHIPPED", "2026-04-06"),
        ("b", "DELIVERED", "2026-04-06"),
        ("backwards", "SHIPPED", "2026-04-08"),
        ("backwards", "DELIVERED", "2026-04-07"),
        ("untimed", "SHIPPED", None),
    ]:
        log.delivery(shipment_id, status, updated_at=updated_at)
    log.delivery("a", "shipped", carrier=None)
    assert answer("carrier_performance", log) == [
        (None, 1, 0, 0, 0, None, None),
        ("Swift", 3, 3, 3, 2, 15.0, 30.0),
    ]


def test_foreign_key_audit(answer):
    orders = [
        order(1, customer_id=None),
        order(2, product_id=8),
        order(3, product_id=8),
    ]
    orders.append(order(4, product_id=9, location_id=2, ordered_at=None))
    assert answer("foreign_key_audit", orders=orders) == [
        ("customer_id", 1, 0, 0, 3, 2, 1),
        ("location_id", 0, 0, 0, 4, 2, 0),
        ("product_id", 0, 3, 2, 1, 2, 1),
        ("time_id", 1, 0, 0, 3, 365, 364),
    ]


def test_milestone_audit(answer):
    orders = [
        order(1, order_status="DELIVERED"),
        order(2, shipped_at=NOON - HOUR),
        order(3, order_status=None, shipped_at=NOON + HOUR, delivered_at=NOON),
        order(4, order_status="DELIVERED", shipped_at=NOON, delivered_at=NOON),
        order(5, order_status="CANCELLED", shipped_at=NOON, ordered_at=None),
        order(6, order_status="shipped"),
    ]
    assert answer("milestone_audit", orders=orders) == [
        ("o1", "missing_delivery_time", "DELIVERED"),
        ("o1", "missing_ship_time", "DELIVERED"),
        ("o2", "shipped_before_ordered", "PLACED"),
        ("o2", "unexpected_ship_time", "PLACED"),
        ("o3", "delivered_before_shipped", None),
        ("o3", "unexpected_delivery_time", None),
    ]


def test_late_order_gap(answer):
    orders = [
        order(1, ingested_at=END_OF_DAY),
        order(2, ingested_at=datetime(2026, 4, 5), final_amount=7),
        order(3, ingested_at=datetime(2026, 4, 9), final_amount=None),
        order(4, ingested_at=datetime(2026, 4, 30), location_id=9),
        order(5, ingested_at=None, ordered_at=datetime(2026, 3, 1)),
    ]
    assert answer("late_order_gap", orders=orders) == [
        (MARCH, 1, 0, 10, 0, None),
        (DAY, 3, 2, 17, 7, 5),
    ]


def test_ignored_order_changes(answer):
    log = shop.Log()
    ordered_at = NOON.isoformat()
    sent_at = datetime(2026, 4, 6)
    log.order("o1", ordered_at=ordered_at, final_amount=1)
    log.order("o1", ordered_at=ordered_at)
    log.order(
        "o2", sent_at, ordered_at=ordered_at, is_returned=None, customer_uuid="nobody"
    )
    log.order("o2", quantity="many")
    log.order("not stored")
    assert answer("ignored_order_changes", log, orders=[order(1), order(2)]) == [
        ("o2", sent_at, "PLACED", "PLACED", False, None, 10, 10, NOON, NOON)
    ]


def test_orphan_orders(answer):
    log = shop.Log()
    log.repeat(log.order("o1", customer_uuid="C1", product_uuid="p9"))
    log.order("b", customer_uuid="c3", product_uuid="p3", final_amount=None)
    log.order("only early", customer_uuid="c3")
    log.customer("c3")
    log.product("p3", unit_price="free")
    assert answer("orphan_orders", log) == [
        (0, 0, "o1", "unknown_customer", "C1", 10),
        (0, 2, "b", "unknown_product", "p3", None),
    ]


def test_quality_checks_before_and_after_loading_backlog(answer):
    log = shop.Log()
    log.repeat(log.order("refund", final_amount=-1, customer_uuid="c3"))
    log.customer("c3")
    log.order("sound")
    for order_uuid, customer_uuid in [
        ("sound", "c1"),
        ("o1", "c1"),
        ("orphan", "nobody"),
    ]:
        log.order(order_uuid, final_amount=-1, customer_uuid=customer_uuid)
    assert answer("quality_checks", log) == [
        ("loaded", "empty_fact", 7, True),
        ("loaded", "negative_amount", 1, False),
        ("loaded", "null_order_uuid", 0, True),
        ("stored", "empty_fact", 5, True),
        ("stored", "negative_amount", 0, True),
        ("stored", "null_order_uuid", 0, True),
    ]


def test_stream_late_orders(answer):
    log = shop.Log()
    log.order("late", ordered_at="2026-03-01T23:00:00", final_amount=5)
    log.order("too old for the calendar", ordered_at="2025-03-01")
    orders = [order(1), order(2, ordered_at=datetime(2026, 3, 1))]
    assert answer("stream_late_orders", log, orders=orders) == [
        (MARCH, "Books", "North", 2, 15, 8, 7.5, 0, 0)
    ]


LISTINGS = [
    ("a", "Home", "Lamp ", "", "0.05", "0.5", NOON),
    ("b", None, "Rug", None, "10.00", None, None),
    ("c", "Home", "x" * 101, "Loom", "1.00", "0.4", NOON),
]


def test_derive_products(answer):
    assert answer("derive_products", listings=[*LISTINGS, LISTINGS[1]]) == [
        ("a", " Lamp ", "Home", "Lamp ", "", *to_decimals("0.05", "0.03"), NOON),
        *[("b", None, None, "Rug", None, 10, None, None)] * 2,
        (
            "c",
            "Loom " + "x" * 101,
            "Home",
            "x" * 101,
            "Loom",
            *to_decimals("1.00", "0.40"),
            NOON,
        ),
    ]


def test_publish_listings(answer):
    assert answer("publish_listings", listings=LISTINGS) == [
        ("a", "a", " Lamp ", "Home", "Lamp ", "", *to_decimals("0.05", "0.03")),
        ("b", "b", None, None, "Rug", None, 10, None),
    ]
