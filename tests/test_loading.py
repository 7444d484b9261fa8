"""Tests for warehouse setup and message loading."""

from datetime import date, datetime
from unittest.mock import Mock

import pytest

from orderlake import topics
from orderlake.analytics.feed_audits import reconcile_messages
from orderlake.jobs import setup
from orderlake.operators.joins import with_customer, with_location, with_sale_date
from orderlake.sources.warehouse import Warehouse
from tests import shop
from tests.compare import collect_by_key, data_files, values
from tests.shop import ABSENT

LOAD_TIME = datetime(2026, 4, 19)
# Orphaned foreign key: an existing order references this ID, but no customer has it.
UNKNOWN_CUSTOMER_ID = 70
EXISTING_ORDERS = [*shop.ORDERS, shop.order(6, customer_id=UNKNOWN_CUSTOMER_ID)]


def build_edge_case_log() -> tuple[shop.Log, dict[int, str]]:
    """Return a log of edge-case messages and the rejection reasons expected when streaming it."""
    log, reject_reasons = shop.Log(), {}
    log.customer("c1", membership_tier="PREMIUM")
    reject_reasons[log.customer("c3", age="old")] = "bad_value"
    log.repeat(
        log.customer("c3", membership_tier="PRIME", email=None, created_at="2001-01-01")
    )
    log.customer("c3", membership_tier="PREMIUM")
    log.product("p3", unit_price=1.005)

    log.order("o1", order_status="CANCELLED")
    reject_reasons[log.order("resent", is_returned=ABSENT)] = "missing_field"
    log.order(
        "resent",
        customer_uuid="c3",
        product_uuid="p3",
        final_amount=999,
        is_returned=None,
    )
    log.order("resent", final_amount=1)
    log.order("undated", ordered_at=ABSENT, region=ABSENT)
    log.order("stray", ordered_at="1970-01-01")
    log.order("late", ordered_at="2026-03-10T23:59:59")

    orphan = log.order("orphan", customer_uuid="nobody", product_uuid="nothing")
    log.repeat(orphan)
    reject_reasons[orphan] = "unknown_customer"
    reject_reasons[log.order("padded", product_uuid="p1 ")] = "unknown_product"
    reject_reasons[log.order("early", customer_uuid="c4")] = "unknown_customer"
    log.customer("c4")
    same_time = datetime(2026, 4, 6)
    log.order("tied", at=same_time, customer_uuid="c5")
    log.customer("c5", at=same_time)

    log.delivery("o4", "DELIVERED")
    log.delivery("o4", updated_at="yesterday")
    # Intentionally malformed payload.
    reject_reasons[log.send(topics.DELIVERIES.name, b"\xff")] = "malformed"
    log.send("ecom.reviews", b"{")
    return log, reject_reasons


def read_new_orders(warehouse: Warehouse):
    star = warehouse.star()
    orders = with_location(
        star.orders.filter("order_id > 6"), star.locations, "region", "state"
    )
    orders = with_customer(orders, star.customers, "customer_uuid")
    return with_sale_date(orders, star.calendar, "left")


def test_setup_creates_tables_and_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    setup.set_up(warehouse, shop.star(spark))
    for table in warehouse.tables:
        assert dict(table.read().dtypes) == table.schema.types
    calendar = collect_by_key(warehouse.calendar.read(), "full_date", "time_id")
    assert len(set(calendar.values())) == 1096
    assert calendar[shop.DAY] == shop.time_id(shop.DAY)

    files_before = data_files(tmp_path)
    setup.set_up(warehouse, shop.star(spark))
    assert data_files(tmp_path) == files_before


def test_ensure_initialized_completes_interrupted_setup(spark, tmp_path):
    failing_warehouse = Warehouse(spark, str(tmp_path))
    failing_warehouse.order_keys.append = Mock(side_effect=OSError)
    with pytest.raises(OSError):
        setup.ensure_initialized(failing_warehouse, shop.star(spark))
    warehouse = setup.ensure_initialized(
        Warehouse(spark, str(tmp_path)), shop.star(spark)
    )
    assert warehouse.order_keys.read().count() == warehouse.orders.read().count() == 5


def test_ensure_initialized_rejects_orders_table_without_key_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.orders.create()
    with pytest.raises(ValueError, match="no key tables"):
        setup.ensure_initialized(warehouse)
