"""Tests for streaming jobs across micro-batches, restarts and crashes."""

from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from orderlake import schemas, topics
from orderlake.analytics import sales
from orderlake.operators.joins import with_customer, with_location
from orderlake.sources import messages
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming.catalog import MESSAGE_JOBS, ORDER_JOBS
from orderlake.streaming.deliveries import DeliveryState, ShippingAlerts
from orderlake.streaming.feeds import Archive, DedupeOrders, FeedMonitor
from orderlake.streaming.ingest import Ingest
from orderlake.streaming.job import StreamJob
from orderlake.streaming.sales import LiveDailySales, SalesVelocity
from orderlake.streaming.sessions import CustomerSessions
from tests import shop
from tests.compare import collect_by_key, data_files, values

MICROSECOND = timedelta(microseconds=1)
NON_INGESTED_TABLES = {
    schemas.CALENDAR.name,
    schemas.DAILY_SALES.name,
    schemas.QUARANTINED_ORDERS.name,
}


def hours_after_log_start(hours: float) -> datetime:
    return shop.LOG_START + timedelta(hours=hours)


@pytest.fixture
def log() -> shop.Log:
    return shop.Log()


@pytest.fixture
def inbox(spark, tmp_path) -> shop.Inbox:
    return shop.Inbox(spark, tmp_path)


def crash_before_batch_commit(job: StreamJob, stream_df) -> None:
    """Simulate a crash after a micro-batch is written but before Spark commits it."""
    original_handler = job._on_batch

    def process_then_fail(batch_df, batch_id):
        original_handler(batch_df, batch_id)
        raise OSError("power cut")

    job._on_batch = process_then_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.drain(stream_df)
    del job._on_batch


def read_enriched_orders(warehouse: Warehouse) -> dict:
    star = warehouse.star()
    orders = with_location(star.orders, star.locations, "city")
    orders = with_customer(orders, star.customers, "customer_uuid", "membership_tier")
    return collect_by_key(
        orders, "order_uuid", "customer_uuid", "membership_tier", "city", "final_amount"
    )


def test_running_ingest_processes_new_messages(spark, tmp_path, log, inbox):
    warehouse = shop.warehouse(spark, tmp_path / "warehouse")
    log.customer("c3")
    query = Ingest(warehouse).start(inbox.deliver(log.rows), every="0 seconds")
    try:
        query.processAllAvailable()
        log.customer("c4")
        log.order("a", customer_uuid="c3")
        inbox.deliver(log.rows)
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        len(collect_by_key(warehouse.customers.read(), "customer_id", "customer_uuid"))
        == 4
    )
    assert read_enriched_orders(warehouse)["a"][0] == "c3"


def test_backlog_is_split_by_default_batch_size(
    spark, tmp_path, log, inbox, monkeypatch
):
    monkeypatch.setattr(messages, "BATCH_BYTES", 1)
    for uuid in "ab":
        log.order(uuid)
        inbox.deliver(log.rows)
    job = Archive(spark, str(tmp_path))
    query = job.start(messages.MessageFolder(f"{tmp_path}/inbox").subscribe(spark))
    query.awaitTermination()
    assert job.table.read().count() == 2 and query.lastProgress.batchId >= 1


@pytest.mark.parametrize("name", [Ingest.name, *MESSAGE_JOBS, *ORDER_JOBS])
def test_job_recovers_from_write_failure_on_each_table(spark, tmp_path, log, name):
    def create_job(subdir: str) -> StreamJob:
        if name == Ingest.name:
            return Ingest(Warehouse(spark, f"{tmp_path}/{subdir}"))
        return (MESSAGE_JOBS | ORDER_JOBS)[name](
            spark, f"{tmp_path}/{subdir}", shop.star(spark)
        )

    def read_output(subdir: str):
        if name == Ingest.name:
            warehouse = Warehouse(spark, f"{tmp_path}/{subdir}")
            tables = [
                *warehouse.core_tables,
                *warehouse.key_tables,
                warehouse.loaded_orders,
            ]
            row_counts = [table.read().count() for table in tables]
            return (
                read_enriched_orders(warehouse),
                values(warehouse.quarantined()),
                row_counts,
            )
        return values(create_job(subdir).table.read().drop("computed_at"))

    orders: list[dict] = []
    inbox = shop.Inbox(
        spark, tmp_path, schemas.ORDERS if name in ORDER_JOBS else schemas.MESSAGES
    )

    def send_next_batch():
        """Send a batch that writes to every table, starting in the previous batch's last hour."""
        i = len(orders)
        orders.append(shop.order(i))
        log.product(f"p{i}")
        log.customer(f"c{i}", hours_after_log_start(0))
        log.order(f"o{i}", customer_uuid=f"c{i}", product_uuid="p0")
        log.order(f"overtaking {i}", customer_uuid=f"c{i + 1}", product_uuid="p0")
        log.delivery("o0", carrier=f"carrier {i}")
        log.order(
            f"later {i}",
            hours_after_log_start(50 * (i + 1)),
            customer_uuid="c0",
            product_uuid="p0",
        )
        return inbox.deliver(orders if name in ORDER_JOBS else log.rows)

    create_job("broken").drain(send_next_batch())
    skipped_tables = {"known_orders"} | (
        NON_INGESTED_TABLES if name == Ingest.name else set()
    )
    for table_index, table in enumerate(create_job("broken")._tables):
        if table.name not in skipped_tables:
            failing_job = create_job("broken")
            failing_write = Mock(side_effect=OSError("power cut"))
            for method_name in ("append", "replace", "replace_partitions"):
                setattr(failing_job._tables[table_index], method_name, failing_write)
            with pytest.raises(StreamingQueryException, match="power cut"):
                failing_job.drain(send_next_batch())
            create_job("broken").drain(inbox.stream())
    create_job("broken").drain(send_next_batch())
    create_job("unbroken").drain(inbox.stream())
    assert read_output("broken") == read_output("unbroken")


@pytest.mark.parametrize("make", [DeliveryState, CustomerSessions])
def test_single_row_batch_does_not_rewrite_existing_files(
    spark, tmp_path, log, inbox, make
):
    job = make(spark, str(tmp_path))
    for i in range(20):
        log.order(f"o{i}", customer_uuid=f"c{i}")
        log.delivery(f"o{i}")
    job.drain(inbox.deliver(log.rows))
    files_before = data_files(job.table.log.path)

    log.order("one more")
    log.delivery("o1", "DELIVERED")
    job.drain(inbox.deliver(log.rows))
    assert files_before < data_files(job.table.log.path)
    assert job.table.read().count() == 20 < job.table.log.read().count() <= 22


def test_archive_writes_raw_messages_exactly_once(spark, tmp_path, log, inbox):
    job = Archive(spark, str(tmp_path))
    first_index = log.order("a")
    # Intentionally malformed payload.
    log.send(topics.DELIVERIES.name, b"\xff\x00")
    log.send(topics.PRODUCTS.name, None, hours_after_log_start(24))
    expected_rows = list(log.rows)
    log.repeat(first_index)
    log.send("ECOM.ORDERS", b"{}")
    crash_before_batch_commit(job, inbox.deliver(log.rows))

    log.repeat(first_index)
    expected_rows.append(log.rows[log.order("b", hours_after_log_start(23))])
    job.drain(inbox.deliver(log.rows))
    expected_df = shop.frame(spark, schemas.MESSAGES, expected_rows)
    assert values(job.table.read(), *schemas.MESSAGES.columns) == values(expected_df)
    assert data_files(
        Path(job.table.path, "topic=ecom.products", "sent_date=2026-04-06")
    )


def test_orders_are_deduplicated_regardless_of_lateness(spark, tmp_path, log, inbox):
    job = DedupeOrders(spark, str(tmp_path), shop.star(spark).orders)
    log.order("o1")
    log.order("a", quantity="many")
    log.order("a", hours_after_log_start(2), final_amount=2)
    earliest_index = log.order("a", hours_after_log_start(1), final_amount=1)
    crash_before_batch_commit(job, inbox.deliver(log.rows))

    log.repeat(earliest_index)
    log.order("a", hours_after_log_start(24 * 900), final_amount=3)
    log.order("A", final_amount=None)
    log.order("o2")
    job = DedupeOrders(spark, str(tmp_path), schemas.ORDERS.empty(spark))
    job.drain(inbox.deliver(log.rows))
    assert collect_by_key(job.table.read(), "order_uuid", "final_amount") == {
        "a": 1,
        "A": None,
    }


def test_monitor_counts_each_message_once_in_its_hourly_window(
    spark, tmp_path, log, inbox
):
    job = FeedMonitor(spark, str(tmp_path))
    late_index = log.order(
        "a", hours_after_log_start(0), ordered_at="2026-04-02T23:59:59"
    )
    log.order("b", quantity="many", ordered_at="2026-01-01")
    crash_before_batch_commit(job, inbox.deliver(log.rows))

    log.repeat(late_index)
    log.send(topics.ORDERS.name, None, hours_after_log_start(1) - MICROSECOND)
    log.order("c", hours_after_log_start(1))
    log.order("straggler", datetime(1970, 1, 1))
    job.drain(inbox.deliver(log.rows))
    metric_columns = [
        "messages",
        "malformed",
        "invalid",
        "late_orders",
        "max_delay_days",
    ]
    assert collect_by_key(job.table.read(), "window_start", *metric_columns) == {
        datetime(1970, 1, 1): (1, 0, 0, 0, None),
        hours_after_log_start(0): (3, 1, 1, 1, 3),
        hours_after_log_start(1): (1, 0, 0, 0, None),
    }


def test_stale_update_does_not_overwrite_delivery_state(spark, tmp_path, log, inbox):
    job = DeliveryState(spark, str(tmp_path))
    log.delivery("a", "DELIVERED", hours_after_log_start(30), updated_at="2026-04-08")
    log.delivery("b", "SHIPPED", carrier="First")
    log.delivery("untouched", "PLACED")
    job.drain(inbox.deliver(log.rows))

    log.delivery("a", "SHIPPED", hours_after_log_start(1), updated_at="2026-04-05")
    log.delivery("b", "LOST", hours_after_log_start(24 * 400), carrier=None)
    log.delivery("c", None)
    job.drain(inbox.deliver(log.rows))
    columns = ["status", "carrier", "first_shipped_at", "first_heard"]
    assert collect_by_key(job.table.read(), "order_uuid", *columns) == {
        "a": ("DELIVERED", "Swift", hours_after_log_start(0), date(2026, 4, 6)),
        "b": ("LOST", None, hours_after_log_start(32), date(2026, 4, 6)),
        "untouched": ("PLACED", "Swift", None, date(2026, 4, 6)),
    }


def test_shipping_alerts_are_emitted_once_after_deadline(spark, tmp_path, log, inbox):
    job = ShippingAlerts(spark, str(tmp_path))
    log.delivery("too soon", at=hours_after_log_start(1) - MICROSECOND)
    log.delivery("just before", at=hours_after_log_start(1))
    overdue_uuids = ["too soon", "silent", "too late", "small talk"]
    for uuid in [*overdue_uuids, "just before", "just in time", "flooded"]:
        log.order(uuid, hours_after_log_start(2))
    log.order("cancelled", hours_after_log_start(2), order_status="CANCELLED")
    log.delivery("small talk", "PLACED")
    job.drain(inbox.deliver(log.rows))

    log.order("silent", hours_after_log_start(40), order_status="CANCELLED")
    for hours in range(-60, 51, 7):
        log.delivery("flooded", at=hours_after_log_start(hours))
    log.delivery("just in time", at=hours_after_log_start(50))
    job.drain(inbox.deliver(log.rows))
    assert job.table.read().isEmpty()

    log.delivery("too late", at=hours_after_log_start(50) + MICROSECOND)
    log.order("waiting", hours_after_log_start(51))
    log.send("ecom.reviews", b"{}", hours_after_log_start(99))
    crash_before_batch_commit(job, inbox.deliver(log.rows))
    job.drain(inbox.stream())
    assert collect_by_key(job.table.read(), "order_uuid", "deadline") == dict.fromkeys(
        overdue_uuids, hours_after_log_start(50)
    )


def test_sessions_span_batch_and_day_boundaries(spark, tmp_path, log, inbox):
    job = CustomerSessions(spark, str(tmp_path))
    log.order("a", hours_after_log_start(23))
    log.order("b", hours_after_log_start(23.5), final_amount=None)
    log.order("x", hours_after_log_start(23.5), customer_uuid="c2")
    job.drain(inbox.deliver(log.rows))

    log.order("c", hours_after_log_start(24))
    log.order("a", hours_after_log_start(24.25))
    log.order("d", hours_after_log_start(24.5) + MICROSECOND)
    job.drain(inbox.deliver(log.rows))
    assert values(job.table.read().drop("end_date")) == [
        ("c1", hours_after_log_start(23), hours_after_log_start(24), 3, 20),
        (
            "c1",
            hours_after_log_start(24.5) + MICROSECOND,
            hours_after_log_start(24.5) + MICROSECOND,
            1,
            10,
        ),
        ("c2", hours_after_log_start(23.5), hours_after_log_start(23.5), 1, 10),
    ]


def test_live_daily_sales_counts_late_orders_once_and_preserves_other_partitions(
    spark, tmp_path
):
    inbox = shop.Inbox(spark, tmp_path, schemas.ORDERS)
    locations = list(shop.LOCATIONS)
    job = LiveDailySales(spark, str(tmp_path), shop.star(spark, locations=locations))
    orders = [*shop.ORDERS, shop.order(6, ordered_at=datetime(2026, 4, 1))]
    job.drain(inbox.deliver(orders))
    unaffected_files = data_files(f"{job.table.path}/sale_date=2026-04-01")

    locations.append({"location_id": 3, "region": None})
    orders.append(shop.order(7, final_amount=None, ingested_at=None))
    orders.append(shop.order(8, location_id=3, ordered_at=datetime(2026, 1, 1)))
    crash_before_batch_commit(job, inbox.deliver(orders))
    job.drain(inbox.stream())
    expected_df = sales.daily_sales(shop.star(spark, orders, locations=locations))
    assert values(job.table.read(), *sales.DAILY_COLUMNS) == values(expected_df)
    assert unaffected_files <= data_files(job.table.path)


def test_sales_velocity_counts_each_order_in_four_sliding_windows(spark, tmp_path):
    inbox = shop.Inbox(spark, tmp_path, schemas.ORDERS)
    job = SalesVelocity(spark, str(tmp_path), shop.star(spark))
    orders = [
        shop.order(
            1,
            ingested_at=hours_after_log_start(6),
            final_amount=None,
            order_status="CANCELLED",
        )
    ]
    job.drain(inbox.deliver(orders))
    orders += [
        shop.order(2, ingested_at=hours_after_log_start(6) - MICROSECOND),
        shop.order(3, ingested_at=None),
    ]
    job.drain(inbox.deliver(orders))
    metric_columns = ["total_orders", "total_revenue", "cancelled_orders"]
    assert collect_by_key(job.table.read(), "window_start", *metric_columns) == {
        hours_after_log_start(-18): (1, 10, 0),
        hours_after_log_start(-12): (2, 10, 1),
        hours_after_log_start(-6): (2, 10, 1),
        hours_after_log_start(0): (2, 10, 1),
        hours_after_log_start(6): (1, 0, 1),
    }
