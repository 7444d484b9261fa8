"""Tests for the physical plan properties that queries rely on to scale."""

import io
import re
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path
from threading import Lock

import pytest
from pyspark.sql.functions import expr

from orderlake import schemas, topics
from orderlake.analytics import sales
from orderlake.jobs.setup import set_up
from orderlake.models.unusual_orders import unusual_order_scores
from orderlake.operators import skew
from orderlake.operators.decoding import feed
from orderlake.operators.joins import filter_days
from orderlake.plans import audits, insights, reports
from orderlake.session import default_settings
from orderlake.sources import staging
from orderlake.sources.dataset import Dataset
from orderlake.sources.scratch import materialize
from orderlake.sources.table import Table
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming.ingest import Ingest
from orderlake.streaming.replay import Replay
from orderlake.streaming.sales import LiveDailySales, SalesVelocity
from tests import shop

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000

# Plans are captured from stdout, which needs a lock because jobs stage from multiple threads.
STDOUT_LOCK = Lock()
# AQE skew thresholds, scaled down for the test tables and eight partitions.
AQE_SKEW_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}

REPORTS = [
    reports.daily_sales,
    reports.revenue_by_brand,
    reports.orders_full,
    reports.customer_summary,
    reports.revenue_by_dimension,
    reports.status_breakdown,
    reports.tier_segments,
    audits.foreign_key_audit,
    audits.orphan_orders,
    audits.reconcile_reports,
    insights.cohort_retention,
    insights.orders_in_transit,
    insights.top_products,
    insights.approx_best_sellers,
]


def get_query_plan(df, mode: str = "formatted") -> str:
    with STDOUT_LOCK, redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.fixture
def large_tables(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("query", REPORTS, ids=lambda query: query.__name__)
def test_no_python_udfs_cross_joins_or_non_calendar_broadcasts(
    spark, data_dir, large_tables, query
):
    plan = get_query_plan(query(spark, data_dir))
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)
    for columns in re.findall(r"\) BroadcastExchange\nInput \[\d+\]: \[(.*)\]", plan):
        assert set(re.findall(r"(\w+)#", columns)) <= {
            "time_id",
            "full_date",
            "sale_date",
        }


@pytest.mark.parametrize(
    "report, hot_joins",
    [(sales.daily_sales, 1), (sales.orders_full, 2), (unusual_order_scores, 2)],
)
def test_hot_key_triggers_skew_join(spark, data_dir, large_tables, report, hot_joins):
    dataset = Dataset(spark, data_dir)
    skewed_keys = {
        key: expr(f"IF(order_id % 3 = 0, 1, {key})")
        for key in ("customer_id", "product_id")
    }
    star = dataset.replacing(
        orders=materialize(dataset.orders.withColumns(skewed_keys).repartition(8))
    )
    with default_settings(spark, AQE_SKEW_CONF):
        report_df = report(star)
        report_df.collect()
    assert get_query_plan(report_df, "simple").count("Join(skew=true)") >= hot_joins


def test_report_prunes_unused_columns(spark, data_dir):
    plan = get_query_plan(reports.revenue_by_category(spark, data_dir))
    scans = re.findall("ReadSchema: struct<(.*)>", plan)
    assert {name for scan in scans for name in re.findall(r"(\w+):", scan)} == {
        "product_id",
        "final_amount",
        "profit",
        "category",
    }


def test_day_filter_prunes_partitions(spark, tmp_path):
    orders = [shop.order(1), shop.order(2, ordered_at=datetime(2026, 3, 1))]
    star = filter_days(
        shop.warehouse(spark, tmp_path, orders=orders).star(), [shop.DAY]
    )
    plan = get_query_plan(sales.daily_sales(star))
    assert re.search(r"PartitionFilters: .*sale_day#\d+ = 2026-04-04", plan)
    assert f"EqualTo(time_id,{shop.time_id(shop.DAY)})" in plan


def test_top_products_applies_partial_limit_before_shuffle(spark, data_dir):
    assert "row_number(), 10, Partial" in get_query_plan(
        insights.top_products(spark, data_dir)
    )


@pytest.mark.parametrize("topic", topics.ALL_TOPICS, ids=lambda topic: topic.name)
def test_feed_parses_json_once_and_codegen_stays_under_jit_limit(
    spark, data_dir, topic
):
    events_df = feed(Dataset(spark, data_dir).messages, topic)
    plan = get_query_plan(events_df)
    assert plan.count("from_json(") == 1
    assert f"EqualTo(topic,{topic.name})" in plan
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(events_df, "codegen")
    )
    assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


@pytest.fixture
def staged_plans(monkeypatch, large_tables) -> list[str]:
    """Capture each staged DataFrame's executed plan, treating batches as too large to broadcast."""
    plans, original_write = [], staging.write_down

    def write_and_capture_plan(df, path, spark):
        staged_df = original_write(df, path, spark)
        df.collect()
        plans.append(get_query_plan(df, "simple").partition("== Initial Plan ==")[0])
        return staged_df

    monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(staging, "write_down", write_and_capture_plan)
    return plans


@pytest.fixture
def whole_paths(spark):
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def test_restarted_ingest_avoids_stored_table_shuffles_and_id_scans(
    spark, tmp_path, whole_paths, staged_plans
):
    warehouse_dir = shop.warehouse(spark, tmp_path / "shop").folder
    log = shop.Log()
    log.customer("c3")
    log.order("a", customer_uuid="c3")
    staged_plans.clear()
    Ingest(Warehouse(spark, warehouse_dir)).drain(
        shop.Inbox(spark, tmp_path).deliver(log.rows)
    )

    scanned_tables = set(re.findall(rf"{warehouse_dir}/(\w+)", "".join(staged_plans)))
    key_tables = {"customer_keys", "product_keys", "order_keys"}
    assert scanned_tables == key_tables | {"dim_time", "rejected_messages", "staging"}
    for plan in (plan for plan in staged_plans if "_keys]" in plan):
        plan_above_scan, scan = re.split(r"FileScan parquet spark_catalog", plan)
        assert "Exchange" not in plan_above_scan and "Bucketed: true" in scan


def test_hot_customer_key_in_micro_batch_triggers_skew_join(
    spark, tmp_path, staged_plans
):
    warehouse = shop.warehouse(spark, tmp_path / "shop")
    log = shop.Log()
    for i in range(9000):
        log.order(f"o{i}", customer_uuid=f"c{i}" if i % 3 else "c1")
    with default_settings(spark, AQE_SKEW_CONF):
        Ingest(warehouse).drain(shop.Inbox(spark, tmp_path).deliver(log.rows))
    assert "Join(skew=true) [customer_uuid" in "".join(staged_plans)


@pytest.mark.parametrize(
    "make, keys",
    [(LiveDailySales, ["location_id", "product_id"]), (SalesVelocity, ["product_id"])],
)
def test_live_sales_push_down_batch_key_ranges_without_replicating_dimensions(
    spark, tmp_path, whole_paths, staged_plans, make, keys
):
    star = shop.warehouse(spark, tmp_path / "shop").star()
    inbox = shop.Inbox(spark, tmp_path, schemas.ORDERS)
    staged_plans.clear()
    stream_df = inbox.deliver([shop.order(1, product_id=2, location_id=2)])
    make(spark, str(tmp_path), star).drain(stream_df)
    plans = "".join(staged_plans)
    assert all(
        f"GreaterThanOrEqual({key},2), LessThanOrEqual({key},2)" in plans
        for key in keys
    )
    assert "Generate" not in plans


def extract_broadcast_columns(*plans: str) -> set[str]:
    inputs = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: \[(.*)\]", "".join(plans)
    )
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def capture_input_plans(monkeypatch, *method_names: str) -> list[str]:
    """Patch the given Table methods to append each input DataFrame's plan to the returned list."""
    plans = []

    def with_plan_capture(method):
        def wrapper(table, df):
            plans.append(get_query_plan(df))
            return method(table, df)

        return wrapper

    for name in method_names:
        monkeypatch.setattr(Table, name, with_plan_capture(getattr(Table, name)))
    return plans


def test_setup_rerun_broadcasts_only_calendar(spark, tmp_path, monkeypatch):
    warehouse = shop.warehouse(spark, tmp_path / "shop", orders=shop.ORDERS[:2])
    history = shop.star(spark).replacing(
        locations=materialize(shop.star(spark).locations)
    )
    plans = capture_input_plans(monkeypatch, "append", "partitions_of")
    set_up(warehouse, history, shop.FIRST_DAY, shop.FIRST_DAY)
    assert plans and extract_broadcast_columns(*plans) <= {
        "time_id",
        "sale_date",
        "sale_day",
    }
    for table in (warehouse.orders, warehouse.order_keys, warehouse.loaded_orders):
        assert table.read().count() == len(shop.ORDERS)


def test_orders_full_broadcasts_only_calendar_despite_small_size_estimates(
    spark, tmp_path
):
    plan = get_query_plan(sales.orders_full(shop.warehouse(spark, tmp_path).star()))
    assert extract_broadcast_columns(plan) == {"time_id", "sale_date"}


def test_messages_orders_and_keys_use_zstd_compression(spark, tmp_path):
    warehouse = shop.warehouse(spark, tmp_path)
    log = shop.Log()
    log.order("a")
    replay = Replay(log.frame(spark), "sent_at")
    replay.run(Ingest(warehouse), batches=1)
    tables = [warehouse.orders, warehouse.loaded_orders, *warehouse.key_tables]
    for path in [replay.inbox, *(table.path for table in tables)]:
        assert {file.suffixes[-2] for file in Path(path).rglob("*.parquet")} == {
            ".zstd"
        }
