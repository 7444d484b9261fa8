"""Commands that load and maintain the warehouse. Do not run them concurrently."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from orderlake.cli.arguments import Pairs
from orderlake.jobs import compaction, load, merge, setup
from orderlake.jobs.upkeep import recover_from_quality_failure, run_maintenance
from orderlake.sources.dataset import Dataset
from orderlake.sources.messages import open_message_log
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming.ingest import Ingest

_MEGABYTE = 1024 * 1024


def init(
    spark: SparkSession,
    warehouse: str,
    history: str | None = None,
    span: Sequence[date] = (setup.CALENDAR_START, setup.CALENDAR_END),
) -> None:
    """Create the tables, import historical data and populate or extend the calendar dimension."""
    setup.set_up(
        Warehouse(spark, warehouse), Dataset(spark, history) if history else None, *span
    )


def ingest(
    spark: SparkSession,
    warehouse: str,
    source: str,
    every: str | None = None,
    topic: Pairs = None,
    option: Pairs = None,
) -> None:
    """Ingest the message stream, resuming from the last checkpoint."""
    messages = open_message_log(source, topic, option).subscribe(spark)
    Ingest(setup.ensure_initialized(Warehouse(spark, warehouse))).start(
        messages, every
    ).awaitTermination()


def load_backlog(
    spark: SparkSession,
    warehouse: str,
    source: str,
    topic: Pairs = None,
    option: Pairs = None,
) -> None:
    """Load all messages from a source as one batch, customers and products first."""
    messages = open_message_log(source, topic, option).read(spark)
    load.load_backlog(
        setup.ensure_initialized(Warehouse(spark, warehouse)), messages, datetime.now()
    )


def retry_orphans(spark: SparkSession, warehouse: str) -> None:
    """Load quarantined orders whose customer and product have since arrived."""
    load.retry_orphans(Warehouse(spark, warehouse), datetime.now())


def merge_deliveries(
    spark: SparkSession,
    warehouse: str,
    source: str,
    topic: Pairs = None,
    option: Pairs = None,
) -> None:
    """Update stored orders with their latest delivery status."""
    messages = open_message_log(source, topic, option).read(spark)
    merge.merge_delivery_status(Warehouse(spark, warehouse), messages)


def upsert_products(
    spark: SparkSession,
    warehouse: str,
    source: str,
    topic: Pairs = None,
    option: Pairs = None,
) -> None:
    """Upsert the latest version of each product, preserving its surrogate key."""
    messages = open_message_log(source, topic, option).read(spark)
    merge.upsert_latest_products(Warehouse(spark, warehouse), messages, datetime.now())


def conform_locations(spark: SparkSession, warehouse: str) -> None:
    """Deduplicate the location dimension and remap the orders' foreign keys."""
    merge.conform_locations(Warehouse(spark, warehouse))


def compact(
    spark: SparkSession,
    warehouse: str,
    target_mb: int = compaction.TARGET_FILE_BYTES // _MEGABYTE,
) -> None:
    """Compact the small files left by ingestion into larger ones."""
    compaction.compact_warehouse(Warehouse(spark, warehouse), target_mb * _MEGABYTE)


def upkeep(
    spark: SparkSession,
    warehouse: str,
    source: str,
    topic: Pairs = None,
    option: Pairs = None,
) -> None:
    """Run both merges, conform locations, compact, and restate changed days of the aggregate."""
    messages = open_message_log(source, topic, option).read(spark)
    run_maintenance(Warehouse(spark, warehouse), messages, datetime.now())


def recover(spark: SparkSession, warehouse: str) -> None:
    """Quarantine orders that block the nightly run and backfill the missed days."""
    recover_from_quality_failure(Warehouse(spark, warehouse), datetime.now())


COMMANDS = (
    init,
    ingest,
    load_backlog,
    retry_orphans,
    merge_deliveries,
    upsert_products,
    conform_locations,
    compact,
    upkeep,
    recover,
)
