"""Maintenance jobs that modify existing orders and then refresh the daily aggregate."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, when

from orderlake.analytics.quality import FAULTS, require_quality
from orderlake.functions.times import timestamp_literal
from orderlake.jobs import compaction, daily_sales, merge
from orderlake.sources.warehouse import Warehouse


def run_maintenance(
    warehouse: Warehouse, messages: DataFrame, now: datetime
) -> set[date]:
    """Merge statuses and products, deduplicate locations, compact, and restate the affected days.

    Returns the restated days. The job is idempotent.
    """
    merge.merge_delivery_status(warehouse, messages)
    merge.upsert_latest_products(warehouse, messages, now)
    merge.conform_locations(warehouse)
    compaction.compact_warehouse(warehouse)
    return daily_sales.restate_revised_days(warehouse, now)


def quarantine_invalid_orders(warehouse: Warehouse, now: datetime) -> None:
    """Move orders that fail a data quality check to quarantine, preserving all their columns.

    Only the affected partitions are rewritten. The UUIDs remain in the key table, so these orders
    are never reloaded.
    """
    failed_check = coalesce(*[when(expr(cond), name) for name, cond in FAULTS.items()])
    with warehouse.staging.change("quarantine") as change:
        invalid_df = warehouse.orders.read().filter(" OR ".join(FAULTS.values()))
        invalid_df = change.stage(
            invalid_df.withColumns(
                {"failed_check": failed_check, "quarantined_at": timestamp_literal(now)}
            )
        )
        if days := warehouse.orders.partitions_of(invalid_df):
            valid_df = warehouse.orders.read_partitions(days).filter(
                failed_check.isNull()
            )
            change.append(warehouse.faulty_orders, invalid_df)
            change.replace_partitions(warehouse.orders, valid_df, also=days)
            warehouse.revise_days(change, days - {None})


def recover_from_quality_failure(warehouse: Warehouse, now: datetime) -> set[date]:
    """Unblock the nightly run: quarantine invalid orders, revalidate and backfill the aggregate.

    Returns the replaced days, i.e. those with added or removed orders. Raises ``QualityError``
    without modifying the aggregate if no orders remain.
    """
    quarantine_invalid_orders(warehouse, now)
    require_quality(warehouse.orders.read())
    return daily_sales.catch_up(warehouse, now)
