"""Initialize a warehouse: create its tables, seed the calendar and import historical data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit

from orderlake import schemas
from orderlake.functions.calendar import day_attributes
from orderlake.operators.joins import with_location, with_sale_date
from orderlake.operators.keys import skip_existing, union_all
from orderlake.operators.skew import hint_sort_merge_join
from orderlake.schemas import Schema
from orderlake.session import run_in_parallel
from orderlake.sources.dataset import StarSchema
from orderlake.sources.table import Table
from orderlake.sources.warehouse import Warehouse

CALENDAR_START = date(2024, 1, 1)
CALENDAR_END = date(2026, 12, 31)


def set_up(
    warehouse: Warehouse,
    history: StarSchema | None = None,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> None:
    """Create the tables, import ``history`` and seed the calendar. Idempotent."""
    if history:
        import_history(warehouse, history)
    warehouse.create_tables()
    seed_calendar(warehouse, start_date, end_date)


def ensure_initialized(
    warehouse: Warehouse, history: StarSchema | None = None
) -> Warehouse:
    """Return the warehouse, running setup unless its last step (calendar seeding) has completed."""
    if not warehouse.staging.has_applied("calendar"):
        set_up(warehouse, history)
    return warehouse


def import_history(warehouse: Warehouse, history: StarSchema, *include: Schema) -> None:
    """Backfill missing rows from another star schema, preserving their IDs and values.

    Before copying, the IDs are reserved and days with new orders are marked as revised. Rerun an
    interrupted import to complete it.
    """
    warehouse.staging.recover()
    orders = history.orders
    if (
        warehouse.faulty_orders.exists()
        and not warehouse.faulty_orders.read().isEmpty()
    ):
        orders = skip_existing(
            orders, hint_sort_merge_join(warehouse.faulty_orders.read()), "order_id"
        )
    dated_orders = with_sale_date(orders, history.calendar, "left")
    history = history.replacing(
        orders=dated_orders.withColumnRenamed("sale_date", "sale_day")
    )
    copy_plan = _plan_table_copies(
        warehouse, history, {schema.name for schema in include}
    )
    warehouse.create_tables(but=[table for table, _ in copy_plan])

    source_dfs = [
        orders,
        history.customers,
        history.products,
        history.calendar,
        history.locations,
    ]
    max_id_exprs = [
        F.max(schema.key[0]).alias(schema.key[0]) for schema in schemas.STAR_TABLES
    ]
    with warehouse.staging.change("history") as change:
        warehouse.take_ids(change, union_all(source_dfs).agg(*max_id_exprs))
        if warehouse.orders.exists():
            existing_orders = hint_sort_merge_join(warehouse.orders.read())
            new_orders = skip_existing(history.orders, existing_orders, "order_id")
            warehouse.revise_days(
                change, warehouse.orders.partitions_of(new_orders) - {None}
            )
    run_in_parallel(
        warehouse.spark, lambda task: Table.append_missing(*task), copy_plan
    )


def _plan_table_copies(
    warehouse: Warehouse, history: StarSchema, include: set[str]
) -> list[tuple[Table, DataFrame]]:
    """Return (target table, source DataFrame) pairs for the selected tables and their key tables."""
    locations = hint_sort_merge_join(history.locations).withColumn(
        "found_id", col("location_id")
    )
    enriched_orders = with_location(
        history.orders, locations, "region", "found_id", how="left"
    )
    sources = [
        (history.orders, warehouse.orders, warehouse.order_keys),
        (history.customers, warehouse.customers, warehouse.customer_keys),
        (history.products, warehouse.products, warehouse.product_keys),
        (history.locations, warehouse.locations),
        (history.calendar.withColumns(day_attributes("full_date")), warehouse.calendar),
        (
            enriched_orders.withColumn("location_id", col("found_id")),
            warehouse.loaded_orders,
        ),
    ]
    selected = [
        source for source in sources if not include or source[1].name in include
    ]
    return [(table, df) for df, *tables in selected for table in tables]


def seed_calendar(warehouse: Warehouse, start_date: date, end_date: date) -> None:
    """Insert missing calendar dates from ``start_date`` to ``end_date``, inclusive."""
    day_count = (end_date - start_date).days + 1
    days = warehouse.spark.range(day_count, numPartitions=1).select(
        "id", date_add(lit(start_date), col("id").cast("int")).alias("full_date")
    )
    with warehouse.staging.change("calendar") as change:
        missing_days = skip_existing(days, warehouse.calendar.read(), "full_date")
        time_id = col("id") + 1 + warehouse.last_id(change, "time_id")
        new_rows = missing_days.withColumns(
            {"time_id": time_id, **day_attributes("full_date")}
        )
        change.append(warehouse.calendar, warehouse.take_ids(change, new_rows))
