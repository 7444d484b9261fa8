"""Queries for the daily aggregate, nightly batch, sales reports and dashboard extracts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from orderlake.analytics import sales
from orderlake.analytics.quality import QualityError
from orderlake.jobs import extracts, nightly
from orderlake.jobs.daily_sales import backfill, stamped
from orderlake.jobs.database_sync import publish_daily_sales
from orderlake.operators.joins import filter_days
from orderlake.operators.keys import union_all
from orderlake.plans.common import SNAPSHOT_DATE, WEEKLY_RUNS
from orderlake.schemas import DAILY_SALES, MONEY_TOTAL
from orderlake.sources.database import Database
from orderlake.sources.dataset import Dataset
from orderlake.sources.scratch import materialize, create_scratch_folder
from orderlake.sources.warehouse import Warehouse, daily_sales_table
from orderlake.streaming.replay import Replay


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by day, category and region directly from the orders."""
    return sales.daily_sales(Dataset(spark, data_dir))


def yesterday_sales(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Aggregate the previous day's sales by category and region without scanning other days."""
    return sales.daily_sales(
        filter_days(Dataset(spark, data_dir), [today - timedelta(days=1)])
    )


def daily_sales_backfill(
    spark: SparkSession, data_dir: str, span: tuple[date, date] | None = None
) -> DataFrame:
    """Backfill the daily aggregate for ``span`` (default: all dates) and read it back."""
    table = daily_sales_table(spark, create_scratch_folder(spark, "aggregate"))
    backfill(Dataset(spark, data_dir), table, datetime.now(), span)
    return table.read().select(sales.DAILY_COLUMNS)


def daily_sales_to_database(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Publish the full daily aggregate to the database, republish yesterday and read it all back.

    This overwrites the aggregate in the configured database. If none is configured, a temporary
    embedded database is used.
    """
    database = Database.from_settings(spark) or Database.embedded(spark)
    aggregate_df = materialize(stamped(daily_sales(spark, data_dir), datetime.now()))
    publish_daily_sales(database, aggregate_df)
    publish_daily_sales(database, aggregate_df, [today - timedelta(days=1)])
    return database.read(DAILY_SALES, split_on="agg_id").select(sales.DAILY_COLUMNS)


def nightly_batch(
    spark: SparkSession, data_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Run the nightly batch and return its three reports, or no rows if a quality check fails."""
    table = daily_sales_table(spark, create_scratch_folder(spark, "aggregate"))
    try:
        return nightly.run_nightly(Dataset(spark, data_dir), table, run_date).combined
    except QualityError:
        return nightly.REPORTS.empty(spark)


def events_to_dashboard(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = WEEKLY_RUNS
) -> DataFrame:
    """Process the message log end to end, summarizing the same warehouse after each run."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "shop")
    warehouse = Warehouse(spark, f"{folder}/warehouse")
    replay = Replay(dataset.messages, "sent_at")
    summary_dfs = []
    for run_date in run_dates:
        replay.deliver(until=None if run_date == run_dates[-1] else run_date)
        failed_check = None
        try:
            source = replay.messages()
            nightly.run_end_to_end(
                source, warehouse, f"{folder}/exports", run_date, history=dataset
            )
        except QualityError as error:
            failed_check = error.check_name
        summary_df = warehouse.daily_sales.read().select(
            lit(run_date).alias("run_date"),
            lit(warehouse.orders.read().count()).cast("bigint").alias("fact_rows"),
            lit(failed_check).cast("string").alias("failed_check"),
            count("*").alias("aggregate_rows"),
            expr("nvl(sum(total_orders), 0) AS aggregate_orders"),
            F.sum("total_revenue").cast(MONEY_TOTAL).alias("aggregate_revenue"),
        )
        summary_dfs.append(materialize(summary_df))
    return union_all(summary_dfs)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all-time sales by category, in descending order."""
    dataset = Dataset(spark, data_dir)
    return sales.revenue_by_category(dataset.orders, dataset.products)


def revenue_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all-time sales, cancellations and returns by category and brand, highest first."""
    dataset = Dataset(spark, data_dir)
    return sales.revenue_by_brand(dataset.orders, dataset.products)


def order_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time order metrics as a single row."""
    return sales.order_health(Dataset(spark, data_dir).orders)


def orders_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize orders with their customer, product, calendar and location attributes."""
    return sales.orders_full(Dataset(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lifetime sales by customer."""
    dataset = Dataset(spark, data_dir)
    return sales.customer_summary(dataset.orders, dataset.customers)


def revenue_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and profit by every combination of country, brand and category."""
    return sales.revenue_by_dimension(Dataset(spark, data_dir))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count, revenue and share by order status."""
    return sales.status_breakdown(Dataset(spark, data_dir).orders)


def tier_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accounts, buyers and sales by membership tier."""
    dataset = Dataset(spark, data_dir)
    return sales.tier_segments(dataset.orders, dataset.customers)


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, cancellations and returns by delivery region."""
    dataset = Dataset(spark, data_dir)
    return sales.regional_performance(dataset.orders, dataset.locations)


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four dashboard extracts and return a manifest built from the published bundle."""
    dataset = Dataset(spark, data_dir)
    extract_dfs = extracts.dashboard_datasets(dataset, sales.daily_sales(dataset))
    return extracts.export_bundle(extract_dfs, create_scratch_folder(spark, "exports"))


def read_order_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records from the CSV order extracts into one typed table."""
    lines_df = Dataset(spark, data_dir).extract_lines.filter("line_no != 1")
    return extracts.import_order_extracts(
        lines_df, create_scratch_folder(spark, "extracts")
    )


def infer_extract_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type each CSV extract column would have on import."""
    return extracts.infer_extract_types(Dataset(spark, data_dir).extract_lines)
