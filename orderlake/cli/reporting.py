"""Commands that refresh the daily aggregate and the dashboard extracts."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from orderlake.cli.arguments import Pairs
from orderlake.jobs import daily_sales, extracts
from orderlake.jobs.nightly import REPORTS, NightlyReport, run_end_to_end, run_nightly
from orderlake.sources.database import Database
from orderlake.sources.dataset import Dataset
from orderlake.sources.messages import open_message_log
from orderlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def nightly(spark: SparkSession, warehouse: str, run_date: date | None = None) -> None:
    """Run quality checks, refresh yesterday's aggregate, and save the category and health reports.

    If a database is configured, the refreshed day is also published to it.
    """
    tables = Warehouse(spark, warehouse)
    database = Database.from_settings(spark)
    _show_report(
        run_nightly(
            tables.star(), tables.daily_sales, run_date or date.today(), database
        )
    )


def run(
    spark: SparkSession,
    warehouse: str,
    source: str,
    output: str,
    run_date: date | None = None,
    history: str | None = None,
    topic: Pairs = None,
    option: Pairs = None,
) -> None:
    """Run end to end: initialize if needed, ingest new messages, run the nightly job and export."""
    report = run_end_to_end(
        open_message_log(source, topic, option),
        Warehouse(spark, warehouse),
        output,
        run_date or date.today(),
        Dataset(spark, history) if history else None,
        Database.from_settings(spark),
    )
    _show_report(report)


def refresh(spark: SparkSession, warehouse: str, days: Sequence[date]) -> None:
    """Recompute the daily aggregate for the given dates."""
    tables = Warehouse(spark, warehouse)
    daily_sales.refresh_days(tables.star(), tables.daily_sales, days, datetime.now())


def refresh_late(
    spark: SparkSession, warehouse: str, overlap: timedelta = timedelta(hours=1)
) -> None:
    """Recompute the daily aggregate for dates with late-arriving or updated orders."""
    days = daily_sales.catch_up(Warehouse(spark, warehouse), datetime.now(), overlap)
    log.info("refreshed %d days", len(days))


def backfill(
    spark: SparkSession, warehouse: str, span: Sequence[date] | None = None
) -> None:
    """Rebuild the daily aggregate for all dates or for a date range."""
    tables = Warehouse(spark, warehouse)
    daily_sales.backfill(tables.star(), tables.daily_sales, datetime.now(), span)


def export(spark: SparkSession, warehouse: str, output: str) -> None:
    """Write the four dashboard extracts as CSV and as typed tables, and print their sizes."""
    tables = Warehouse(spark, warehouse)
    datasets = extracts.dashboard_datasets(tables.star(), tables.daily_sales.read())
    extracts.export_bundle(datasets, output).show(truncate=False)


def _show_report(report: NightlyReport) -> None:
    log.info("the whole reports are in the table %s; a preview follows", REPORTS.name)
    report.categories.show(truncate=False)
    report.health.show(truncate=False)


COMMANDS = (nightly, run, refresh, refresh_late, backfill, export)
