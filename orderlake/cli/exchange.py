"""Commands that exchange data with topics, CSV files and a relational database."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession

from orderlake import schemas
from orderlake.cli.arguments import Pairs
from orderlake.jobs import database_sync, extracts, publish
from orderlake.sources.csv_files import read_lines
from orderlake.sources.database import Database
from orderlake.sources.dataset import Dataset
from orderlake.sources.messages import open_message_log
from orderlake.sources.warehouse import Warehouse


def publish_drafts(
    spark: SparkSession,
    tables: str,
    records: str,
    sink: str,
    output: str,
    topic: Pairs = None,
    option: Pairs = None,
) -> None:
    """Price draft orders and publish their events. Write rejects to the output directory."""
    drafts = spark.read.schema(schemas.ORDER_DRAFTS.ddl).parquet(records)
    publish.publish_drafts(
        drafts, Dataset(spark, tables), open_message_log(sink, topic, option), output
    )


def publish_listings(
    spark: SparkSession,
    records: str,
    sink: str,
    output: str,
    topic: Pairs = None,
    option: Pairs = None,
) -> None:
    """Publish catalog listings as product events. Write rejects to the output directory."""
    listings = spark.read.schema(schemas.CATALOG_ENTRIES.ddl).parquet(records)
    publish.publish_listings(listings, open_message_log(sink, topic, option), output)


def publish_warehouse(
    spark: SparkSession,
    tables: str,
    sink: str,
    topic: Pairs = None,
    option: Pairs = None,
) -> None:
    """Replay every stored customer, product and order as an event."""
    publish.publish_warehouse(
        Dataset(spark, tables), open_message_log(sink, topic, option)
    )


def read_extracts(spark: SparkSession, records: str, output: str) -> None:
    """Read CSV order extracts into one typed table, quarantining invalid lines."""
    extracts.import_order_extracts(read_lines(spark, records), output)


def database_import(
    spark: SparkSession, output: str, overlap: timedelta = timedelta(0)
) -> None:
    """Incrementally import new orders from the database into files."""
    database_sync.OrderImport(spark, output).run(_database(spark), overlap)


def database_publish(
    spark: SparkSession, warehouse: str, days: Sequence[date] | None = None
) -> None:
    """Overwrite the database's daily aggregate from the warehouse, for all or selected dates."""
    aggregate = Warehouse(spark, warehouse).daily_sales.read()
    database_sync.publish_daily_sales(_database(spark), aggregate, days)


def database_publish_star(spark: SparkSession, tables: str, output: str) -> None:
    """Append new star-schema rows to the database. Quarantine orders with invalid foreign keys."""
    database_sync.publish_star(_database(spark), Dataset(spark, tables), output)


def database_import_star(spark: SparkSession, warehouse: str) -> None:
    """Import new rows from the database's orders and four dimension tables into a warehouse."""
    database_sync.import_star(_database(spark), Warehouse(spark, warehouse))


def _database(spark: SparkSession) -> Database:
    database = Database.from_settings(spark)
    if database is None:
        raise SystemExit("set spark.orderlake.jdbc.url or ORDERLAKE_JDBC_URL")
    return database


COMMANDS = (
    publish_drafts,
    publish_listings,
    publish_warehouse,
    read_extracts,
    database_import,
    database_publish,
    database_publish_star,
    database_import_star,
)
