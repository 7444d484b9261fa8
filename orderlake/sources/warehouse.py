"""Warehouse storage: the star schema, the daily aggregate and the quarantine tables."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators.keys import skip_existing
from orderlake.session import run_in_parallel
from orderlake.sources.dataset import StarSchema
from orderlake.sources.files import HIGH_COMPRESSION_CODEC
from orderlake.sources.key_table import KeyTable
from orderlake.sources.staging import ChangeSet, StagingArea
from orderlake.sources.table import Table

_ID_COLUMNS = [schema.key[0] for schema in schemas.STAR_TABLES]


def daily_sales_table(spark: SparkSession, folder: str) -> Table:
    """Return the daily aggregate table, partitioned by date so a single day can be overwritten."""
    return Table(spark, folder, schemas.DAILY_SALES, "sale_date", small_partitions=True)


class Warehouse:
    """The warehouse tables stored under one root folder.

    Orders are partitioned by sale date, so each day can be read and rewritten independently.
    The load looks up UUIDs in three key tables and never reads the star schema itself. It also
    writes to the append-only ``loaded_orders`` table, so that streams see every order exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.customers = Table(spark, folder, schemas.CUSTOMERS)
        self.products = Table(spark, folder, schemas.PRODUCTS)
        self.calendar = Table(spark, folder, schemas.CALENDAR)
        self.locations = Table(spark, folder, schemas.LOCATIONS)
        orders_schema = schemas.ORDERS.plus(sale_day="date")
        self.orders = Table(
            spark,
            folder,
            orders_schema,
            "sale_day",
            ["ingested_at"],
            codec=HIGH_COMPRESSION_CODEC,
        )
        self.daily_sales = daily_sales_table(spark, folder)
        self.rejected = Table(
            spark, folder, schemas.REJECTED_MESSAGES, sort_by=["sent_at"]
        )
        self.released = Table(
            spark, folder, schemas.RELEASED_MESSAGES, sort_by=["sent_at"]
        )
        self.faulty_orders = Table(spark, folder, schemas.QUARANTINED_ORDERS)
        self.loaded_orders = Table(
            spark, folder, schemas.LOADED_ORDERS, codec=HIGH_COMPRESSION_CODEC
        )
        self.customer_keys = KeyTable(
            spark, folder, schemas.CUSTOMER_KEYS, codec=HIGH_COMPRESSION_CODEC
        )
        self.product_keys = KeyTable(
            spark, folder, schemas.PRODUCT_KEYS, codec=HIGH_COMPRESSION_CODEC
        )
        self.order_keys = KeyTable(
            spark, folder, schemas.ORDER_KEYS, codec=HIGH_COMPRESSION_CODEC
        )

        self.dimensions = [self.customers, self.products, self.calendar, self.locations]
        self.core_tables = [*self.dimensions, self.orders, self.daily_sales]
        self.quarantines = [self.rejected, self.released, self.faulty_orders]
        self.key_tables = [self.customer_keys, self.product_keys, self.order_keys]
        self.tables = [
            *self.core_tables,
            *self.quarantines,
            *self.key_tables,
            self.loaded_orders,
        ]
        self.staging = StagingArea(spark, folder, "warehouse", self.tables)

    def create_tables(self, but: Collection[Table] = ()) -> None:
        """Create any missing tables with their declared schemas."""
        self.staging.recover()
        if self.orders.exists() and not self.order_keys.exists():
            raise ValueError(
                f"{self.folder} has no key tables; import it into a new warehouse"
            )
        for key_table in self.key_tables:
            key_table.create()
        run_in_parallel(
            self.spark,
            Table.create,
            [table for table in self.tables if table not in but],
        )

    def star(self) -> StarSchema:
        tables_by_name = {table.name: table for table in self.tables}
        return StarSchema(lambda schema: tables_by_name[schema.name].read())

    def quarantined(self, condition: Column | str = "true") -> DataFrame:
        """Return unreleased rejected messages that match ``condition``, e.g. a send time range."""
        rejected, released = (
            table.read().filter(condition) for table in (self.rejected, self.released)
        )
        return skip_existing(rejected, released, *schemas.MESSAGES.key)

    @staticmethod
    def last_id(change: ChangeSet, column: str) -> int:
        """Return an id column's high-water mark, or 0, from commit metadata (no table scan)."""
        return change.marks.get(f"last_{column}", 0)

    def take_ids(self, change: ChangeSet, df: DataFrame) -> DataFrame:
        """Stage ``df`` and reserve its ids by advancing each id column's high-water mark.

        Dangling foreign keys in orders are reserved too: if a new dimension row reused such an
        id, unrelated orders would join to it.
        """
        id_columns = [column for column in _ID_COLUMNS if column in df.columns]
        staged_df = change.stage(df, **{column: F.max(column) for column in id_columns})
        for column in id_columns:
            max_id = change.measured(staged_df, column) or 0
            change.marks[f"last_{column}"] = max(self.last_id(change, column), max_id)
        return staged_df

    @staticmethod
    def revise_days(change: ChangeSet, days: Iterable[date]) -> None:
        """Record that ``change`` alters existing orders' contribution to these days' aggregates."""
        revisions = change.marks.setdefault("revised_days", {})
        revisions |= {day.isoformat(): change.serial for day in days}

    def revised_days(self, since_serial: int) -> tuple[set[date], int]:
        """Return the days revised after commit ``since_serial``, and the latest commit's serial."""
        progress = self.staging.progress()
        revisions = progress.marks.get("revised_days", {})
        days = {
            date.fromisoformat(day)
            for day, serial in revisions.items()
            if serial > since_serial
        }
        return days, progress.serial

    def register(self, database: str) -> None:
        """Register the tables in the session catalog for SQL. Rerun to discover new partitions."""
        self.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
        for table in [*self.core_tables, *self.quarantines]:
            table_name = f"{database}.{table.name}"
            partition_clause = (
                f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({table.schema.ddl}) "
                f"USING parquet {partition_clause} LOCATION ?",
                [table_name, table.path],
            )
            if table.partition_by:
                self.spark.sql(
                    "MSCK REPAIR TABLE IDENTIFIER(?) SYNC PARTITIONS", [table_name]
                )
            self.spark.catalog.refreshTable(table_name)
