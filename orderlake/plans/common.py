"""Default dates and scratch warehouse helpers shared by the queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderlake.jobs.setup import import_history
from orderlake.schemas import STAR_TABLES, Schema
from orderlake.sources.dataset import StarSchema
from orderlake.sources.scratch import create_scratch_folder
from orderlake.sources.table import Table
from orderlake.sources.warehouse import Warehouse

# The date on which the table snapshot ends and the message log begins.
SNAPSHOT_DATE = date(2026, 4, 5)
# Nightly run dates on which each of the log's two weeks is complete.
WEEKLY_RUNS = (date(2026, 4, 12), date(2026, 4, 19))
# Load timestamp used when ingesting the entire log as a backlog.
LOAD_TIME = datetime(2026, 4, 19)
# Models are trained on orders before this date and evaluated on the rest.
HOLDOUT_START = date(2026, 2, 1)


def copy_warehouse(
    spark: SparkSession, history: StarSchema, *tables: Schema
) -> Warehouse:
    """Copy ``tables`` (default: all star tables) from ``history`` to a new scratch warehouse."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    import_history(warehouse, history, *tables or STAR_TABLES)
    return warehouse


def get_added_rows(table: Table, baseline_df: DataFrame) -> DataFrame:
    """Return the rows added to ``table`` since it was copied from ``baseline_df``.

    Relies on new IDs being greater than all existing IDs.
    """
    id_col = col(table.schema.key[0])
    max_id = baseline_df.agg(F.max(id_col)).first()[0]
    return table.read() if max_id is None else table.read().filter(id_col > max_id)
