"""Commands for auxiliary streaming jobs, model training and predefined queries."""

from __future__ import annotations

import inspect
from datetime import date

from pyspark.sql import SparkSession

from orderlake.cli.arguments import Pairs
from orderlake.models.catalog import MODELS
from orderlake.plans.catalog import all_queries
from orderlake.sources.dataset import Dataset
from orderlake.sources.messages import open_message_log
from orderlake.sources.table import save_result
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming.catalog import MESSAGE_JOBS, ORDER_JOBS


def stream(
    spark: SparkSession,
    job: str,
    warehouse: str,
    output: str,
    source: str | None = None,
    every: str | None = None,
    topic: Pairs = None,
    option: Pairs = None,
) -> None:
    """Run a streaming job on a message source or on the warehouse's orders."""
    tables = Warehouse(spark, warehouse)
    if job in ORDER_JOBS:
        job_factory = ORDER_JOBS[job]
        stream_df = tables.loaded_orders.subscribe()
    elif source:
        job_factory = MESSAGE_JOBS[job]
        stream_df = open_message_log(source, topic, option).subscribe(spark)
    else:
        raise SystemExit(f"{job} reads messages and needs --source")
    job_factory(spark, output, tables.star()).start(stream_df, every).awaitTermination()


def train(
    spark: SparkSession, model: str, tables: str, cutoff: date, output: str
) -> None:
    """Train a model on orders before the cutoff date and save it with predictions and metrics."""
    MODELS[model](Dataset(spark, tables), cutoff, output)


def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> None:
    """Run a predefined query. Save the result to the output directory, or print a preview."""
    result = all_queries()[name](spark, tables)
    if output:
        save_result(result, output, name)
    else:
        result.show(truncate=False)


def queries(spark: SparkSession) -> None:
    """List the predefined queries."""
    for name, query_fn in all_queries().items():
        print(f"{name:30} {inspect.getdoc(query_fn).splitlines()[0]}")


COMMANDS = (stream, train, query, queries)
