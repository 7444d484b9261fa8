"""Streaming ingestion of messages into the star schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from orderlake.jobs.load import load_batch
from orderlake.sources.staging import ChangeSet
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming.job import StreamJob


class Ingest(StreamJob):
    """Validates messages, resolves keys, keeps each entity's first version and quarantines rejects.

    The tables hold all state, with no watermark or state store, so arbitrarily late orders are
    loaded and seen UUIDs never expire. If ``store_orders`` is false, invalid orders are still
    quarantined but valid ones are not stored.
    """

    name = "ingest"

    def __init__(self, warehouse: Warehouse, store_orders: bool = True):
        super().__init__(
            warehouse.spark,
            warehouse.folder,
            *warehouse.tables,
            staging=warehouse.staging,
        )
        self._warehouse = warehouse
        self._store_orders = store_orders

    def process(self, batch: DataFrame, change: ChangeSet) -> None:
        # The batch is scanned once per topic, so cache it to avoid rereading the source.
        batch.persist()
        try:
            load_batch(
                self._warehouse,
                change,
                batch,
                datetime.now(),
                in_log_order=True,
                store_orders=self._store_orders,
            )
        finally:
            batch.unpersist()
