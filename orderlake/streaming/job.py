"""Base class for streaming jobs, providing checkpointing and exactly-once table updates."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake.session import default_settings, run_in_parallel
from orderlake.sources.staging import ChangeSet, StagingArea
from orderlake.sources.table import Table

_SETTINGS = {
    # Keep state on disk rather than on the heap, and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query that keeps tables under ``folder`` up to date.

    Spark delivers each micro-batch at least once. Writes are staged under the batch's identifier,
    so they can be completed after a crash and batches that were already applied are skipped.
    """

    name: str

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *tables: Table,
        staging: StagingArea | None = None,
    ):
        self.spark = spark
        self._checkpoint = f"{folder}/checkpoints/{self.name}"
        self._tables = tables
        self._staging = staging or StagingArea(spark, folder, self.name, tables)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit only the rows a batch updates."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, change: ChangeSet) -> None:
        """Add one micro-batch's writes to ``change``. Stage the batch to read it more than once."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering at interval ``every`` or with ``availableNow``."""
        self._staging.recover()
        run_in_parallel(self.spark, lambda table: table.create(), self._tables)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with default_settings(self.spark, _SETTINGS):
            return (
                self.prepare(stream)
                .writeStream.foreachBatch(self._on_batch)
                .outputMode("update")
                .option("checkpointLocation", self._checkpoint)
                .trigger(**trigger)
                .start()
            )

    def drain(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream).awaitTermination()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Batch ids reset with a new checkpoint, so include the query id to keep the key unique.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_key = f"{query_id}-{batch_id}"
        if self._staging.has_applied(self.name, batch_key):
            # The batch must still be evaluated for Spark to commit its state and advance.
            batch.write.format("noop").mode("overwrite").save()
            return
        with self._staging.change(self.name, batch_key) as change:
            self.process(batch, change)
