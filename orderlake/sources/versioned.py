"""A merge-on-read table for large datasets where each micro-batch updates only a few rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from orderlake.schemas import Schema
from orderlake.sources.staging import ChangeSet
from orderlake.sources.table import Table

# After this many commits, the partitions they modified are compacted to drop superseded rows.
CHANGES_PER_COMPACTION = 100


class VersionedTable:
    """Appends changed rows to ``log`` with a ``version`` and reads the latest version per key.

    A row's partition must not change. To move a row, delete it and insert it under another key.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: Schema, partition_by: str
    ):
        self.schema = schema
        types = schema.types | {"version": "bigint", "is_removed": "boolean"}
        log_schema = Schema(schema.name, [*schema.key, "version"], **types)
        self.log = Table(spark, folder, log_schema, partition_by)

    def read(self) -> DataFrame:
        return self._latest(self.log.read()).select(self.schema.columns)

    def read_since(self, start_date: date) -> DataFrame:
        return self._latest(self.log.read_since(start_date)).select(self.schema.columns)

    def update(
        self, change: ChangeSet, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` and write tombstones for ``removed``. No key may appear in both."""
        version_expr = f"{change.serial}L AS version"
        updates_df = self.schema.conform(rows, version_expr, "false AS is_removed")
        if removed is not None:
            updates_df = updates_df.union(
                self.schema.conform(removed, version_expr, "true AS is_removed")
            )

        compaction_key = f"{self.schema.name}_compacted"
        last_compacted = change.marks.get(compaction_key, 0)
        if change.serial - last_compacted < CHANGES_PER_COMPACTION:
            change.append(self.log, updates_df)
            return
        updates_df = change.stage(updates_df)
        partitions = self.log.partitions_of(
            self.log.read().filter(f"version > {last_compacted}").union(updates_df)
        )
        compacted_df = self._latest(
            self.log.read_partitions(partitions).union(updates_df)
        )
        change.replace_partitions(self.log, compacted_df, also=partitions)
        change.marks[compaction_key] = change.serial

    def _latest(self, log_df: DataFrame) -> DataFrame:
        keys = [*self.schema.key, *self.log.partitions]
        latest_row = max_by(struct(*log_df.drop(*keys).columns), "version").alias("row")
        return (
            log_df.groupBy(keys)
            .agg(latest_row)
            .select(*keys, "row.*")
            .filter("NOT is_removed")
        )
