"""A narrow UUID-to-id lookup table, bucketed so that a lookup shuffles only the incoming batch."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame

from orderlake.operators.skew import can_broadcast
from orderlake.session import shuffle_partitions
from orderlake.sources import files
from orderlake.sources.table import Table

BUCKETS_SETTING = "spark.orderlake.keyBuckets"


class KeyTable(Table):
    """A table bucketed by its key.

    The number of buckets is fixed when the table is created. It is read from ``BUCKETS_SETTING``
    and defaults to the session's number of shuffle partitions.
    """

    @cached_property
    def buckets(self) -> int:
        return int(files.read_text_file(self.spark, f"{self.path}.buckets"))

    def create(self) -> None:
        if not files.exists(self.spark, f"{self.path}.buckets"):
            num_buckets = self.spark.conf.get(
                BUCKETS_SETTING, str(shuffle_partitions(self.spark))
            )
            files.create_text_file(self.spark, f"{self.path}.buckets", num_buckets)
        files.create_folder(self.spark, self.path)

    def read(self) -> DataFrame:
        with self._in_catalog() as table_name:
            return self.spark.table(table_name)

    def matching(self, batch_df: DataFrame, batch_size: int) -> DataFrame:
        """Return the rows whose key occurs in ``batch_df``, without shuffling the table.

        ``batch_size`` is the batch's row count. Its keys are broadcast if it is small enough, and
        otherwise repartitioned to match the table's buckets.
        """
        keys_df = batch_df.select(self.schema.key).dropna()
        if can_broadcast(batch_size):
            keys_df = keys_df.hint("broadcast")
        else:
            keys_df = self._dealt(keys_df.distinct()).hint("shuffle_hash")
        return self.read().join(keys_df, self.schema.key, "left_semi")

    def append(self, df: DataFrame) -> None:
        self._insert(df, overwrite=False)

    def replace(self, df: DataFrame) -> None:
        self._insert(df, overwrite=True)

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        with self._in_catalog() as table_name:
            self._dealt(self.schema.conform(df)).write.insertInto(table_name, overwrite)

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.buckets, *self.schema.key)

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        """Temporarily register an external table, since bucketing requires catalog metadata."""
        table_name = f"{self.name}_{uuid.uuid4().hex}"
        options = files.unique_attempt_options() | self._file_options()
        options_sql = ", ".join(
            f"'{option}' '{value}'" for option, value in options.items()
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.schema.ddl}) USING parquet OPTIONS ({options_sql}) "
            f"CLUSTERED BY ({', '.join(self.schema.key)}) INTO {self.buckets} BUCKETS LOCATION ?",
            [files.qualify_path(self.spark, self.path)],
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
