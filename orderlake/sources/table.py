"""A Parquet table with a declared schema and one writer at a time."""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from orderlake.operators.keys import skip_existing
from orderlake.operators.skew import hint_sort_merge_join
from orderlake.schemas import Schema
from orderlake.session import default_settings, shuffle_partitions
from orderlake.sources import files

# If present, this column overrides the default layout: rows are written to one file per value.
FILE_NO = "_file_no"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def save_result(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` with a job's result and read it back."""
    df.write.mode("overwrite").parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


@dataclass
class Table:
    """A Parquet table named ``schema.name``, stored under ``folder``.

    ``small_partitions`` writes a single file per partition, which suits aggregates. Otherwise
    adaptive query execution sizes the files, splitting large partitions and coalescing small ones.
    A partition value is a tuple unless there is exactly one partition column, so an unpartitioned
    table has the single partition ``()``. ``None`` represents null.
    ``codec`` overrides the session's compression codec for new files.
    """

    spark: SparkSession
    folder: str
    schema: Schema
    partition_by: str | tuple[str, ...] = ()
    sort_by: Sequence[str] = ()
    small_partitions: bool = False
    codec: str | None = None

    @property
    def name(self) -> str:
        return self.schema.name

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    @property
    def partitions(self) -> list[str]:
        """The partition column names."""
        return (
            [self.partition_by]
            if isinstance(self.partition_by, str)
            else [*self.partition_by]
        )

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if self.partition_by:
            files.create_folder(self.spark, self.path)
        elif not self.exists():
            self.schema.empty(self.spark).write.parquet(self.path)

    def read(self) -> DataFrame:
        """Read the table's current rows. Later appends are not visible in the result."""
        return self._scan([self.path])

    def read_partitions(self, partition_values: Collection) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        folders = map(self._folder_of, partition_values)
        return self._scan(
            [folder for folder in folders if files.exists(self.spark, folder)]
        )

    def read_since(self, start_date: date) -> DataFrame:
        """Read the date partitions on or after ``start_date``."""
        folders = [
            f"{self.path}/{name}"
            for name in files.list_child_names(self.spark, self.path)
        ]
        first = self._folder_of(start_date)
        last = self._folder_of(date.max)
        return self._scan([folder for folder in folders if first <= folder <= last])

    def subscribe(self) -> DataFrame:
        """Read the table as a file stream. Only valid for append-only tables."""
        return self.spark.readStream.schema(self.schema.ddl).parquet(self.path)

    def data_files(self) -> DataFrame:
        """Return each file's partition, ``rows`` and ``bytes`` without reading data columns."""
        df = self.spark.read.schema(self.schema.ddl).parquet(self.path)
        file_size = col("_metadata.file_size").alias("bytes")
        by_file = df.groupBy(*self.partitions, "_metadata.file_name", file_size)
        return by_file.agg(count("*").alias("rows"))

    def partitions_of(self, df: DataFrame) -> set:
        """Return the distinct partition values in ``df``."""
        return set(self.per_partition(df))

    def per_partition(self, df: DataFrame, *aggregates: Column) -> dict[object, tuple]:
        """Collect the row count and ``aggregates`` for each partition (a day or month)."""
        num_cols = len(self.partitions)
        stats = df.groupBy(self.partitions).agg(count("*"), *aggregates).collect()
        return {
            row[0] if num_cols == 1 else row[:num_cols]: row[num_cols:]
            for row in stats
            if row[num_cols]
        }

    def is_in(self, partition: object) -> Column:
        """Build a null-safe predicate that matches the rows in ``partition``."""
        predicates = [
            col(column).cast("string").eqNullSafe(None if value is None else str(value))
            for column, value in self._parts_of(partition)
        ]
        return reduce(operator.and_, predicates, lit(True))

    def append(self, df: DataFrame) -> None:
        files.append_parquet(self._writer(df), self.path)

    def append_missing(self, df: DataFrame) -> None:
        """Append idempotently, skipping rows whose key is already in the table."""
        if files.list_child_names(self.spark, self.path):
            df = skip_existing(df, hint_sort_merge_join(self.read()), *self.schema.key)
            if df.isEmpty():
                return
        self.append(df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` must not read from this table."""
        self._overwrite(df, "static")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._overwrite(df, "dynamic")

    def clear_partition(self, partition: object) -> None:
        """Truncate one partition, which :meth:`replace_partitions` cannot do."""
        folder = self._folder_of(partition)
        if files.exists(self.spark, folder):
            empty_df = self.schema.empty(self.spark).drop(*self.partitions)
            empty_df.write.mode("overwrite").parquet(folder)

    def _parts_of(self, partition: object) -> Iterable[tuple[str, object]]:
        return zip(
            self.partitions, partition if isinstance(partition, tuple) else [partition]
        )

    def _folder_of(self, partition: object) -> str:
        spec = self._parts_of(partition)
        names = [
            f"{column}={_NULL_PARTITION if value is None else value}"
            for column, value in spec
        ]
        return "/".join([self.path, *names])

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.schema.empty(self.spark)
        # By default, Spark's file listing runs one task per partition folder.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
        }
        reader = self.spark.read.schema(self.schema.ddl).option("basePath", self.path)
        with default_settings(self.spark, listing_conf):
            return reader.parquet(*folders).selectExpr(*self.schema.columns)

    def _overwrite(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", overwrite_mode)
        writer.mode("overwrite").parquet(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = self.schema.conform(self._spread(df))
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partitions, *self.sort_by)
        return df.write.options(**self._file_options()).partitionBy(*self.partitions)

    def _file_options(self) -> dict[str, str]:
        return {"compression": self.codec} if self.codec else {}

    def _spread(self, df: DataFrame) -> DataFrame:
        if FILE_NO in df.columns:
            max_file_no = df.agg(F.max(FILE_NO)).first()[0] or 0
            return df.repartitionById(max_file_no + 1, FILE_NO)
        if self.small_partitions:
            return df.repartition(shuffle_partitions(self.spark), *self.partitions)
        if self.partition_by:
            return df.hint("rebalance", *self.partitions)
        return df
