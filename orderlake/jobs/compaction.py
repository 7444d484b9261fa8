"""Compact the small files produced by continuous ingestion."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

from orderlake.operators.ordered import RowNumber, scan_in_order
from orderlake.sources.key_table import KeyTable
from orderlake.sources.staging import StagingArea
from orderlake.sources.table import FILE_NO, Table
from orderlake.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Stop adding partitions to a pass once it reaches this size. This bounds both the staging space
# and the work lost if the job is interrupted.
MAX_BYTES_PER_PASS = 1024**4


@dataclass(frozen=True)
class PartitionSize:
    files: int
    rows: int
    bytes: int


Sizes = dict[object, PartitionSize]


def partition_sizes(table: Table) -> Sizes:
    totals = table.per_partition(table.data_files(), F.sum("rows"), F.sum("bytes"))
    return {partition: PartitionSize(*size) for partition, size in totals.items()}


def compact(
    table: Table, staging: StagingArea, target_bytes: int = TARGET_FILE_BYTES
) -> Sizes:
    """Compact partitions whose files average under half the target size. Return the initial sizes.

    Small files are mostly overhead, so the output of a pass can still be undersized. Passes repeat
    until no partition needs compaction, which makes the job idempotent.
    """
    staging.recover()
    initial_sizes = sizes = partition_sizes(table)
    while to_compact := _plan_next_pass(sizes, target_bytes):
        _rewrite_partitions(table, staging, to_compact, target_bytes)
        sizes = partition_sizes(table)
    return initial_sizes


def compact_warehouse(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact every table that ingestion appends to, except the one used as a streaming source."""
    for table in (*warehouse.dimensions, warehouse.orders, *warehouse.quarantines):
        compact(table, warehouse.staging, target_bytes)
    for key_table in warehouse.key_tables:
        _compact_buckets(key_table, warehouse.staging, target_bytes)


def _compact_buckets(
    key_table: KeyTable, staging: StagingArea, target_bytes: int
) -> None:
    to_compact = _plan_next_pass(partition_sizes(key_table), target_bytes)
    if to_compact and to_compact[()].files > key_table.buckets:
        with staging.change("compaction") as change:
            change.replace(key_table, key_table.read())


def _plan_next_pass(sizes: Sizes, target_bytes: int) -> Sizes:
    to_compact = {}
    remaining_bytes = MAX_BYTES_PER_PASS
    for partition, size in sizes.items():
        if (
            remaining_bytes > 0
            and size.files > 1
            and size.bytes < size.files * target_bytes / 2
        ):
            to_compact[partition] = size
            remaining_bytes -= size.bytes
    return to_compact


def _rewrite_partitions(
    table: Table, staging: StagingArea, sizes: Sizes, target_bytes: int
) -> None:
    """Stage the compacted partitions and replace the originals only if the row counts match."""
    with staging.change("compaction") as change:
        staged_df = change.stage(_with_file_numbers(table, sizes, target_bytes))
        if table.per_partition(staged_df) != {
            key: (size.rows,) for key, size in sizes.items()
        }:
            raise RuntimeError(
                f"row counts of {table.name} changed; its files stay as they are"
            )
        change.replace_partitions(table, staged_df)


def _with_file_numbers(table: Table, sizes: Sizes, target_bytes: int) -> DataFrame:
    """Assign each partition's rows evenly to output files, ordered by sort columns and then key.

    Each file covers a narrow value range, which preserves data skipping on these columns.
    """
    file_exprs, offset = [], 0
    for partition, size in sizes.items():
        n_files = math.ceil(size.bytes / target_bytes)
        index = (
            expr(f"(_place - 1) * {n_files} div {size.rows}") if n_files > 1 else lit(0)
        )
        file_exprs.append(when(table.is_in(partition), offset + index))
        offset += n_files
    df = table.read_partitions(sizes)
    if offset > len(sizes):
        sort_cols = [*table.sort_by, *table.schema.key]
        df = scan_in_order(df, table.partitions, sort_cols, _place=RowNumber())
    return df.withColumn(FILE_NO, coalesce(*file_exprs).cast("int")).drop("_place")
