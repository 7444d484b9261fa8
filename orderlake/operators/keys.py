"""Deduplication and surrogate keys for tables that have no constraints or sequences."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from orderlake.session import shuffle_partitions
from orderlake.topics import LOG_ORDER


def first_per_key(
    rows: DataFrame, key: str, order_by: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return the first row per key. Partial aggregation reduces hot keys before the shuffle."""
    return _select_row_per_key(
        rows, key, min_by(_non_key_struct(rows, key), struct(*order_by))
    )


def last_per_key(
    rows: DataFrame, key: str, order_by: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return the last row per key."""
    return _select_row_per_key(
        rows, key, max_by(_non_key_struct(rows, key), struct(*order_by))
    )


def skip_existing(rows: DataFrame, existing: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key is not in ``existing``. The key columns must not be null."""
    return rows.join(existing.select(*keys), list(keys), "left_anti")


def anti_join_null_safe(rows: DataFrame, existing: DataFrame, *keys: str) -> DataFrame:
    """Anti-join like :func:`skip_existing`, comparing keys with null-safe equality."""
    existing_keys = existing.select(
        [col(column).alias(f"_{column}") for column in keys]
    )
    join_conditions = [col(column).eqNullSafe(col(f"_{column}")) for column in keys]
    return rows.join(existing_keys, join_conditions, "left_anti")


def assign_surrogate_keys(
    rows: DataFrame, natural_key: str, **last_ids: int
) -> DataFrame:
    """Add one surrogate key column per keyword, with unique values above the given last id.

    Rows are bucketed by a hash of their unique natural key, and ids are interleaved across
    buckets. Each task processes only its own buckets, and retries produce the same ids. Bucket
    sizes vary slightly, which leaves a few gaps in the sequence.
    """
    num_buckets = 8 * shuffle_partitions(rows.sparkSession)
    row_num = (
        row_number()
        .over(Window.partitionBy("_lane").orderBy(natural_key))
        .cast("bigint")
    )
    return (
        rows.withColumn("_lane", pmod(xxhash64(natural_key), num_buckets))
        .withColumn("_serial", (row_num - 1) * num_buckets + col("_lane") + 1)
        .withColumns(
            {name: col("_serial") + last_id for name, last_id in last_ids.items()}
        )
        .drop("_lane", "_serial")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _non_key_struct(rows: DataFrame, key: str) -> Column:
    return expr(
        f"struct({', '.join(f'`{name}`' for name in rows.columns if name != key)})"
    )


def _select_row_per_key(rows: DataFrame, key: str, row_aggregate: Column) -> DataFrame:
    return rows.groupBy(key).agg(row_aggregate.alias("_row")).select(key, "_row.*")
