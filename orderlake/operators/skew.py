"""Join helpers for skewed keys.

Plain dimension lookups do not need these: adaptive query execution splits their skewed partitions.
It cannot do so for a join against an aggregate on the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count_distinct,
    explode,
    pmod,
    struct,
    xxhash64,
)

from orderlake.session import shuffle_partitions

# Row limit for explicit broadcasts. Each row holds a key and at most one short string.
BROADCAST_ROWS = 500_000


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_column: str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to every row, like a window, without shuffling a group to one task.

    Rows are salted by ``salt_column``, which should vary within groups. A group's aggregates are
    replicated only to the salt values that it uses, so small groups add no overhead.
    """
    salt = pmod(xxhash64(salt_column), 4 * shuffle_partitions(rows.sparkSession))
    salted = rows.withColumns({"_group": struct(*keys), "_salt": salt})
    groups = (
        salted.groupBy("_group")
        .agg(
            collect_set("_salt").alias("_salt"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        .withColumn("_salt", explode("_salt"))
    )
    return salted.join(groups, ["_group", "_salt"]).drop("_group", "_salt")


def can_broadcast(row_count: int) -> bool:
    return row_count <= BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count ``rows`` and add a broadcast hint if within the limit. Assumes narrow rows."""
    return broadcast(rows) if can_broadcast(rows.count()) else rows


def hint_sort_merge_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which has bounded memory, for a table that grows with data volume.

    Spark estimates a projection's size from its share of the compressed files. Without the hint,
    millions of ids can be mistaken for a small table and collected on the driver for broadcast.
    """
    return rows.hint("merge")


def prefilter_by_batch_keys(
    existing: DataFrame, batch: DataFrame, key: str
) -> DataFrame:
    """Prefilter a large table, without shuffling it, before joining it to a materialized batch.

    The batch's key range is pushed down to the scan. If its distinct keys are few enough to
    broadcast, a semi join also restricts the rows to exactly those keys.
    """
    min_key, max_key, key_count = batch.agg(
        F.min(key), F.max(key), count_distinct(key)
    ).first()
    in_range = existing.filter(col(key).between(min_key, max_key))
    if not can_broadcast(key_count):
        return in_range
    return in_range.join(broadcast(batch.select(key).distinct()), key, "left_semi")
