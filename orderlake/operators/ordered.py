"""Skew-resistant running sums and lag/lead lookups over ordered groups of any size.

A regular window processes a whole group in one task. Here rows are range-partitioned by the group
and sort keys into slices of similar size, and the window runs per slice. Only a slice's first and
last groups can span other slices. Each is aggregated to a one-row summary, and a window over these
summaries gives the carry-over for each slice. The result is exact for any partition boundaries.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from orderlake.session import shuffle_partitions
from orderlake.sources.scratch import materialize

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


class Scan(ABC):
    """A window function over an ordered group that can be computed per slice and then merged."""

    def __init__(self, value: Column | str):
        self.value = col(value) if isinstance(value, str) else value

    @abstractmethod
    def within(self, window: WindowSpec) -> Column:
        """Return the partial result within the row's own slice."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the aggregate of this slice that other slices depend on."""

    @abstractmethod
    def across(self, summary: Column, window: WindowSpec) -> Column:
        """Return this slice's carry-over, computed from the slice summaries."""

    @abstractmethod
    def combine(self, partial: Column, carry_over: Column) -> Column:
        """Return the final result. ``carry_over`` is null for a group interior to one slice."""


class RunningSum(Scan):
    """Cumulative sum up to and including the current row, treating null as 0."""

    def within(self, window):
        return F.sum(self.value).over(window.rowsBetween(_START, 0))

    def summary(self, sort_key):
        return F.sum(self.value)

    def across(self, summary, window):
        return F.sum(summary).over(window.rowsBetween(_START, -1))

    def combine(self, partial, carry_over):
        return coalesce(partial, lit(0)) + coalesce(carry_over, lit(0))


class RowNumber(RunningSum):
    """The 1-based row number within the group."""

    def __init__(self):
        super().__init__(lit(1))


class GroupSum(Scan):
    """The sum over the whole group."""

    def within(self, window):
        return F.sum(self.value).over(window.rowsBetween(_START, _END))

    def summary(self, sort_key):
        return F.sum(self.value)

    def across(self, summary, window):
        return F.sum(summary).over(window.rowsBetween(_START, _END))

    def combine(self, partial, carry_over):
        return coalesce(carry_over, partial)


class Previous(Scan):
    """The previous row's value, like ``lag``; null for the first row."""

    def within(self, window):
        return self.across(array(self.value), window)

    def summary(self, sort_key):
        return max_by(array(self.value), sort_key)

    def across(self, summary, window):
        return lag(summary).over(window)

    def combine(self, partial, carry_over):
        # The one-element array distinguishes a null in the adjacent row from no adjacent row.
        return coalesce(partial, carry_over)[0]


class Next(Previous):
    """The next row's value, like ``lead``; null for the last row."""

    def summary(self, sort_key):
        return min_by(array(self.value), sort_key)

    def across(self, summary, window):
        return lead(summary).over(window)


class LastNonNull(Scan):
    """The last non-null value up to and including the row (forward fill), used for as-of joins."""

    def within(self, window):
        return last(self.value, ignorenulls=True).over(window.rowsBetween(_START, 0))

    def summary(self, sort_key):
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def across(self, summary, window):
        return last(summary, ignorenulls=True).over(window.rowsBetween(_START, -1))

    def combine(self, partial, carry_over):
        return coalesce(partial, carry_over)


def scan_in_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, partitioned by ``keys`` and ordered by ``order_by``.

    ``order_by`` sorts ascending, nulls first, and must be unique within a group. Without keys, all
    rows form one group. Slices are materialized so later steps see the same partition boundaries.
    """
    ranges = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    sliced = materialize(ranges).withColumn("_group", struct(*keys) if keys else lit(0))

    # Both broadcasts hold at most two rows per shuffle partition.
    bounds = sliced.groupBy("_slice").agg(
        array(F.min("_group"), F.max("_group")).alias("_ends")
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    carry_over = (
        sliced.join(broadcast(bounds), "_slice")
        .filter("array_contains(_ends, _group)")
        .groupBy("_group", "_slice")
        .agg(
            *[
                scan.summary(struct(*order_by)).alias(f"_{name}")
                for name, scan in scans.items()
            ]
        )
        .withColumns(
            {
                f"_{name}": scan.across(col(f"_{name}"), group_window)
                for name, scan in scans.items()
            }
        )
    )

    slice_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    return (
        sliced.repartitionById(shuffle_partitions(df.sparkSession), "_slice")
        .withColumns({name: scan.within(slice_window) for name, scan in scans.items()})
        .join(broadcast(carry_over), ["_group", "_slice"], "left")
        .withColumns(
            {
                name: scan.combine(col(name), col(f"_{name}"))
                for name, scan in scans.items()
            }
        )
        .select(*df.columns, *scans)
    )
