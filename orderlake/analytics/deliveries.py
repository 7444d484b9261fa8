"""Delivery analytics: delivery times, in-transit orders and carrier performance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from orderlake import topics
from orderlake.functions.money import sum_or_zero
from orderlake.functions.times import SECONDS_PER_DAY, day_of, month_of, seconds_between
from orderlake.operators.decoding import feed
from orderlake.operators.joins import with_location
from orderlake.operators.ordered import GroupSum, RunningSum, scan_in_order
from orderlake.sources.dataset import StarSchema
from orderlake.topics import LOG_ORDER

# Order updates by event time regardless of send time, with log order as the tiebreaker.
UPDATE_ORDER = ["updated_at", *LOG_ORDER]


def status_updates(messages: DataFrame) -> DataFrame:
    """Return valid delivery messages with non-null ``status`` and ``updated_at``."""
    return feed(messages, topics.DELIVERIES).dropna(subset=["status", "updated_at"])


def time_if_status(status: str) -> Column:
    return when(col("status") == status, col("updated_at"))


def delivery_times(
    orders: DataFrame, locations: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute delivery time percentiles and overdue order counts per month and region.

    Spark's exact percentile buffers a group's values in a single task. To avoid that, exact
    nearest-rank percentiles are derived from a cumulative histogram with one-second buckets.
    """
    group_cols = ["month_start", "region"]
    delivered = orders.filter(
        "order_status = 'DELIVERED' AND delivered_at >= ordered_at"
    ).select(
        "location_id",
        "delivery_days",
        month_of("ordered_at").alias("month_start"),
        seconds_between("ordered_at", "delivered_at").cast("bigint").alias("seconds"),
    )
    is_overdue = col("seconds") > col("delivery_days").cast("bigint") * SECONDS_PER_DAY
    histogram = (
        with_location(delivered, locations, "region", how="left")
        .groupBy(*group_cols, "seconds")
        .agg(count("*").alias("orders"), count_if(is_overdue).alias("overdue"))
    )
    ranked = scan_in_order(
        histogram,
        group_cols,
        ["seconds"],
        up_to=RunningSum("orders"),
        group_size=GroupSum("orders"),
    )
    percentile_exprs = [
        expr(
            f"min(seconds) FILTER (WHERE up_to * 100 >= group_size * {p}) AS p{p}_seconds"
        )
        for p in percentiles
    ]
    return ranked.groupBy(*group_cols).agg(
        F.sum("orders").alias("delivered_orders"),
        *percentile_exprs,
        F.sum("overdue").alias("overdue_orders"),
    )


def orders_in_transit(star: StarSchema) -> DataFrame:
    """Aggregate orders shipped but not yet delivered at end of day, per calendar date and region.

    To avoid a range join, transit intervals are clamped to the calendar range, pre-aggregated by
    region and interval, and then exploded to one row per day.
    """
    first_day, last_day = star.calendar.agg(
        F.min("full_date"), F.max("full_date")
    ).first()
    in_transit = (
        star.orders.dropna(subset=["shipped_at", "delivered_at"])
        .withColumns(
            {
                "since": greatest(day_of("shipped_at"), lit(first_day)),
                "until": least(date_sub(day_of("delivered_at"), 1), lit(last_day)),
            }
        )
        .filter("since <= until")
    )
    intervals = (
        with_location(in_transit, star.locations, "region", how="left")
        .groupBy("region", "since", "until")
        .agg(
            count("*").alias("orders"),
            F.sum("final_amount").alias("value"),
            F.min("shipped_at").alias("shipped_at"),
        )
    )
    return (
        intervals.withColumn(
            "day", explode(sequence(lit(0), datediff("until", "since")))
        )
        .withColumn("full_date", date_add("since", "day"))
        .join(broadcast(star.calendar), "full_date", "left_semi")
        .groupBy("full_date", "region")
        .agg(
            F.sum("orders").alias("transit_orders"),
            sum_or_zero("value").alias("transit_value"),
            F.min("shipped_at").alias("oldest_shipped_at"),
        )
    )


def carrier_performance(messages: DataFrame) -> DataFrame:
    """Compute parcel counts and transit hours per carrier. A parcel is a (carrier, order) pair."""
    parcels = (
        feed(messages, topics.DELIVERIES)
        .filter("updated_at IS NOT NULL")
        .groupBy("carrier", "order_uuid")
        .agg(
            F.min(time_if_status("SHIPPED")).alias("shipped_at"),
            F.min(time_if_status("DELIVERED")).alias("delivered_at"),
        )
    )
    transit_seconds = seconds_between("shipped_at", "delivered_at")
    transit_hours = when(transit_seconds >= 0, transit_seconds.cast("double") / 3600)
    return parcels.groupBy("carrier").agg(
        count("*").alias("parcels"),
        count("shipped_at").alias("shipped_parcels"),
        count("delivered_at").alias("delivered_parcels"),
        count(transit_hours).alias("timed_parcels"),
        avg(transit_hours).alias("avg_transit_hours"),
        F.max(transit_hours).alias("max_transit_hours"),
    )
