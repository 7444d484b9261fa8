"""Stateful deduplication of the order stream, using state that never expires."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, every, min_by, struct

from orderlake import topics
from orderlake.operators.decoding import feed
from orderlake.topics import LOG_ORDER

# Micro-batch start time. Spark checkpoints it, so a replayed batch gets the same timestamp.
BATCH_TIME = "_batch_time"


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    return stream_df.withColumn(BATCH_TIME, current_timestamp())


def deduplicate_order_stream(
    messages: DataFrame, *fields: str, known: DataFrame | None = None
) -> DataFrame:
    """Emit each order's first valid message once, in the micro-batch where it arrives.

    ``dropDuplicates`` would keep an arbitrary message from that batch. This aggregation keeps the
    first, and treats an order as new while all its messages share one batch time. Each batch costs
    one state store lookup per order, regardless of history size. ``known`` is a stream of UUIDs
    that are added to the same state but never emitted.
    """
    first_message = min_by(struct(*LOG_ORDER, *fields), struct(*LOG_ORDER))
    is_new = (F.min(BATCH_TIME) == F.max(BATCH_TIME)) & every(
        col(BATCH_TIME).isNotNull()
    )
    orders = with_batch_time(feed(messages, topics.ORDERS))
    return (
        (
            orders
            if known is None
            else orders.unionByName(known, allowMissingColumns=True)
        )
        .groupBy("order_uuid")
        .agg(first_message.alias("first"), is_new.alias("is_new"))
        .filter("is_new")
        .select("order_uuid", "first.*")
    )
