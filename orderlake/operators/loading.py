"""Transformations for loading messages into the warehouse.

The first valid message per UUID is loaded, and rows are never updated. Validation and key
resolution run before deduplication, so a rejected message does not block a later valid one.

An ``entity`` is ``customer`` or ``product``, and a member is one row of its dimension.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, when

from orderlake import topics
from orderlake.functions.times import day_of, timestamp_literal
from orderlake.operators.decoding import decode_events
from orderlake.operators.keys import (
    assign_surrogate_keys,
    first_per_key,
    skip_existing,
    union_all,
)
from orderlake.topics import Topic

UNKNOWN_CUSTOMER = "unknown_customer"
UNKNOWN_PRODUCT = "unknown_product"
IS_ORPHAN = f"reason IN ('{UNKNOWN_CUSTOMER}', '{UNKNOWN_PRODUCT}')"


def validate_messages(
    messages: DataFrame, source_topics: Sequence[Topic] = topics.INGEST_TOPICS
) -> DataFrame:
    """Decode and union the messages of several topics, setting ``reason`` on invalid ones."""
    return union_all(decode_events(messages, topic) for topic in source_topics)


def nullify_unneeded_bytes(events: DataFrame, keep_raw: Column) -> DataFrame:
    """Null out the raw key and value, which dominate row size, unless quarantine may need them."""
    return events.withColumns(
        {name: when(keep_raw, col(name)) for name in ("msg_key", "msg_value")}
    )


def deduplicate_new_events(
    events: DataFrame, existing: DataFrame, uuid_column: str
) -> DataFrame:
    """Return the first event for each UUID that is not in ``existing``."""
    return skip_existing(first_per_key(events, uuid_column), existing, uuid_column)


def build_new_dimension_rows(
    events: DataFrame,
    existing: DataFrame,
    entity: str,
    last_id: int,
    load_time: datetime,
) -> DataFrame:
    """Build the rows to insert into a dimension, retaining their ``sent_at``."""
    new_events = deduplicate_new_events(events, existing, f"{entity}_uuid")
    keyed = assign_surrogate_keys(
        new_events, f"{entity}_uuid", **{f"{entity}_id": last_id}
    )
    return keyed.withColumn("created_at", timestamp_literal(load_time))


def build_dimension_lookup(
    existing: DataFrame, added: DataFrame | None, entity: str
) -> DataFrame:
    """Return the UUID, surrogate key and effective-from time of existing and added members."""
    members = existing.withColumn("sent_at", timestamp_literal(date.min))
    if added is not None:
        members = union_all([members, added])
    return members.selectExpr(
        f"{entity}_uuid", f"{entity}_id", f"sent_at AS {entity}_since"
    )


def resolve_order_keys(
    events: DataFrame, customers: DataFrame, products: DataFrame, *, in_log_order: bool
) -> DataFrame:
    """Join order events to :func:`build_dimension_lookup` output, adding both ids and ``reason``.

    The reason is null if both keys resolve, and ``unknown_customer`` if neither does. With
    ``in_log_order``, a member is valid only for orders sent at or after its own message, which
    makes the result independent of micro-batch boundaries.
    """

    def is_unknown(entity: str) -> Column:
        since = col(f"{entity}_since")
        return (
            since.isNull() | (since > col("sent_at"))
            if in_log_order
            else since.isNull()
        )

    reason = when(is_unknown("customer"), UNKNOWN_CUSTOMER).when(
        is_unknown("product"), UNKNOWN_PRODUCT
    )
    return (
        events.join(customers, "customer_uuid", "left")
        .join(products, "product_uuid", "left")
        .withColumn("reason", reason)
    )


def select_accepted_orders(resolved: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the first successfully resolved event for each order not yet loaded."""
    return deduplicate_new_events(
        resolved.filter("reason IS NULL"), existing, "order_uuid"
    )


def resolve_date(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``time_id`` and ``sale_day`` for ``ordered_at``; null if the calendar lacks the day."""
    date_lookup = calendar.selectExpr("time_id", "full_date AS sale_day")
    return orders.join(
        broadcast(date_lookup), day_of("ordered_at") == col("sale_day"), "left"
    )


def build_new_orders(
    accepted: DataFrame,
    calendar: DataFrame,
    last_order_id: int,
    last_location_id: int,
    load_time: datetime,
) -> DataFrame:
    """Build one row per new order, with the columns of the order and its new location record.

    Amounts are passed through unchanged. State and postal code are null, as messages omit them.
    """
    keyed = assign_surrogate_keys(
        accepted, "order_uuid", order_id=last_order_id, location_id=last_location_id
    )
    null_str = lit(None).cast("string")
    return resolve_date(keyed, calendar).withColumns(
        {
            "ingested_at": timestamp_literal(load_time),
            "state": null_str,
            "postal_code": null_str,
        }
    )
