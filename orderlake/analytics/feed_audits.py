"""Message log audits for producer errors and records dropped during ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bit_or,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    map_keys,
    when,
)

from orderlake import topics
from orderlake.functions.offsets import offset_bit, word_start
from orderlake.functions.times import day_of
from orderlake.operators import loading
from orderlake.operators.decoding import (
    decode_events,
    feed,
    find_field_violations,
    filter_topics,
    with_payload,
)
from orderlake.operators.keys import last_per_key, union_all
from orderlake.operators.ordered import Previous, scan_in_order
from orderlake.schemas import MESSAGES
from orderlake.sources.dataset import StarSchema
from orderlake.sources.scratch import materialize
from orderlake.topics import LOG_ORDER

_COMPARED_FIELDS = ["order_status", "is_returned", "final_amount", "ordered_at"]


def field_violations(messages: DataFrame) -> DataFrame:
    """Count messages per topic, field and violation type, with first and last send times."""
    violations = union_all(
        find_field_violations(messages, topic) for topic in topics.ALL_TOPICS
    )
    return _summarize_findings(violations, "field_name", "problem")


def schema_drift(messages: DataFrame) -> DataFrame:
    """Report top-level payload keys outside each topic's schema, which the loader ignores."""
    expected_fields = coalesce(
        *[
            when(col("topic") == topic.name, lit(topic.columns))
            for topic in topics.ALL_TOPICS
        ]
    )
    unexpected_field = explode(array_except(map_keys("payload"), expected_fields))
    payloads = with_payload(filter_topics(messages, *topics.ALL_TOPICS))
    return _summarize_findings(
        payloads.withColumn("field_name", unexpected_field), "field_name"
    )


def _summarize_findings(findings: DataFrame, *group_cols: str) -> DataFrame:
    return (
        findings.select(*MESSAGES.key, "sent_at", *group_cols)
        .distinct()
        .groupBy("topic", *group_cols)
        .agg(
            count("*").alias("messages"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )


def offset_audit(messages: DataFrame) -> DataFrame:
    """Report offset gaps and duplicate rows per topic partition.

    Offsets are packed into 64-bit bitmaps before the shuffle, one bit per offset. Gaps within a
    bitmap are runs of zeros; gaps between bitmaps are measured from the previous one's last offset.
    """
    partition_cols = ["topic", "partition_no"]
    bitmaps = (
        messages.groupBy(*partition_cols, word_start().alias("base"))
        .agg(F.bin(bit_or(offset_bit())).alias("bits"), count("*").alias("rows"))
        .withColumn("span", btrim("bits", lit("0")))
        .selectExpr(
            *partition_cols,
            "rows",
            "length(replace(span, '0')) AS messages",
            "base + length(bits) - length(span) AS first_offset",
            "base + length(bits) - 1 AS last_offset",
            "regexp_count(span, '0+') AS gaps",
            "length(array_max(split(span, '1+'))) AS largest_gap",
        )
    )
    lagged = scan_in_order(
        bitmaps, partition_cols, ["first_offset"], before=Previous("last_offset")
    )
    gap_before = "first_offset - before - 1"
    measures = [
        "sum(messages) AS messages",
        "sum(rows - messages) AS repeated_rows",
        "min(first_offset) AS first_offset",
        "max(last_offset) AS last_offset",
        f"sum(gaps) + count_if({gap_before} > 0) AS gaps",
        "max(last_offset) - min(first_offset) + 1 - sum(messages) AS missing_offsets",
        f"max(greatest(largest_gap, {gap_before})) AS largest_gap",
    ]
    return lagged.groupBy(*partition_cols).agg(*map(expr, measures))


def ignored_order_changes(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Find stored orders that differ from their latest message. The loader ignores such updates."""
    updates = feed(messages, topics.ORDERS).select(
        "order_uuid", *LOG_ORDER, *_COMPARED_FIELDS
    )
    joined = orders.alias("old").join(
        last_per_key(updates, "order_uuid").alias("new"), "order_uuid"
    )
    is_unchanged = " AND ".join(
        f"old.{name} <=> new.{name}" for name in _COMPARED_FIELDS
    )
    return joined.filter(f"NOT ({is_unchanged})").selectExpr(
        "order_uuid",
        "sent_at",
        *[
            f"{side}.{name} AS {side}_{name}"
            for name in _COMPARED_FIELDS
            for side in ("old", "new")
        ],
    )


def backlog_orders(messages: DataFrame, star: StarSchema, *fields: str) -> DataFrame:
    """Return the UUID and ``fields`` of the orders that a backlog load of the log would insert.

    This only checks that the customer and product exist, so no surrogate keys are resolved.
    """
    orders = _order_feed(messages, *fields)
    for topic, dim in (
        (topics.CUSTOMERS, star.customers),
        (topics.PRODUCTS, star.products),
    ):
        known_keys = dim.select(topic.key).union(
            feed(messages, topic).select(topic.key).distinct()
        )
        orders = orders.join(known_keys, topic.key, "left_semi").drop(topic.key)
    return loading.deduplicate_new_events(orders, star.orders, "order_uuid").select(
        "order_uuid", *fields
    )


def _order_feed(messages: DataFrame, *fields: str) -> DataFrame:
    uuid_cols = ["order_uuid", "customer_uuid", "product_uuid"]
    return (
        feed(messages, topics.ORDERS).select(*LOG_ORDER, *uuid_cols, *fields).distinct()
    )


def _resolve_order_references(
    orders: DataFrame, messages: DataFrame, star: StarSchema
) -> DataFrame:
    return loading.resolve_order_keys(
        orders,
        _known(star.customers, feed(messages, topics.CUSTOMERS), "customer"),
        _known(star.products, feed(messages, topics.PRODUCTS), "product"),
        in_log_order=False,
    )


def _known(dim: DataFrame, events: DataFrame, entity: str) -> DataFrame:
    uuid_col = f"{entity}_uuid"
    new_rows = loading.deduplicate_new_events(
        events.select(uuid_col, *LOG_ORDER), dim, uuid_col
    )
    return loading.build_dimension_lookup(dim, new_rows, entity)


def orphan_orders(messages: DataFrame, star: StarSchema) -> DataFrame:
    """Find order messages whose customer or product is in neither the warehouse nor the log."""
    missing_key = (
        f"IF(reason = '{loading.UNKNOWN_CUSTOMER}', customer_uuid, product_uuid)"
    )
    return (
        _resolve_order_references(_order_feed(messages, "final_amount"), messages, star)
        .filter("reason IS NOT NULL")
        .withColumn("missing_key", expr(missing_key))
        .select(
            "partition_no",
            "offset_no",
            "order_uuid",
            "reason",
            "missing_key",
            "final_amount",
        )
    )


def reconcile_messages(messages: DataFrame, star: StarSchema) -> DataFrame:
    """Dry-run the streaming load and count message outcomes per topic and day.

    Each message is classified as loaded, duplicate, invalid, orphaned or ignored. The duplicate
    count is derived by subtraction, which avoids joining the loaded rows back to all messages.
    """
    classified = materialize(_classify_messages(messages).distinct())
    valid_messages = classified.filter("outcome IS NULL")
    new_customers, new_products = (
        loading.deduplicate_new_events(
            filter_topics(valid_messages, topic), dim, topic.key
        )
        for topic, dim in (
            (topics.CUSTOMERS, star.customers),
            (topics.PRODUCTS, star.products),
        )
    )
    resolved = loading.resolve_order_keys(
        filter_topics(valid_messages, topics.ORDERS),
        loading.build_dimension_lookup(star.customers, new_customers, "customer"),
        loading.build_dimension_lookup(star.products, new_products, "product"),
        in_log_order=True,
    )
    dfs_by_metric = {
        "messages": classified,
        "loaded": union_all(
            [
                new_customers,
                new_products,
                loading.select_accepted_orders(resolved, star.orders),
            ]
        ),
        "invalid": classified.filter("outcome = 'invalid'"),
        "orphaned": resolved.filter("reason IS NOT NULL"),
        "ignored": classified.filter("outcome = 'ignored'"),
    }
    tagged_messages = union_all(
        df.select(
            "topic", day_of("sent_at").alias("sent_date"), lit(name).alias("tally")
        )
        for name, df in dfs_by_metric.items()
    )
    return (
        tagged_messages.groupBy("topic", "sent_date")
        .agg(*[count_if(col("tally") == name).alias(name) for name in dfs_by_metric])
        .selectExpr(
            "topic",
            "sent_date",
            "messages",
            "loaded",
            "messages - loaded - invalid - orphaned - ignored AS duplicate",
            "invalid",
            "orphaned",
            "ignored",
        )
    )


def _classify_messages(messages: DataFrame) -> DataFrame:
    """Return each message's log position, UUIDs and outcome (null if it depends on other data)."""
    position_cols = [*MESSAGES.key, "sent_at"]
    loadable = [
        decode_events(messages, topic).selectExpr(
            *position_cols,
            *[name for name in topic.columns if name.endswith("_uuid")],
            "nvl2(reason, 'invalid', NULL) AS outcome",
        )
        for topic in (topics.CUSTOMERS, topics.PRODUCTS, topics.ORDERS)
    ]
    deliveries = with_payload(filter_topics(messages, topics.DELIVERIES)).selectExpr(
        *position_cols, "nvl2(payload, 'ignored', 'invalid') AS outcome"
    )
    unknown_topics = messages.filter(~col("topic").isin(*topics.TOPIC_NAMES))
    return union_all(
        [
            *loadable,
            deliveries,
            unknown_topics.selectExpr(*position_cols, "'ignored' AS outcome"),
        ]
    )


def with_resolvable_at(
    orders: DataFrame, messages: DataFrame, star: StarSchema
) -> DataFrame:
    """Add ``resolvable_at``, the earliest time an order's customer and product were both known."""
    resolvable_at = greatest("customer_since", "product_since")
    return _resolve_order_references(orders, messages, star).select(
        *orders.columns, resolvable_at.alias("resolvable_at")
    )
