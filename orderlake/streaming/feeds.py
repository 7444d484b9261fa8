"""Streaming jobs on the raw feed: archiving, order deduplication and health monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, datediff, expr, lit, when, window

from orderlake import topics
from orderlake.functions.offsets import offset_bit, word_start
from orderlake.functions.times import day_of, timestamp_literal
from orderlake.operators.decoding import MALFORMED, filter_topics
from orderlake.operators.keys import skip_existing, union_all
from orderlake.operators.loading import validate_messages
from orderlake.schemas import MESSAGES, MONEY, TIMESTAMP, Schema
from orderlake.sources.staging import ChangeSet
from orderlake.sources.table import Table
from orderlake.streaming.arrivals import deduplicate_order_stream
from orderlake.streaming.job import StreamJob

ARCHIVE = MESSAGES.plus(sent_date="date")

NEW_ORDERS = Schema(
    "new_orders",
    ["order_uuid"],
    order_uuid="string",
    partition_no="int",
    offset_no="bigint",
    sent_at=TIMESTAMP,
    order_status="string",
    final_amount=MONEY,
    ordered_at=TIMESTAMP,
)

_KNOWN_ORDERS = NEW_ORDERS.part("known_orders", "order_uuid")

FEED_HOURS = Schema(
    "feed_hours",
    ["topic", "window_start"],
    topic="string",
    window_start=TIMESTAMP,
    messages="bigint",
    malformed="bigint",
    invalid="bigint",
    late_orders="bigint",
    max_delay_days="int",
)
_COUNT_COLUMNS = ["messages", "malformed", "invalid", "late_orders"]
_BITMAP_KEY = [*FEED_HOURS.key, "partition_no", "word_start"]
# One row per batch, hour and bitmap word. Each count column holds a bitmap of message offsets.
_FEED_BITMAPS = Schema(
    "feed_words",
    [*_BITMAP_KEY, "batch_no"],
    **FEED_HOURS.types,
    partition_no="int",
    word_start="bigint",
    batch_no="bigint",
    sent_date="date",
)


class Archive(StreamJob):
    """Archives deduplicated raw messages from all four topics, partitioned by topic and date.

    Duplicates share the original's send time, so deduplication only reads archived rows within the
    batch's partitions and time range. The append is idempotent and needs no staging.
    """

    name = "archive"

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(spark, folder, ARCHIVE, ("topic", "sent_date"))
        super().__init__(spark, folder, self.table)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_topics(stream, *topics.ALL_TOPICS).withColumn(
            "sent_date", day_of("sent_at")
        )

    def process(self, batch: DataFrame, change: ChangeSet) -> None:
        bounds = (
            batch.groupBy("topic", "sent_date")
            .agg(F.min("sent_at"), F.max("sent_at"))
            .collect()
        )
        if not bounds:
            return
        topic_names, dates, min_times, max_times = zip(*bounds)
        archived = self.table.read_partitions(list(zip(topic_names, dates))).filter(
            col("sent_at").between(
                timestamp_literal(min(min_times)), timestamp_literal(max(max_times))
            )
        )
        self.table.append(
            skip_existing(batch.dropDuplicates(ARCHIVE.key), archived, *ARCHIVE.key)
        )


class DedupeOrders(StreamJob):
    """Emits the first valid message for each order that has not already been stored or emitted.

    Seen UUIDs are tracked in the state store. It is seeded from ``stored_orders`` in the job's
    first batch, so later batches do not read the stored orders.
    """

    name = "dedupe-orders"

    def __init__(self, spark: SparkSession, folder: str, stored_orders: DataFrame):
        self.table = Table(spark, folder, NEW_ORDERS)
        self._known = Table(spark, folder, _KNOWN_ORDERS)
        self._stored = stored_orders.select("order_uuid")
        super().__init__(spark, folder, self.table, self._known)

    def prepare(self, stream: DataFrame) -> DataFrame:
        if not self._staging.has_applied("seed"):
            with self._staging.change("seed") as change:
                change.replace(self._known, self._stored)
        fields = "order_status", "final_amount", "ordered_at"
        return deduplicate_order_stream(stream, *fields, known=self._known.subscribe())

    def process(self, batch: DataFrame, change: ChangeSet) -> None:
        change.append(self.table, batch)


class FeedMonitor(StreamJob):
    """Tracks hourly message volume, malformed and invalid messages, and late orders per topic.

    Offsets are stored in bitmaps, and each batch recomputes the counts for the affected hours.
    Duplicates count once, and late messages always count. ``dropDuplicates`` would need a
    watermark and one state row per message, and would shuffle all duplicates to a single task.
    """

    name = "feed-monitor"

    def __init__(self, spark: SparkSession, folder: str):
        schema = FEED_HOURS.plus(sent_date="date")
        self.table = Table(spark, folder, schema, "sent_date", small_partitions=True)
        self._words = Table(spark, folder, _FEED_BITMAPS, "sent_date")
        super().__init__(spark, folder, self.table, self._words)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Map each message to a bitmap row with its offset bit set in every applicable metric."""
        reason = col("reason")
        delay_days = datediff(day_of("sent_at"), day_of("ordered_at"))
        is_late = reason.isNull() & (delay_days >= 1)
        columns = {
            "window_start": window("sent_at", "1 hour").start,
            "sent_date": day_of("sent_at"),
            "word_start": word_start(),
            "batch_no": lit(None),
            "messages": offset_bit(),
            "malformed": when(reason == MALFORMED, offset_bit()),
            "invalid": when(reason != MALFORMED, offset_bit()),
            "late_orders": when(is_late, offset_bit()),
            "max_delay_days": when(is_late, delay_days),
        }
        return _FEED_BITMAPS.conform(
            validate_messages(stream, topics.ALL_TOPICS).withColumns(columns)
        )

    def process(self, batch: DataFrame, change: ChangeSet) -> None:
        bitmaps = change.stage(
            _merged(batch).withColumn("batch_no", lit(change.serial))
        )
        min_hour, max_hour = bitmaps.agg(
            F.min("window_start"), F.max("window_start")
        ).first()
        if min_hour is None:
            return
        stored_bitmaps = self._words.read_since(min_hour.date()).filter(
            col("window_start").between(
                timestamp_literal(min_hour), timestamp_literal(max_hour)
            )
        )
        counts = [
            expr(f"nvl(sum(bit_count({name})), 0) AS {name}") for name in _COUNT_COLUMNS
        ]
        hourly_metrics = (
            _merged(union_all([bitmaps, stored_bitmaps]))
            .groupBy(*FEED_HOURS.key, "sent_date")
            .agg(*counts, F.max("max_delay_days").alias("max_delay_days"))
        )
        change.upsert(self.table, change.stage(hourly_metrics))
        change.append(self._words, bitmaps)


def _merged(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy(*_BITMAP_KEY, "sent_date").agg(
        *[bit_or(name).alias(name) for name in _COUNT_COLUMNS],
        F.max("max_delay_days").alias("max_delay_days"),
    )
