"""Sessionization: group each customer's orders into sessions separated by an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from orderlake.functions.money import sum_or_zero
from orderlake.functions.times import day_of, timestamp_literal, time_bucket
from orderlake.operators.keys import skip_existing, union_all
from orderlake.schemas import MONEY_TOTAL, TIMESTAMP, Schema
from orderlake.sources.staging import ChangeSet
from orderlake.sources.versioned import VersionedTable
from orderlake.streaming.arrivals import deduplicate_order_stream
from orderlake.streaming.job import StreamJob

SESSIONS = Schema(
    "customer_sessions",
    ["customer_uuid", "session_start", "session_end"],
    customer_uuid="string",
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    total_orders="bigint",
    total_revenue=MONEY_TOTAL,
)


def merge_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge partial sessions, including single orders, that are at most ``gap`` apart.

    Rows starting in the same ``gap``-sized time bucket always share a session, so they are
    pre-aggregated. The window then holds one row per bucket, even for high-volume customers.
    """
    customer_window = Window.partitionBy("customer_uuid").orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = (
        _aggregate_sessions(
            partial_sessions.withColumn("part", time_bucket("session_start", gap))
        )
        .withColumn("after_pause", col("session_start") > max_prior_end + lit(gap))
        .withColumn("part", count_if("after_pause").over(customer_window))
    )
    return _aggregate_sessions(sessionized).drop("part")


def _aggregate_sessions(partial_sessions: DataFrame) -> DataFrame:
    return partial_sessions.groupBy("customer_uuid", "part").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("total_orders").alias("total_orders"),
        sum_or_zero("total_revenue").alias("total_revenue"),
    )


class CustomerSessions(StreamJob):
    """Maintains open and closed sessions, counting each order once, at its first message.

    Spark's streaming ``session_window`` emits a session only after it closes, which may never
    happen for a high-volume business account. Instead, each batch is merged with the stored
    sessions it could affect, and only changed sessions are written.
    """

    name = "customer-sessions"

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        self.table = VersionedTable(
            spark, folder, SESSIONS.plus(end_date="date"), "end_date"
        )
        self._gap = gap
        super().__init__(spark, folder, self.table.log)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_order_stream(
            stream, "customer_uuid", "final_amount"
        ).selectExpr(
            "customer_uuid",
            "sent_at AS session_start",
            "sent_at AS session_end",
            "1L AS total_orders",
            "final_amount AS total_revenue",
        )

    def process(self, batch: DataFrame, change: ChangeSet) -> None:
        orders = change.stage(batch, earliest=F.min("session_start"))
        earliest = change.measured(orders, "earliest")
        if earliest is None:
            return
        cutoff = earliest - self._gap
        recent = self.table.read_since(cutoff.date()).filter(
            col("session_end") >= timestamp_literal(cutoff)
        )
        customer_keys = orders.select("customer_uuid").distinct()
        candidates = change.stage(
            recent.join(customer_keys, "customer_uuid", "left_semi")
        )
        sessions = merge_sessions(union_all([orders, candidates]), self._gap)
        sessions = change.stage(sessions.withColumn("end_date", day_of("session_end")))
        upserts = skip_existing(sessions, candidates, *SESSIONS.key, "total_orders")
        self.table.update(
            change, upserts, removed=skip_existing(candidates, sessions, *SESSIONS.key)
        )
