"""Message sources and sinks, backed by a Kafka cluster or a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    localtimestamp,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from orderlake import schemas, topics
from orderlake.functions.times import to_utc_wall_clock
from orderlake.sources import files

_BROKER_SCHEME = "kafka://"
# Micro-batch size limits, unless overridden by options. A larger backlog takes several batches.
MAX_MESSAGES_PER_BATCH = 20_000_000
BATCH_BYTES = 4 << 30


def _map_topic_names(mapping: Mapping[str, str]) -> Column:
    """Apply ``mapping`` to the ``topic`` column, leaving unmapped names unchanged."""
    topic = col("topic")
    for old, new in mapping.items():
        topic = when(col("topic") == old, new).otherwise(topic)
    return topic.alias("topic")


def _invert_mapping(mapping: Mapping[str, str]) -> dict[str, str]:
    return {new: old for old, new in mapping.items()}


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka source and sink. Requires the ``spark-sql-kafka`` package on the classpath.

    ``topic_names`` maps standard topic names to those used on the broker, where they differ.
    """

    servers: str
    topic_names: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(
                self.topic_names.get(name, name) for name in topics.TOPIC_NAMES
            ),
            "startingOffsets": "earliest",
            **self.options,
        }

    def from_records(self, records: DataFrame) -> DataFrame:
        """Convert Kafka source records to the message schema, with ``sent_at`` in UTC."""
        return records.select(
            _map_topic_names(_invert_mapping(self.topic_names)),
            col("partition").alias("partition_no"),
            col("offset").alias("offset_no"),
            to_utc_wall_clock("timestamp").alias("sent_at"),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
        )

    def to_records(self, events: DataFrame) -> DataFrame:
        """Convert encoded events to Kafka sink records."""
        key = col("msg_key").alias("key")
        value = col("msg_value").alias("value")
        return events.select(_map_topic_names(self.topic_names), key, value)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Read all four topics as one stream, from the earliest offsets by default."""
        options = {"maxOffsetsPerTrigger": MAX_MESSAGES_PER_BATCH} | self.read_options()
        return self.from_records(spark.readStream.load(format="kafka", **options))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch."""
        return self.from_records(spark.read.load(format="kafka", **self.read_options()))

    def publish(self, events: DataFrame) -> None:
        options = {"kafka.bootstrap.servers": self.servers, **self.options}
        self.to_records(events).write.save(format="kafka", **options)


@dataclass(frozen=True)
class MessageFolder:
    """A folder of Parquet files with the message log schema."""

    path: str
    topic_names: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the existing files, oldest first, and then new files as they arrive."""
        reader = spark.readStream.schema(schemas.MESSAGES.ddl).options(**self.options)
        if not any(name.lower().endswith("pertrigger") for name in self.options):
            reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
        return self._standard(reader.parquet(self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._standard(
            spark.read.schema(schemas.MESSAGES.ddl).parquet(self.path)
        )

    def publish(self, events: DataFrame) -> None:
        """Append events with the send time, partition and offset needed for ingestion.

        Each write task acts as a log partition. Offsets continue from the highest in the folder.
        """
        spark, first_offset = events.sparkSession, 0
        if files.list_child_names(spark, self.path):
            first_offset = (
                self.read(spark).selectExpr("nvl(max(offset_no) + 1, 0)").first()[0]
            )
        task_row_index = monotonically_increasing_id() % (1 << 33)
        messages = events.select(
            _map_topic_names(self.topic_names),
            spark_partition_id().alias("partition_no"),
            (task_row_index + first_offset).alias("offset_no"),
            localtimestamp().alias("sent_at"),
            "msg_key",
            "msg_value",
        )
        files.append_parquet(messages.write, self.path)

    def _standard(self, messages: DataFrame) -> DataFrame:
        renamed = messages.withColumn(
            "topic", _map_topic_names(_invert_mapping(self.topic_names))
        )
        return renamed.selectExpr(*schemas.MESSAGES.columns)


MessageLog = KafkaBroker | MessageFolder


def open_message_log(
    address: str, topic_names: Iterable | None = None, options: Iterable | None = None
) -> MessageLog:
    """Return a ``KafkaBroker`` for ``kafka://host:port[,host:port]``, else a ``MessageFolder``.

    ``topic_names`` and ``options`` accept mappings or key-value pairs.
    """
    log_cls = KafkaBroker if address.startswith(_BROKER_SCHEME) else MessageFolder
    return log_cls(
        address.removeprefix(_BROKER_SCHEME),
        dict(topic_names or {}),
        dict(options or {}),
    )
