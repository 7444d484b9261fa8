"""Serialize typed rows as keyed JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from orderlake.functions.times import iso_text
from orderlake.schemas import TIMESTAMP
from orderlake.topics import Topic


def encode_events(df: DataFrame, topic: Topic, *extra_columns: str) -> DataFrame:
    """Encode each row as a message with ``topic`` and UTF-8 ``msg_key`` and ``msg_value``.

    The value holds the topic's fields and ``extra_columns``. Nulls are written explicitly, because
    consumers reject a message that lacks a required key.
    """
    dtypes = dict(df.dtypes)
    fields = [
        iso_text(name).alias(name) if dtypes[name] == TIMESTAMP else name
        for name in (*topic.columns, *extra_columns)
    ]
    value = to_json(struct(*fields), {"ignoreNullFields": "false"})
    return df.select(
        lit(topic.name).alias("topic"),
        col(topic.key).cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
    )
