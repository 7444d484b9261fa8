"""Decode raw messages into typed events and validate each one.

Each value is parsed once into string fields, which are then cast by field type. A message is
parsed again only if a required field is null, to distinguish a missing key from an explicit null.

Each topic is decoded in a separate pass. Combining all topics' rules in one projection generates a
method too large for the JVM to compile, which costs more than rescanning the log.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderlake import schemas
from orderlake.functions.fields import Field
from orderlake.functions.json_text import (
    CORRUPT_RECORD_COLUMN,
    lacks_key,
    parse_strictly,
)
from orderlake.topics import LOG_ORDER, Topic

MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_VALUE = "bad_value"


def pushdown_barrier(*columns: str) -> str:
    """Return SQL that wraps ``columns`` in a generator to block predicate pushdown.

    Catalyst inlines an expression into every filter that it pushes below it. It cannot push
    through a generator, so expensive parsing runs once per row however the result is used.
    """
    return f"inline(array(struct({', '.join(columns)})))"


def filter_topics(messages: DataFrame, *topics: Topic) -> DataFrame:
    """Filter messages to the given topics."""
    return messages.filter(col("topic").isin([topic.name for topic in topics]))


def decode_events(messages: DataFrame, topic: Topic) -> DataFrame:
    """Decode one topic's messages, adding a typed column per field and a rejection reason.

    ``reason`` is null if the message is valid, and otherwise the first of ``malformed``,
    ``missing_field`` and ``bad_value`` that applies. Invalid payloads never fail the job.
    """
    reason = f"IF(is_malformed, '{MALFORMED}', {_reject_reason_sql(topic)}) AS reason"
    return _with_typed_fields(messages, topic).selectExpr(
        *schemas.MESSAGES.columns, pushdown_barrier(*topic.columns, reason)
    )


def select_valid_events(decoded: DataFrame, topic: Topic) -> DataFrame:
    """Select the log position and fields of a topic's valid events from :func:`decode_events`."""
    valid = filter_topics(decoded, topic).filter("reason IS NULL")
    return valid.selectExpr(*LOG_ORDER, *topic.columns)


def feed(messages: DataFrame, topic: Topic) -> DataFrame:
    """Decode one topic and return its valid events, without deduplicating redeliveries."""
    return select_valid_events(decode_events(messages, topic), topic)


def decode_distinct_events(messages: DataFrame, topic: Topic) -> DataFrame:
    """Decode one topic and deduplicate it to one row per valid message."""
    columns = ["partition_no", "offset_no", "sent_at", *topic.columns]
    return feed(messages, topic).selectExpr(*columns).distinct()


def find_field_violations(messages: DataFrame, topic: Topic) -> DataFrame:
    """Return one row per invalid field of each well-formed message, with its ``problem``."""
    checks = ", ".join(
        f"'{field.name}', {_field_violation_sql(field)}" for field in topic.fields
    )
    errors = f"CASE WHEN NOT is_malformed AND {_reject_reason_sql(topic)} IS NOT NULL THEN map({checks}) END"
    return (
        _with_typed_fields(messages, topic)
        .selectExpr(
            *schemas.MESSAGES.key,
            "sent_at",
            f"explode({errors}) AS (field_name, problem)",
        )
        .filter("problem IS NOT NULL")
    )


def with_payload(messages: DataFrame) -> DataFrame:
    """Add ``payload``, a string map of top-level fields; null unless the value is a JSON object."""
    payload = parse_strictly("msg_value", "map<string,string>")
    return messages.selectExpr("*", pushdown_barrier(f"{payload} AS payload"))


def decode_without_validation(messages: DataFrame, topic: Topic) -> DataFrame:
    """Decode the key and fields of a producer's own events, skipping consumer-side validation."""
    fields = [
        f"try_cast({field.name}_text AS {field.type.sql_type}) AS {field.name}"
        for field in topic.fields
    ]
    return _with_raw_fields(messages, topic).selectExpr(
        "string(msg_key) AS msg_key", *fields
    )


def cast_fields(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Add a typed column for each field, parsed from the string column ``<name>_text``."""
    cast_exprs = [
        f"{field.type.parse(f'{field.name}_text')} AS {field.name}" for field in fields
    ]
    return df.selectExpr("*", *cast_exprs)


def is_misfit(field: Field) -> str:
    """Return a SQL predicate on :func:`cast_fields` output, true if the field is invalid."""
    if not field.type.nullable:
        return f"{field.name} IS NULL"
    return f"({field.name} IS NULL AND {field.name}_text IS NOT NULL)"


def first_invalid_field_sql(topic: Topic) -> str:
    """Return SQL naming the first field a consumer would reject in a typed producer row, if any."""
    when_clauses = [
        f"WHEN {field.type.parse(f'string({field.name})')} IS NULL"
        f" AND ({field.name} IS NOT NULL OR NOT {field.type.nullable}) THEN '{field.name}'"
        for field in topic.fields
    ]
    return f"CASE {' '.join(when_clauses)} END"


def _with_raw_fields(messages: DataFrame, topic: Topic) -> DataFrame:
    schema = ", ".join(
        f"{name} string" for name in [*topic.columns, CORRUPT_RECORD_COLUMN]
    )
    raw_fields = pushdown_barrier(f"{parse_strictly('msg_value', schema)} AS texts")
    parsed = filter_topics(messages, topic).selectExpr("*", raw_fields)
    return parsed.selectExpr(
        *schemas.MESSAGES.columns,
        f"texts IS NULL OR texts.{CORRUPT_RECORD_COLUMN} IS NOT NULL AS is_malformed",
        *[f"texts.{name} AS {name}_text" for name in topic.columns],
    )


def _with_typed_fields(messages: DataFrame, topic: Topic) -> DataFrame:
    return cast_fields(_with_raw_fields(messages, topic), topic.fields)


def _reject_reason_sql(topic: Topic) -> str:
    if not topic.fields:
        return "NULL"
    return f"""CASE
        WHEN {_any_missing_sql(*topic.fields)} THEN '{MISSING_FIELD}'
        WHEN {" OR ".join(map(is_misfit, topic.fields))} THEN '{BAD_VALUE}'
        END"""


def _any_missing_sql(*fields: Field) -> str:
    required = [field.name for field in fields if field.required]
    if not required:
        return "false"
    any_null = " OR ".join(f"{name}_text IS NULL" for name in required)
    return f"({any_null}) AND {lacks_key('msg_value', required)}"


def _field_violation_sql(field: Field) -> str:
    return f"""CASE
        WHEN {_any_missing_sql(field)} THEN 'missing'
        WHEN {is_misfit(field)}
            THEN IF({field.name}_text IS NULL, 'null_uuid', '{field.type.misfit}')
        END"""
