"""Shared CLI option definitions. Each option has the same meaning in every command."""

from __future__ import annotations

from datetime import date, timedelta

from orderlake.models.catalog import MODELS
from orderlake.plans.catalog import all_queries
from orderlake.streaming.catalog import MESSAGE_JOBS, ORDER_JOBS

Pairs = list[tuple[str, str]] | None


def pair(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _path(help_text: str) -> dict:
    return {"metavar": "PATH", "help": help_text}


def _date_argument(help_text: str, **kwargs) -> dict:
    return {"type": date.fromisoformat, "metavar": "DAY", "help": help_text, **kwargs}


def _key_value_argument(help_text: str) -> dict:
    return {
        "type": pair,
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": help_text,
    }


ARGUMENTS = {
    "warehouse": _path("the warehouse's folder"),
    "history": _path("a folder of star-schema tables to start from"),
    "tables": _path("a warehouse, or a folder with a <table>.parquet per table"),
    "records": _path("the input files"),
    "output": _path("the folder to write to"),
    "source": {"help": "kafka://host:port, or a folder of message files"},
    "sink": {"help": "kafka://host:port, or a folder for message files"},
    "topic": _key_value_argument(
        "a standard topic and its name there, as in ecom.orders=shop.orders"
    ),
    "option": _key_value_argument(
        "an option for Spark's reader or writer, as in maxOffsetsPerTrigger=100000"
    ),
    "every": {
        "help": "run for good, a batch per interval such as '5 minutes'; else until drained"
    },
    "run_date": _date_argument("the day after the one to refresh; today by default"),
    "cutoff": _date_argument("learn from the orders before this day"),
    "days": _date_argument("sale dates", nargs="+"),
    "span": _date_argument("the first and the last day", nargs=2),
    "overlap": {
        "type": minutes,
        "metavar": "MINUTES",
        "help": "how long a load may take to show",
    },
    "target_mb": {"type": int, "help": "the file size to aim for"},
    "job": {"choices": [*MESSAGE_JOBS, *ORDER_JOBS]},
    "model": {"choices": list(MODELS)},
    "name": {
        "choices": list(all_queries()),
        "metavar": "QUERY",
        "help": "see the queries command",
    },
}
