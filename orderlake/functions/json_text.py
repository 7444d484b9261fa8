"""Strict parsing of JSON bytes that preserves numeric precision."""

from __future__ import annotations

from collections.abc import Sequence

# Struct field that holds the raw input when it is not a valid JSON object.
CORRUPT_RECORD_COLUMN = "_damage"

_OPTIONS = f"""map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', '{CORRUPT_RECORD_COLUMN}'
)"""

# Spark parses fractional numbers as doubles, so 1.00499999999999999 becomes 1.005 and rounds up a
# cent. Only a run of nines can cause this, so numbers are quoted before parsing in the rare
# payloads that contain one. The pattern skips over strings to the next numeric field value.
_NINES = "99999"
_NEXT_NUMBER = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*+[-0-9]))*+:\s*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
)


def parse_strictly(column: str, schema: str) -> str:
    """Return SQL that parses the JSON bytes in ``column`` into a struct or map of strings.

    The result is null if the bytes are not valid UTF-8.
    """
    text = f"string({column})"
    quoted = f"""regexp_replace({text}, r'{_NEXT_NUMBER}', '$1"$2"')"""
    payload = f"IF(contains({text}, '{_NINES}'), {quoted}, {text})"
    return f"CASE WHEN is_valid_utf8({text}) THEN from_json({payload}, '{schema}', {_OPTIONS}) END"


def lacks_key(column: str, keys: Sequence[str]) -> str:
    """Return SQL that checks whether the JSON in ``column`` is missing any top-level ``keys``."""
    required_keys = ", ".join(f"'{key}'" for key in keys)
    return f"size(array_except(array({required_keys}), json_object_keys(string({column})))) > 0"
