"""Parsing for CSV lines with an unknown number of fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'


def csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Whitespace and backslashes are treated literally.

    ``from_csv`` requires a schema and pads or truncates lines to fit, which hides the field count.
    """
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD))
    return when(line.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
