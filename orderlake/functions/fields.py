"""Field types that validate and parse raw strings from messages and extracts.

Spark's casts accept formats that producers must not send (``2026`` as a timestamp, ``yes`` as a
boolean), so each type validates the format before casting. The rules are SQL templates because a
feed has dozens of fields and one SQL string is much cheaper to build than a tree of Column objects.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

_MANTISSA = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_ZONE = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


@dataclass(frozen=True)
class FieldType:
    """A rule that parses a string into a typed value, or null if the string is invalid."""

    sql_type: str
    template: str
    misfit: str = "bad_value"
    nullable: bool = True

    def parse(self, expr: str) -> str:
        """Return SQL that parses the string expression ``expr`` as this type."""
        return self.template.replace("$text", expr)


@dataclass(frozen=True)
class Field:
    """A named field. A required field must be present, though its value may be null."""

    name: str
    type: FieldType
    required: bool = True


def text(max_length: int) -> FieldType:
    """Return a string type that accepts up to ``max_length`` code points unchanged."""
    return FieldType(
        "string", f"IF(length($text) <= {max_length}, $text, NULL)", misfit="too_long"
    )


def decimal(precision: int) -> FieldType:
    """Return a type that parses a JSON number exactly and rounds to cents, half away from zero.

    Values the exact cast cannot handle fall back to a double: zeros such as ``0e99``, and exponents
    of three or more digits, since expanding ``1e-999999999`` exactly would stall the task.
    """
    sql_type = f"decimal({precision},2)"
    can_cast_exactly = rf"$text RLIKE r'\A{_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,2}})?\z'"
    is_scientific = rf"$text RLIKE r'\A{_MANTISSA}[eE][+-]?[0-9]+\z'"
    return FieldType(
        sql_type,
        f"""coalesce(
            IF({can_cast_exactly}, try_cast($text AS {sql_type}), NULL),
            IF({is_scientific}, try_cast(try_cast($text AS double) AS {sql_type}), NULL)
        )""",
    )


ANY_TEXT = FieldType("string", "$text")
UUID = replace(text(50), nullable=False)
INTEGER = FieldType(
    "int", r"IF($text RLIKE r'\A-?[0-9]+\z', try_cast($text AS int), NULL)"
)
BOOLEAN = FieldType(
    "boolean", "CASE $text WHEN 'true' THEN true WHEN 'false' THEN false END"
)

# An ISO date with an optional time. Any time zone offset is dropped without converting the time.
TIME = FieldType(
    "timestamp_ntz",
    rf"""try_cast(
        regexp_extract($text, r'\A{_DATE}(?:\z|{_TIME_OF_DAY}(?={_ZONE}?\z))', 0) AS timestamp_ntz
    )""",
)
