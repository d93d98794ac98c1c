"""Strict text checks for typed fields of raw messages.

Integers are an optional '-' and ASCII digits only, within the 32-bit signed
range: a space, '+', decimal point, non-ASCII digit or carriage return fails.
Dates must exist in the calendar and carry nothing before or after.
Patterns end in ``\\z``: in Java regular expressions ``$`` also matches just
before a final line terminator, which would let a trailing carriage return pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TEXT = r"^-?[0-9]+\z"
VOTE_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_int32(text: Column) -> Column:
    """Integer value of strictly formatted text, else null."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def strict_date(text: Column, pattern: str = VOTE_DATE_TEXT, fmt: str = "yyyy-M-d") -> Column:
    """Date of strictly formatted text that exists in the calendar, else null."""
    return F.when(text.rlike(pattern), F.try_to_date(text, fmt))


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON object: strict syntax, no name twice, and nothing after it."""
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(text).isNotNull() & one & F.try_parse_json(text).isNotNull(), F.lit(False))
