"""Strict integer parsing for measure fields.

A measure is valid only when it is an ASCII integer: an optional ``+`` or
``-`` followed by one or more digits ``0``-``9``, with a value that fits the
target width.  Spark's own cast also accepts padded text, decimal points and
other forms, so the text is checked against a pattern before the cast.  The
result is null for anything else, which lets callers route the row to a
quarantine instead of failing the job or silently truncating.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits, anchored at both ends of the text.
ASCII_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_ascii_integer_text(text: Column | str) -> Column:
    """True when ``text`` is sign-and-digits only (any width); false for null."""
    return F.coalesce(_col(text).rlike(ASCII_INTEGER_PATTERN), F.lit(False))


def ascii_long(text: Column | str) -> Column:
    """Parse ``text`` as a signed 64-bit integer, or null when it is not one."""
    text = _col(text)
    return F.when(is_ascii_integer_text(text), text.try_cast("bigint"))


def ascii_int(text: Column | str) -> Column:
    """Parse ``text`` as a signed 32-bit integer, or null when it is not one."""
    text = _col(text)
    return F.when(is_ascii_integer_text(text), text.try_cast("int"))
