"""Column expressions that cut delimited text lines into fields.

Log lines are cut at every occurrence of a one-character delimiter,
keeping leading and inner empty pieces but dropping trailing empty ones
(the rule of Java's ``String.split`` without a limit).  Spark's ``split``
keeps trailing empties, so the rule is rebuilt from built-in expressions:

* an empty line gives one empty field;
* a non-empty line made only of delimiters gives no fields;
* otherwise the line, with trailing delimiters removed, is split.

Everything stays a JVM-side expression, so it runs inside whole-stage
codegen and never leaves the executor's row format.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"
SPACE = " "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, delimiter: str = TAB) -> Column:
    """Cut ``line`` at every ``delimiter``, dropping trailing empty pieces."""
    if len(delimiter) != 1:
        raise ValueError("delimiter must be a single character")
    line = _col(line)
    trimmed = F.rtrim(line, F.lit(delimiter))
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, re.escape(delimiter), -1))
    )


def field(fields: Column | str, index: int) -> Column:
    """Field at 0-based ``index``; null when the line is shorter."""
    return F.get(_col(fields), index)


def field_from_end(fields: Column | str, offset: int) -> Column:
    """Field ``offset`` places before the end (``offset=3`` is field n-3)."""
    if offset < 1:
        raise ValueError("offset counts from 1")
    return F.try_element_at(_col(fields), F.lit(-offset))


def field_count(fields: Column | str) -> Column:
    return F.size(_col(fields))
