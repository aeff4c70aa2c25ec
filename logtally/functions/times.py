"""Time expressions that do not depend on the session time zone.

Report days and hours are UTC.  ``to_date`` and ``date_trunc`` follow the
session time zone, so these helpers work on the epoch offset instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtally.functions.numbers import ascii_long

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
# Largest magnitude of epoch milliseconds that still fits a timestamp.
_MAX_EPOCH_MILLIS = 9_223_372_036_854_775

# Layout of the access log's report time; its clock is UTC.
ACCESS_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def epoch_millis_to_timestamp(text: Column | str) -> Column:
    """Parse ASCII-integer epoch milliseconds; null when not parseable."""
    millis = ascii_long(text)
    return F.when(millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), F.timestamp_millis(millis))


def utc_clock_to_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC instant; null when it does not match."""
    text = _col(text)
    return F.when(
        F.coalesce(text.rlike(ACCESS_TIME_PATTERN), F.lit(False)),
        F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")),
    )
