"""Phone-number expressions: prefix buckets and tidied spellings."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's Python helpers to executors by value, so the UDF below
# runs even where the package is installed on the driver only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number prefixes that get a bucket of their own; every other prefix,
# including ones with spaces, '+' or non-ASCII digits, goes to OTHER_BUCKET.
PREFIX_BUCKETS = {"137": 0, "138": 1, "139": 2}
OTHER_BUCKET = 3
PREFIX_LENGTH = 3

# The country code dropped from the front of a tidied phone.
COUNTRY_PREFIX = "+86"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def phone_prefix(phone: Column | str) -> Column:
    """The first three characters (code points) of the phone."""
    return F.substring(_col(phone), 1, PREFIX_LENGTH)


def has_full_prefix(phone: Column | str) -> Column:
    """True when the phone has at least three characters; false for null."""
    return F.coalesce(F.char_length(_col(phone)) >= PREFIX_LENGTH, F.lit(False))


def prefix_bucket(phone: Column | str) -> Column:
    """Bucket 0-3 from the phone's first three characters, compared exactly.

    The lookup table is a literal map, so Catalyst folds it into a constant
    that every task evaluates in place; no join or broadcast is involved.
    """
    lookup = F.create_map(
        *[x for prefix, bucket in PREFIX_BUCKETS.items() for x in (F.lit(prefix), F.lit(bucket))]
    )
    return F.coalesce(F.try_element_at(lookup, phone_prefix(phone)), F.lit(OTHER_BUCKET)).cast("int")


def tidy_phone_text(phone: str | None) -> str | None:
    """NFKC-normalise, drop all white space, then drop one leading +86."""
    if phone is None:
        return None
    text = unicodedata.normalize("NFKC", phone)
    text = "".join(ch for ch in text if not ch.isspace())
    if text.startswith(COUNTRY_PREFIX):
        text = text[len(COUNTRY_PREFIX):]
    return text


@F.pandas_udf(StringType())
def tidy_phone(phones: pd.Series) -> pd.Series:
    """Vectorised :func:`tidy_phone_text`.

    Spark has no Unicode normalisation expression, so this runs in Python.
    Callers apply it to distinct spellings after a partial aggregation, not
    to every record.
    """
    return phones.map(tidy_phone_text, na_action="ignore")
