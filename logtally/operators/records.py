"""Versions of gateway traffic records.

A record is a ``record_id``.  It can be delivered more than once: exact
copies (same ``arrived``) and corrections (later ``arrived``, other values).

* current version: the delivery with the latest ``arrived``;
* first delivery: the delivery with the earliest ``arrived``.

Both are one grouped ``max_by``/``min_by`` of a struct of only the
columns the caller needs, keyed by ``record_id``.  The aggregation runs
partially in the scan stage, so a record delivered many times over
crosses the shuffle once per task, and record ids spread evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(records: DataFrame, columns: list[str] | None, latest: bool) -> DataFrame:
    cols = [c for c in (columns or records.columns) if c != "record_id"]
    payload = [c for c in cols if c != "arrived"] + ["arrived"]
    chooser = F.max_by if latest else F.min_by
    picked = records.groupBy("record_id").agg(chooser(F.struct(*payload), "arrived").alias("_v"))
    return picked.select("record_id", *[F.col(f"_v.{c}").alias(c) for c in cols])


def current_versions(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per ``record_id`` the latest delivery, keeping only ``columns``."""
    return _pick(records, columns, latest=True)


def first_deliveries(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per ``record_id`` the earliest delivery, keeping only ``columns``."""
    return _pick(records, columns, latest=False)


def drop_repeated_deliveries(records: DataFrame) -> DataFrame:
    """One row per distinct delivery.

    Rows equal in ``(record_id, arrived)`` are full copies, so a hash-based
    distinct over the row removes exactly the repeats.
    """
    return records.distinct()


def hash_sample(records: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each record with probability ``fraction``, the same records for the same seed.

    The decision is a hash of the seed and ``record_id``, so every delivery
    of a record shares it and it does not depend on partitioning or task
    order.  Sampling before a per-record shuffle therefore shrinks that
    shuffle by the sampling fraction.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    scale = 1 << 53
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("record_id")), F.lit(scale)) / F.lit(float(scale))
    return records.filter(u < F.lit(fraction))


def fill_with_usual(records: DataFrame, key: str, value: str, deal: int = 32) -> DataFrame:
    """``records`` with missing values replaced by the most frequent one of their key, and whether that was done (``filled``).

    Equally frequent values give the smallest.  Rows without a key, or whose
    key has no value at all, stay as they are.  The rows of a key are dealt
    over ``deal`` groups by ``record_id``, so a very frequent key is not left
    to one task; the usual values, one per key, are copied to each group.
    """
    counts = records.filter(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    usual = counts.groupBy(key).agg(F.min_by(value, F.struct(-F.col("_n"), F.col(value))).alias("_usual"))
    dealt = usual.withColumn("_deal", F.explode(F.sequence(F.lit(0), F.lit(deal - 1))))
    group = F.pmod(F.xxhash64("record_id"), F.lit(deal)).cast("int")
    joined = records.withColumn("_deal", group).join(dealt, [key, "_deal"], "left")
    filled = F.col(value).isNull() & F.col("_usual").isNotNull()
    return joined.select(*[F.coalesce(value, "_usual").alias(value) if c == value else c for c in records.columns],
                         filled.alias("filled"))
