"""Dated periods of a value that changes over time, without hot keys.

A key's changes are first found inside time blocks, each a group of its
own, which leaves the first row of every run in a block.  One window per
key then joins runs that go on in the next block; it holds a row for each
block and change, not for each event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.operators.sessions import BLOCK_MICROS


def value_periods(events: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """``(key, valid_from, valid_to, value)``: maximal runs of equal values; the last period of a key is open.

    ``events`` has one row per key and time, and no nulls.
    """
    rows = events.select(F.col(key).alias("key"), F.col(time).alias("time"), F.col(value).alias("value"))

    def changes(rows: DataFrame, *group: str) -> DataFrame:
        before = F.lag("value").over(Window.partitionBy(*group).orderBy("time"))
        return rows.withColumn("before", before).filter(~F.col("before").eqNullSafe(F.col("value"))).drop("before")

    blocks = rows.withColumn("block", F.floor(F.unix_micros("time") / F.lit(BLOCK_MICROS)))
    starts = changes(changes(blocks, "key", "block"), "key")
    following = F.lead("time").over(Window.partitionBy("key").orderBy("time"))
    return starts.select(F.col("key").alias(key), F.col("time").alias("valid_from"), following.alias("valid_to"),
                         F.col("value").alias(value))
