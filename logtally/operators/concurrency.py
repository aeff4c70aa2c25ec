"""The greatest number of things active at one moment, per hour.

Starts and ends are counted as steps up and down along one timeline.  A
running total over the whole timeline would run in one task, so the line is
cut into minutes: the level at the start of each minute comes from the sums
of the minutes before it (one row per minute), and the running totals within
the minutes are taken side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.times import MICROS_PER_HOUR

MICROS_PER_MINUTE = 60_000_000


def hourly_peaks(spans: DataFrame, start: str, end: str) -> DataFrame:
    """``(hour, peak, peak_at)`` for each UTC hour in which a span is active.

    ``start`` (included) and ``end`` (excluded) are epoch microseconds, never
    null.  ``peak_at`` is the earliest moment of the hour with ``peak`` active
    spans, which can be the hour's start.
    """
    first, last = F.floor(F.col(start) / MICROS_PER_HOUR), F.floor((F.col(end) - 1) / MICROS_PER_HOUR)
    # A step of 0 at the start of every hour that a span touches shows the level carried over.
    hours = F.transform(F.sequence(first, last), lambda h: F.struct((h * MICROS_PER_HOUR).alias("at"), F.lit(0).alias("step")))
    ends = F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("step")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("step")))
    steps = (spans.filter(F.col(start) < F.col(end)).select(F.inline(F.concat(ends, hours)))
             .groupBy("at").agg(F.sum("step").alias("step"))
             .withColumn("minute", F.floor(F.col("at") / MICROS_PER_MINUTE)))
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    levels = (steps.groupBy("minute").agg(F.sum("step").alias("step"))
              .select("minute", F.coalesce(F.sum("step").over(before), F.lit(0)).alias("level")))
    within = Window.partitionBy("minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    active = (steps.withColumn("active", F.sum("step").over(within)).join(levels, "minute")
              .select("at", (F.col("active") + F.col("level")).alias("active")))
    best = (active.groupBy(F.floor(F.col("at") / MICROS_PER_HOUR).alias("hour"))
            .agg(F.max(F.struct("active", (-F.col("at")).alias("back"))).alias("best")).filter("best.active > 0"))
    return best.select(F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR).alias("hour"), F.col("best.active").alias("peak"),
                       F.timestamp_micros(-F.col("best.back")).alias("peak_at"))
