"""Sessions of events per key (maximal runs with gaps of at most ``gap``), without hot keys.

A plain window over each key's events puts a very active key (one phone
with a third of the rows) in one task.  Instead:

1. each key's timeline is cut into fixed time blocks no longer than the
   gap, so that the events of a block always belong to one session;
2. a block is summed up by a grouped aggregation, which starts inside the
   scanning tasks, so that an active key sends one row per task and block;
3. one window per key stitches the blocks; its size is bounded by the
   number of blocks, not by the number of events.

Sums and counts of the pieces add up, so the result equals a single pass
over each key's ordered events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_MICROS = 10 * 60 * 1_000_000


def session_pieces(events: DataFrame, key: str, time: str, sums: list[str],
                   block_micros: int = BLOCK_MICROS) -> DataFrame:
    """Events summed up by key and time block: ``key``, ``block``, ``first``, ``last``, ``records`` and the ``sums``."""
    block = F.floor(F.unix_micros(F.col(time)) / F.lit(block_micros))
    aggs: list[Column] = [F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("records")]
    return events.groupBy(key, block.alias("block")).agg(*aggs, *[F.sum(c).cast("bigint").alias(c) for c in sums])


def stitch_sessions(pieces: DataFrame, key: str, gap_micros: int, sums: list[str]) -> DataFrame:
    """One row per session from pieces, of which a block may have several: ``key``, ``first``, ``last``, ``records``, ``sums``."""
    def merged(rows: DataFrame, by: str) -> DataFrame:
        return rows.groupBy(key, by).agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                         *[F.sum(c).cast("bigint").alias(c) for c in ("records", *sums)])

    along = Window.partitionBy(key).orderBy("block")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(along))
    runs = merged(pieces, "block").withColumn("opens", F.coalesce((gap > gap_micros).cast("int"), F.lit(1)))
    sessions = runs.withColumn("session", F.sum("opens").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    return merged(sessions, "session").drop("session")


def sessions(events: DataFrame, key: str, time: str, gap_micros: int, sums: list[str],
             block_micros: int = BLOCK_MICROS) -> DataFrame:
    """One row per session: key, first and last event time, event count and the ``sums``."""
    if block_micros > gap_micros:
        raise ValueError("blocks may not be longer than the gap")
    return stitch_sessions(session_pieces(events, key, time, sums, block_micros), key, gap_micros, sums)
