"""Readers for the loaded-log tables.

Raw log files are kept as tables of lines: ``path``, ``line_no``, ``line``
and ``arrived``.  A file that was loaded twice shows up as repeated rows
with the same ``(path, line_no)``; :func:`distinct_lines` keeps one of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LINE_KEY = ["path", "line_no"]
# A scan of so few splits holds about a gigabyte at most.
SMALL_SCAN = 8


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(path, line_no)``: repeated loads of a file count once.

    Rows at the same position are copies, so a hash-based distinct over the
    (narrowed) rows removes exactly the repeats; its shuffle is spread by
    line position, evenly even when one phone or one file dominates.
    """
    missing = [c for c in LINE_KEY if c not in lines.columns]
    if missing:
        raise ValueError(f"line table lacks {missing}")
    return lines.distinct()


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an under-partitioned scan over the cluster before CPU-heavy parsing.

    A Parquet file holding one row group is read by a single task, which
    would then split, parse and pre-aggregate every line alone.  When the
    scan has at most ``SMALL_SCAN`` partitions, fewer than the cluster runs
    tasks at once, the rows are dealt round-robin over that many.  Larger
    tables pass through with no extra shuffle.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return df
    if partitions >= target or partitions > SMALL_SCAN:
        return df
    return df.repartition(target)


def read_lines_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw line table, spread for parsing."""
    return spread(read_table(spark, folder, name))
