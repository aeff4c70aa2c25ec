"""Plain text files as line tables.

``read_lines`` is the text scan of the jobs: one row per line of a file or
of every file directly in a folder.  Spark's text source splits on LF, CRLF
and CR, skips names starting with ``_`` or ``.``, and ignores subfolders
unless ``recursive`` is set.  Invalid UTF-8 is replaced, as a Java string
conversion would do, so later comparisons see well-formed text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Scan text ``path`` (a file or a folder) as rows of ``value``."""
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    return reader.text(path).select(F.make_valid_utf8("value").alias("value"))


def numbered_lines(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Text files as a line table: ``path``, 1-based ``line_no`` and ``line``.

    Files are read in ordinary splits, in parallel, so a huge file is not
    left to one task.  Within a split, rows keep file order and get
    consecutive ids; a table of one row per split (its line count) gives
    each split's first line number in its file.  Spark broadcasts that table
    while it is small.
    """
    scan = (spark.read.option("recursiveFileLookup", str(recursive).lower()).text(path)
            .select(F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_block_start").alias("_block"),
                    F.monotonically_increasing_id().alias("_seq"),
                    F.make_valid_utf8("value").alias("line")))
    blocks = scan.groupBy("path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("path", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = scan.join(offsets, ["path", "_block"])
    return numbered.select(
        "path", (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("bigint").alias("line_no"), "line")


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Totals files written by the jobs, as a line table for the totals parser.

    Each part file keeps its own ``path`` and numbered lines, so invalid
    lines can be quarantined by position.
    """
    return numbered_lines(spark, path)
