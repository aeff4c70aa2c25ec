"""A search index over line tables: for each word, the files and lines that hold it.

The index is a Parquet table in order of word, cut into files by ranges of
words and into small row groups.  Parquet keeps the first and last word of
each, so looking up one word reads the few row groups that can hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.fields import SPACE, split_fields

ROW_GROUP_BYTES = 4 * 1024 * 1024


def word_lines(lines: DataFrame) -> DataFrame:
    """``(word, path, lines)``: the ascending numbers of the lines of a file that hold the word."""
    words = lines.select("path", "line_no", F.explode(F.array_distinct(split_fields("line", SPACE))).alias("word"))
    return words.groupBy("word", "path").agg(F.sort_array(F.collect_set("line_no")).alias("lines"))


def write_index(lines: DataFrame, output: str, files: int | None = None) -> None:
    """Write the index of ``lines`` to the new path ``output``, as ``files`` files or as many as suit its size."""
    index = word_lines(lines)
    ranged = index.repartitionByRange(files, "word", "path") if files else index.repartitionByRange("word", "path")
    (ranged.sortWithinPartitions("word", "path").write.mode("errorifexists")
     .option("parquet.block.size", ROW_GROUP_BYTES).parquet(output))


def read_index(spark: SparkSession, index: str) -> DataFrame:
    return spark.read.parquet(index)


def find_word(spark: SparkSession, index: str, word: str) -> DataFrame:
    """``(path, lines)`` of one word."""
    return read_index(spark, index).filter(F.col("word") == word).select("path", "lines")
