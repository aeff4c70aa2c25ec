"""Text sinks: tab-separated output, bucket folders, single files and copies.

Every writer refuses an output path that is, or contains, one of the paths
the DataFrame reads: overwriting such a path would delete the input before
it is read.  An output folder *inside* an input folder is allowed where a
plain folder scan reads it, since that does not descend into subfolders.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.render import tsv_line

OVERWRITE = "overwrite"
ERROR_IF_EXISTS = "errorifexists"


class OutputOverlapsInput(ValueError):
    """The output path equals or contains a file the job reads."""


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` as Spark will write it: with scheme and host, decoded, without a trailing slash."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return _plain(system.makeQualified(target).toString())


def _is_file(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.exists(target) and system.getFileStatus(target).isFile()


def _plain(uri: str) -> str:
    return re.sub("^file:/+", "file:/", uri).rstrip("/")


def _inputs(df: DataFrame) -> list[tuple[str, bool]]:
    """The paths that ``df`` was told to read, and whether each is read with its subfolders; never the files below them."""
    found = []
    leaves = df._jdf.queryExecution().analyzed().collectLeaves().iterator()
    while leaves.hasNext():
        leaf = leaves.next()
        if leaf.getClass().getSimpleName() != "LogicalRelation" or leaf.relation().getClass().getSimpleName() != "HadoopFsRelation":
            continue
        relation = leaf.relation()
        recursive = relation.options().contains("recursiveFileLookup") and relation.options().apply("recursiveFileLookup") == "true"
        deep = recursive or relation.partitionSchema().length() > 0
        paths = relation.location().rootPaths().iterator()
        while paths.hasNext():
            found.append((_plain(paths.next().toString()), deep))
    return found


def check_output_path(df: DataFrame, path: str) -> None:
    """Raise :class:`OutputOverlapsInput` if writing ``path`` would clobber an input."""
    out = _qualified(df.sparkSession, path)
    for source, deep in _inputs(df):
        inside = out.startswith(source + "/") and (deep or _is_file(df.sparkSession, out))
        if source == out or source.startswith(out + "/") or inside:
            raise OutputOverlapsInput(f"output {path!r} overlaps the input {source!r}")


def write_tsv(df: DataFrame, path: str, columns: list[str] | None = None, mode: str = OVERWRITE,
              order_by: list[str | Column] | None = None) -> None:
    """Write rows as tab-separated text lines with no header or quoting.

    ``order_by`` sorts the output globally (range partitioned, in parallel);
    the part files then hold consecutive key ranges in order.
    """
    check_output_path(df, path)
    if order_by:
        df = df.orderBy(*order_by)
    cols = columns or df.columns
    df.select(tsv_line(*cols).alias("value")).write.mode(mode).text(path)


def write_tsv_single_file(df: DataFrame, path: str, order_by: list[str | Column],
                          columns: list[str] | None = None, mode: str = OVERWRITE) -> None:
    """Write one key-ordered text file.

    A single file takes a single writing task.  It sorts the rows after they
    have come together, spilling to disk, so their order does not depend on
    the order in which they arrive.
    """
    check_output_path(df, path)
    cols = columns or df.columns
    lines = df.repartition(1).sortWithinPartitions(*order_by).select(tsv_line(*cols).alias("value"))
    lines.write.mode(mode).text(path)


def write_buckets(df: DataFrame, path: str, bucket_col: str, order_by: list[str],
                  columns: list[str] | None = None, mode: str = OVERWRITE,
                  partitions: int | None = None) -> None:
    """Write one folder per bucket value, each holding lines ordered by ``order_by``.

    Rows are range partitioned on ``(bucket, *order_by)``, so a large bucket
    is spread over several tasks and files whose names sort in key order,
    and a small bucket does not hold up the others.  Without ``partitions``
    the session's shuffle partitioning applies and adaptive execution sizes
    it to the data.
    """
    check_output_path(df, path)
    cols = columns or [c for c in df.columns if c != bucket_col]
    keys = [bucket_col, *order_by]
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ordered = ranged.sortWithinPartitions(*keys)
    (ordered.select(F.col(bucket_col), tsv_line(*cols).alias("value"))
     .write.mode(mode).partitionBy(bucket_col).text(path))


def copy_lines(lines: DataFrame, target: str, mode: str = ERROR_IF_EXISTS) -> int:
    """Copy a ``line`` column to text files under ``target``; return the line count.

    The written copy is read back and counted; a mismatch raises.  The
    input is scanned twice (copy and count) rather than cached, so the job
    holds no executor memory and survives lost executors.
    """
    check_output_path(lines, target)
    lines.select(F.col("line").alias("value")).write.mode(mode).text(target)
    spark = lines.sparkSession
    expected = lines.count()
    written = spark.read.text(target).count()
    if written != expected:
        raise RuntimeError(f"copy to {target!r} holds {written} lines, expected {expected}")
    return written


def file_listing(spark: SparkSession, root: str) -> DataFrame:
    """List data files under ``root`` at any depth: path, length, modificationTime.

    Uses the binary-file source without reading file contents; hidden and
    temporary names are skipped as the file sources skip them.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
            .select("path", "length", "modificationTime"))
