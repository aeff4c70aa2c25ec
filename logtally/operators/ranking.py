"""Ordering, top-k and one-row-per-value selections.

* :func:`one_per_value` keeps one row per distinct value of a column, the
  row with the greatest tie-break key; it is a grouped ``max`` of a struct,
  which aggregates partially before the shuffle.
* :func:`extreme_distinct` picks the rows for the n smallest (or largest)
  distinct values: the values by a top-k over a hash distinct, then only
  the rows holding them.
* :func:`top_n_per_group` ranks within groups; Spark inserts a partial
  ``WindowGroupLimit`` before the shuffle, so at most n rows per group and
  task cross it, however large a group is.
* :func:`with_position` numbers rows 1..N in a global order without a
  single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.session import checkpoint_dir


def one_per_value(df: DataFrame, value: str, prefer: list[str]) -> DataFrame:
    """One row per distinct ``value``: the row greatest in ``prefer`` order."""
    others = [c for c in df.columns if c != value]
    ordered = prefer + [c for c in others if c not in prefer]
    picked = df.groupBy(value).agg(F.max(F.struct(*ordered)).alias("_row"))
    return picked.select(*[F.col(f"_row.{c}").alias(c) if c != value else F.col(value) for c in df.columns])


def extreme_distinct(df: DataFrame, value: str, n: int, prefer: list[str], ascending: bool = True) -> DataFrame:
    """Rows for the ``n`` smallest (or largest) distinct ``value``s, one row each.

    The n values are found first, from a hash distinct of the one column
    and a top-k; the rows are then semi-joined against those values, a
    broadcast of at most n rows, so only rows carrying a chosen value reach
    the one-row-per-value step.
    """
    order = F.col(value).asc() if ascending else F.col(value).desc()
    chosen = df.select(value).distinct().orderBy(order).limit(n)
    candidates = df.join(F.broadcast(chosen), value, "left_semi").select(*df.columns)
    return one_per_value(candidates, value, prefer).orderBy(order).limit(n)


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (row_number, ties broken by ``order``)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each task
    keeps its n best rows, and only those reach the final merge.  The rank
    is then numbered over those n rows.
    """
    best = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in the global ``order``.

    The rows are range sorted in parallel and materialised with their
    partition id and in-partition offset to the session's checkpoint
    folder, so that the per-partition row counts and the rows agree
    whatever re-planning or retries happen later.  Positions are then the
    partition's starting offset (a table of one row per partition, tiny and
    bounded by the partition count, hence broadcast) plus the offset in it.
    The order must be total for positions to be unique and repeatable.
    """
    spark: SparkSession = df.sparkSession
    checkpoint_dir(spark)
    tagged = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (tagged.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
            .drop("_pid", "_mid", "_offset", "_first"))
