"""Comparing the members of every bucket with each other, however large a bucket is.

A bucket that holds a third of the rows must not land in one task.  Buckets
are counted first (partial aggregation); buckets of one member are dropped,
and large ones are dealt into parts.  Every pair of parts makes a cell of at
most two parts' rows, so each pair of members meets in exactly one cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_ROWS = 1024


def cells(rows: DataFrame, key: list[str], member: str, part_rows: int = PART_ROWS) -> DataFrame:
    """``rows`` with the columns ``part``, ``low`` and ``high``: a cell is a key with ``(low, high)``.

    Rows are dealt out by ``member``, in equal parts of about ``part_rows``.
    """
    sizes = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    parts = F.ceil(F.col("_n") / part_rows).cast("int")
    dealt = rows.join(sizes, key).withColumn("part", F.pmod(F.hash(member), parts))
    other = F.explode(F.sequence(F.lit(0), parts - 1)).alias("_other")
    return (dealt.select("*", other)
            .withColumn("low", F.least("part", "_other")).withColumn("high", F.greatest("part", "_other"))
            .drop("_n", "_other").repartition(*key, "low", "high").sortWithinPartitions(*key, "low", "high"))


def grouped(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """The groups of consecutive rows with equal ``key`` in a sorted stream of batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in key]
        changed = np.zeros(batch.num_rows, bool)
        for c in columns:
            changed[1:] |= c[1:] != c[:-1]
        edges = [0, *np.flatnonzero(changed).tolist(), batch.num_rows]
        if held and any(held[-1].column(k)[-1].as_py() != batch.column(k)[0].as_py() for k in key):
            yield pa.Table.from_batches(held)
            held = []
        for start, stop in zip(edges, edges[1:]):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


def local_roots(first: np.ndarray, second: np.ndarray, names: np.ndarray) -> np.ndarray:
    """For linked positions ``first[i] - second[i]``: the smallest name that each position reaches."""
    roots = names.copy()
    while True:
        new = roots.copy()
        np.minimum.at(new, first, roots[second])
        np.minimum.at(new, second, new[first])
        if np.array_equal(new, roots):
            return roots
        roots = new
