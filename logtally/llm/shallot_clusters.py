"""Clustering of vectors around centroids with exact integer distances, by Shallot search.

Every vector remembers its nearest and second-nearest centroid, an upper
bound on the distance to the first and a lower bound on that to all others.
While the bounds lie apart, nothing is computed.  Otherwise the closer of
the two becomes the start of a search through its neighbours, nearest
first, which ends when no further one can beat the second best so far; that
ball shrinks as better centroids are found.  Bounds are floating-point
numbers with a margin; what they leave is compared in integers.

Each pass writes the vectors with what they remember to shared storage.
The driver sees only sums per centroid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from logtally.llm.storage import stored

MARGIN = 1e-9
LARGEST = 2 ** 27  # squared distances of 64 such components still fit 64 bits


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    gap = a - b
    return np.einsum("...i,...i->...", gap, gap)


def reassign(x: np.ndarray, near: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray,
             centroids: np.ndarray, moved: np.ndarray) -> None:
    """Bring what the vectors ``x`` remember up to date, in place, after each centroid moved by ``moved``."""
    gaps = np.sqrt(_squares(centroids[:, None], centroids[None]).astype(float))
    neighbours = np.argsort(gaps, axis=1, kind="stable")
    np.fill_diagonal(gaps, np.inf)
    half = gaps.min(axis=1) / 2
    np.fill_diagonal(gaps, 0)

    upper += moved[near]
    lower -= moved.max()
    unsure = np.arange(len(x))
    for exact in (False, True):
        if exact:
            best = _squares(x[unsure], centroids[near[unsure]])
            upper[unsure] = np.sqrt(best)
        stay = upper[unsure] * (1 + MARGIN) + MARGIN >= np.maximum(lower[unsure], half[near[unsure]])
        unsure = unsure[stay]
    best = best[stay]

    a, b, x = near[unsure], second[unsure], x[unsure]
    other = _squares(x, centroids[b])
    swap = (other < best) | ((other == best) & (b < a))
    a, b, best, other = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, other, best), np.where(swap, best, other)
    start, away = a.copy(), np.sqrt(best)
    live = np.arange(len(x))
    for step in range(len(centroids)):
        c = neighbours[start[live], step]
        within = gaps[start[live], c] <= (away[live] + np.sqrt(other[live])) * (1 + MARGIN) + MARGIN
        live, c = live[within], c[within]
        if not len(live):
            break
        new = (c != a[live]) & (c != b[live])
        row, c = live[new], c[new]
        d = _squares(x[row], centroids[c])
        first = (d < best[row]) | ((d == best[row]) & (c < a[row]))
        after = ~first & (d < other[row])
        b[row[first]], other[row[first]] = a[row[first]], best[row[first]]
        a[row[first]], best[row[first]] = c[first], d[first]
        b[row[after]], other[row[after]] = c[after], d[after]
    near[unsure], second[unsure], upper[unsure], lower[unsure] = a, b, np.sqrt(best), np.sqrt(other)


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, scale: int = 256, width: int = 64, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """``(id, cluster, distance)`` of each vector, and ``(cluster, centroid)`` of each centroid.

    Components become ``floor(scale * x)``.  The centroids start as ``k``
    vectors drawn by a hash of ``seed`` and id.  Each round assigns all vectors
    to the nearest centroid by squared distance, the smaller number on a tie,
    and moves every centroid that has vectors to the floor of their mean; then
    the vectors are assigned once more.

    Only vectors of ``width`` components take part, none of them null,
    non-finite or beyond ``LARGEST`` after scaling.  With fewer than ``k`` of
    them there are as many centroids; with none, both results are empty.
    Repeated rows are vectors of their own.
    """
    spark = vectors.sparkSession
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
            .filter((F.size("v") == width) & usable)
            .select("id", F.transform("v", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("v")))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chosen = rows.orderBy(draw, "v").limit(k).collect()
    centroids = np.array([r["v"] for r in chosen], np.int64).reshape(-1, width)
    k, moved = len(centroids), np.zeros(len(centroids))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = (f"id {id_type}, v array<int>, near int, second int, upper double, lower double, distance bigint, "
              "sums array<bigint>")
    if not k:
        empty = spark.createDataFrame([], schema)
        return (empty.select(F.col("id").alias(id_col), F.col("near").alias("cluster"), "distance"),
                empty.select(F.col("near").alias("cluster"), F.col("sums").alias("centroid")))

    def one_pass(centroids: np.ndarray, moved: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((k, width + 1), np.int64)
            for batch in batches:
                x = batch["v"].flatten().to_numpy().reshape(-1, width).astype(np.int64)
                memory = [batch[c].to_numpy(zero_copy_only=False).copy() for c in ("near", "second", "upper", "lower")]
                reassign(x, *memory, centroids, moved)
                # Sums of a batch stay far below 2**53, so floating point holds them exactly.
                members = (memory[0] == np.arange(k)[:, None]).astype(float)
                sums += (members @ np.column_stack([x, np.ones(len(x))])).astype(np.int64)
                distance = _squares(x, centroids[memory[0]])
                yield pa.record_batch([batch["id"], batch["v"], *map(pa.array, memory), pa.array(distance),
                                       pa.nulls(len(x), pa.list_(pa.int64()))], names)
            yield pa.record_batch([*(pa.nulls(1, t) for t in kinds), pa.array([sums.ravel()], pa.list_(pa.int64()))], names)

        return run

    names = ["id", "v", "near", "second", "upper", "lower", "distance", "sums"]
    kinds = [to_arrow_type(rows.schema["id"].dataType), pa.list_(pa.int32()), pa.int32(), pa.int32(), pa.float64(), pa.float64(), pa.int64()]
    table = rows.select("*", F.lit(0).alias("near"), F.lit(min(1, k - 1)).alias("second"),
                        F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"))
    for done in range(rounds + 1):
        table = stored(table.mapInArrow(one_pass(centroids, moved), schema), "clustered")
        if done < rounds:
            # One sum for each component of each centroid, whatever the number of vectors.
            parts = table.filter("sums is not null").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect()
            sums = np.array([total for _, total in sorted(parts)], np.int64).reshape(k, width + 1)
            count = sums[:, -1:]
            after = np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), centroids)
            centroids, moved = after, np.sqrt(_squares(after, centroids).astype(float))
            table = table.filter("v is not null").select(*names[:-2])
    final = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<bigint>")
    return table.filter("v is not null").select(F.col("id").alias(id_col), F.col("near").alias("cluster"), "distance"), final
