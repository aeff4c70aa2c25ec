"""Near-duplicate vectors by spherical-cap filters from random product codes.

A filter is a direction; it holds the vectors that lie within its cap.  Two
vectors at a small angle almost always share a cap, and few others do.  The
directions are all combinations of short random codewords, one for each
quarter of randomly turned axes, so a vector's filters are found by list
decoding: the best sums of codeword products, without looking at every
direction.

Vectors of a label meet in the filters they share, and every meeting is
verified by the exact cosine.  That settles which vectors belong together;
the members of each such group are then compared with each other, so that a
pair that shares no filter is still counted.  Equal vectors are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.cells import cells, grouped, local_roots
from logtally.llm.chunks import ranges
from logtally.llm.storage import stored
from logtally.operators.graph import connected_components

QUARTERS, CODEWORDS = 4, 16
#: A vector takes the directions nearer than this many standard deviations of a random vector ...
CAP = 3.4
#: ... but at least its best few.
FEWEST = 10


@cache
def codewords(width: int, seed: int = 11) -> np.ndarray:
    """Unit codewords for vectors of ``width`` dimensions, by quarter.

    The quarters are those of randomly turned axes, so that every vector has
    its length spread over all of them, however few components hold it.
    """
    rng = np.random.default_rng(seed)
    size = -(-width // QUARTERS)
    words = rng.standard_normal((QUARTERS, CODEWORDS, size))
    words /= np.linalg.norm(words, axis=2, keepdims=True)
    axes = np.linalg.qr(rng.standard_normal((QUARTERS * size, QUARTERS * size)))[0].reshape(QUARTERS, size, -1)
    return (words @ axes)[:, :, :width]


def decode_filters(units: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All filters of the unit vectors, as rows of ``units`` and the filter each of them takes."""
    count, width = units.shape
    products = (units @ words.reshape(-1, width).T).reshape(count, QUARTERS, CODEWORDS) / math.sqrt(QUARTERS)

    def pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = (a[:, :, None] + b[:, None, :]).reshape(count, -1)
        order = np.argsort(-sums, axis=1)
        return order, np.take_along_axis(sums, order, axis=1)

    left, left_sums = pairs(products[:, 0], products[:, 1])
    right, right_sums = pairs(products[:, 2], products[:, 3])
    # The best few combinations use no others than the best few of each side.
    best = (left_sums[:, :FEWEST, None] + right_sums[:, None, :FEWEST]).reshape(count, -1)
    least = np.minimum(np.partition(best, -FEWEST, axis=1)[:, -FEWEST], CAP / math.sqrt(width)) - 1e-9
    row, place = np.nonzero(left_sums + right_sums[:, :1] >= least[:, None])
    # Sums lie between -1 and 1: with 4 added per row, one search finds how far down the right side each left one goes.
    falling = (4.0 * np.arange(count)[:, None] - right_sums).ravel()
    ends = np.searchsorted(falling, 4.0 * row + np.minimum(left_sums[row, place] - least[row], 1.5), side="right")
    partners = ends - row * CODEWORDS ** 2
    row, place = np.repeat(row, partners), np.repeat(place, partners)
    return row, left[row, place] * CODEWORDS ** 2 + right[row, ranges(np.zeros(len(partners), np.int64), partners)]


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps the squares of large numbers finite
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _with_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        widths = batch.column("width").to_numpy()
        for width in np.unique(widths):
            part = batch.filter(pa.array(widths == width))
            vectors = part.column("v").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            units = _unit(vectors)
            row, filters = decode_filters(units, codewords(int(width)))
            taken = part.take(pa.array(row))
            yield pa.record_batch({
                "label": taken.column("label"), "filter": filters.astype(np.int64) + (int(width) << 32),
                "node": taken.column("node"), "unit": pa.array([u.tobytes() for u in units]).take(pa.array(row))})


def _close(cell: pa.Table, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows of a cell whose cosine reaches ``similarity``."""
    units = np.frombuffer(b"".join(cell["unit"].to_pylist())).reshape(len(cell), -1)
    close = units @ units.T >= similarity
    if cell["low"][0].as_py() != cell["high"][0].as_py():
        part = cell["part"].to_numpy()
        close &= part[:, None] != part[None, :]
    return np.nonzero(np.triu(close, 1))


def similar_vectors(vectors: DataFrame, similarity: float = 0.98, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``(id, n_links, component_id, kept)`` for each row of ``vectors``.

    Two rows are linked if their labels are equal and not null and the
    cosine of their vectors, in double precision, is at least
    ``similarity``.  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable by links, and ``kept``
    marks the row that bears it.  No link lies below ``similarity``; one can
    be missed only between groups that no other link joins.

    An id with several labels is judged under each of them by itself.
    Vectors that are null, empty, all zero or hold a null or non-finite
    component have no links, nor have vectors of different length.
    """
    v = F.col("v")
    usable = ((F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
              & F.exists(v, lambda x: x != 0))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.transform(F.col(vector_col), lambda x: x.cast("double") + F.lit(0.0)).alias("v"))
    rows = rows.withColumn("v", F.when(F.col("id").isNotNull() & F.col("label").isNotNull() & usable, v))
    label = rows.schema["label"].dataType.simpleString()
    distinct = stored(rows.filter(v.isNotNull()).groupBy("label", "v")
                      .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
                      .withColumns({"width": F.size("v"), "node": F.monotonically_increasing_id()}), "distinct-vectors")
    held = distinct.mapInArrow(_with_filters, f"label {label}, filter bigint, node bigint, unit binary")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in grouped(batches, ["label", "filter", "low", "high"]):
            a, b = _close(cell, similarity)
            if len(a):
                names, linked = cell["node"].to_numpy(), np.union1d(a, b)
                yield pa.record_batch({"node": names[linked], "root": local_roots(a, b, names)[linked]})

    met = cells(held, ["label", "filter"], "node")
    groups = stored(connected_components(met.mapInArrow(join, "node bigint, root bigint"), "node", "root"), "vector-groups")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in grouped(batches, ["label", "component", "low", "high"]):
            a, b = _close(cell, similarity)
            copies = cell["copies"].to_numpy()
            links = np.bincount(a, copies[b], len(cell)) + np.bincount(b, copies[a], len(cell))
            yield pa.record_batch({"node": cell["node"].to_numpy(), "links": links.astype(np.int64)})

    def unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [_unit(v.values.to_numpy(zero_copy_only=False)[None, :])[0].tobytes() for v in batch.column("v")]
            yield pa.record_batch([*batch.columns[:-1], pa.array(units, pa.binary())], [*batch.schema.names[:-1], "unit"])

    members = distinct.join(groups, "node").select("label", "component", "node", "copies", "v").mapInArrow(
        unit, f"label {label}, component bigint, node bigint, copies bigint, unit binary")
    links = (cells(members, ["label", "component"], "node").mapInArrow(count, "node bigint, links bigint")
             .groupBy("node").agg(F.sum("links").alias("links")))
    # An id can stand under several labels, so groups are named by nodes first and by their smallest id at last.
    named = distinct.join(groups, "node").groupBy("component").agg(F.min("first").alias("smallest"))
    known = (distinct.join(groups.join(named, "component").join(links, "node").select("node", "links", "smallest"), "node", "left")
             .select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("smallest", "first").alias("component")))
    return (rows.join(known, ["label", "v"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
