"""Exact top-k search by integer inner product with the threshold algorithm.

The vectors are dealt into blocks.  A block keeps, for every dimension, its
values in sorted order, and its vectors in the order in which a walk down
all these lists (from both ends, since a query component may be negative)
meets them.  A search follows that walk.  At each depth the list values give
the highest score that a vector not yet met can have; a query stops once
that bound cannot reach its k-th result.  Queries walk in step, so that the
scores of a depth are one matrix product.

A query visits the block of its own row first.  Its k-th score there is a
floor for all other blocks: their walks end early, and they return only what
can still enter the result.  A top-k per query merges the blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.storage import stored

BLOCK_ROWS = 16_384
STEP = 1024


def walk_order(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order in which the sorted lists meet the vectors, and the depth at which each is met."""
    count = len(vectors)
    order = np.argsort(vectors, axis=0, kind="stable")
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(count)[:, None], axis=0)
    depth = np.minimum(place, count - 1 - place).min(axis=1)
    met = np.argsort(depth, kind="stable")
    return met, depth[met]


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 depths: np.ndarray, k: int, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query row, id, score)`` of each query's best ``k`` of at least its floor in a block that lies in walk order."""
    exact = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1] < 2 ** 53
    kind = np.float64 if exact else np.int64
    q, v = queries.astype(kind), vectors.astype(kind)
    lists = np.sort(v, axis=0)
    up, down = np.maximum(q, 0), np.minimum(q, 0)
    active = np.arange(len(q))
    best_score = np.full((len(q), k), np.iinfo(np.int64).min)
    best_id = np.full((len(q), k), np.iinfo(np.int64).max)
    for start in range(0, len(v), STEP):
        stop = min(start + STEP, len(v))
        scores = (q[active] @ v[start:stop].T).astype(np.int64)
        own = query_ids[active][:, None] == ids[None, start:stop]
        scores[own] = np.iinfo(np.int64).min
        names = np.where(own, np.iinfo(np.int64).max, ids[None, start:stop])
        # Only what reaches the k-th score so far can enter a result.
        reach = (scores >= np.maximum(best_score[active, -1], floors[active])[:, None]) & ~own
        for row in np.flatnonzero(reach.any(axis=1)):
            s = np.concatenate([best_score[active[row]], scores[row, reach[row]]])
            n = np.concatenate([best_id[active[row]], names[row, reach[row]]])
            if len(s) > 4 * k:
                cut = np.partition(s, len(s) - k)[len(s) - k]
                s, n = s[s >= cut], n[s >= cut]
            top = np.lexsort((n, -s.astype(np.float64) if exact else ~s))[:k]
            best_score[active[row]], best_id[active[row]] = s[top], n[top]
        if stop < len(v):
            depth = depths[stop]  # vectors from here on lie at this depth or deeper in every list
            bound = up[active] @ lists[len(v) - 1 - depth] + down[active] @ lists[depth]
            active = active[bound >= np.maximum(best_score[active, -1], floors[active])]
            if not len(active):
                break
    row, place = np.nonzero(best_id != np.iinfo(np.int64).max)
    return row, best_id[row, place], best_score[row, place]


def _matrix(column: pa.ChunkedArray | pd.Series, width: int) -> np.ndarray:
    return np.concatenate([np.asarray(v) for v in column]).reshape(-1, width)


def exact_top_k(vectors: DataFrame, is_query, k: int = 20, scale: int = 64, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, id, score)``: for each query row, the ``k`` rows of highest score.

    Components become ``floor(scale * x)`` and the score is their integer
    inner product.  ``is_query`` is a condition on the rows of ``vectors``;
    the candidates of a query are all rows with another id.  Equal scores
    rank by smaller id; fewer candidates give fewer rows.  A repeated row is
    searched for once and found as often as it stands there; an id with
    several vectors is searched for with each of them.  Vectors that are
    null, empty or hold a null or non-finite component take no part, and
    vectors of different length are never compared.
    """
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    whole = F.transform("v", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"), is_query.alias("q"))
            .filter(F.col("id").isNotNull() & (F.size("v") > 0) & usable)
            .select("id", whole.alias("v"), F.size("v").alias("width"), F.coalesce("q", F.lit(False)).alias("q")))
    counts = rows.agg(F.count(F.lit(1)), F.count_if("q")).first()
    blocks, groups = (max(1, math.ceil(count / BLOCK_ROWS)) for count in counts)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))

    def build(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        values = _matrix([group["v"].combine_chunks().flatten()], group["width"][0].as_py())
        met, depths = walk_order(values)
        return pa.table({"block": group["block"][:1], "width": group["width"][:1], "ids": [ids[met].tobytes()],
                         "vectors": [values[met].tobytes()], "depths": [depths.astype(np.int64).tobytes()]})

    def pack(group: pa.Table) -> pa.Table:
        return pa.table({"block": group["block"][:1], "width": group["width"][:1],
                         "query_ids": [group["id"].to_numpy().tobytes()], "versions": [group["version"].to_numpy().tobytes()],
                         "queries": [group["v"].combine_chunks().flatten().to_numpy().tobytes()]})

    lists = stored(rows.groupBy("block", "width").applyInArrow(
        build, "block int, width int, ids binary, vectors binary, depths binary"), "lists")
    asked = (rows.filter("q").withColumn("version", F.xxhash64("v")).dropDuplicates(["id", "version"]).groupBy("block", "width")
             .applyInArrow(pack, "block int, width int, query_ids binary, versions binary, queries binary"))

    def visit(pack: dict, block: dict) -> dict[str, np.ndarray]:
        """The rows found for a pack of queries in a block of vectors, and the place of each one's query."""
        shape, query_ids = (-1, pack["width"]), np.frombuffer(pack["query_ids"], np.int64)
        floors = np.frombuffer(pack["floors"], np.int64) if "floors" in pack else np.full(len(query_ids), np.iinfo(np.int64).min)
        row, found, score = search_block(
            np.frombuffer(pack["queries"], np.int64).reshape(shape), query_ids,
            np.frombuffer(block["vectors"], np.int64).reshape(shape), np.frombuffer(block["ids"], np.int64),
            np.frombuffer(block["depths"], np.int64), k, floors)
        return {"row": row, "id": found, "score": score}

    def search_home(packs: pa.Table, home: pa.Table) -> pa.Table:
        begun = []
        for pack in packs.to_pylist():  # none where a block holds no query
            found = visit(pack, home.to_pylist()[0])
            floors = np.full(len(pack["query_ids"]) // 8, np.iinfo(np.int64).min)
            full = np.flatnonzero(np.bincount(found["row"], minlength=len(floors)) == k)
            lowest = np.full(len(floors), np.iinfo(np.int64).max)
            np.minimum.at(lowest, found["row"], found["score"])
            floors[full] = lowest[full]
            begun.append({c: pack[c] for c in ("query_ids", "versions", "queries", "width")} | {
                "home": pack["block"], "floors": floors.tobytes(), **{f"found_{c}": v.astype(np.int64).tobytes() for c, v in found.items()}})
        return pa.Table.from_pylist(begun, pa.schema([
            (c, pa.int32() if c in ("home", "width") else pa.binary()) for c in (
                "query_ids", "versions", "queries", "home", "width", "floors", "found_row", "found_id", "found_score")]))

    def results(pack: dict, found: dict[str, np.ndarray]) -> pa.RecordBatch:
        query_ids, versions = (np.frombuffer(pack[c], np.int64)[found["row"]] for c in ("query_ids", "versions"))
        return pa.record_batch({"query_id": query_ids, "version": versions, "id": found["id"], "score": found["score"]})

    def found_at_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack in batch.to_pylist():
                yield results(pack, {c: np.frombuffer(pack[f"found_{c}"], np.int64) for c in ("row", "id", "score")})

    def search(packs: pa.Table, visited: pa.Table) -> pa.Table:
        block = visited.to_pylist()
        return pa.Table.from_batches([results(pack, visit(pack, block[0])) for pack in packs.to_pylist() if block],
                                     pa.schema([(c, pa.int64()) for c in ("query_id", "version", "id", "score")]))

    home = ["block", "width"]
    begun = stored(asked.groupBy(*home).cogroup(lists.groupBy(*home)).applyInArrow(
        search_home, "query_ids binary, versions binary, queries binary, home int, width int, floors binary, "
                     "found_row binary, found_id binary, found_score binary"), "searches")
    # Each group of query packs visits each other block of vectors.  Packs are copied for every block and blocks for
    # every group; as cogroups, the copies only meet in the tasks, and are never gathered for a broadcast.
    cell = ["block", "width", "group"]
    visits = (begun.select("query_ids", "versions", "queries", "home", "width", "floors", F.pmod("home", F.lit(groups)).alias("group"),
                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")).filter("block <> home"))
    visited = lists.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    schema = "query_id bigint, version bigint, id bigint, score bigint"
    found = (visits.groupBy(*cell).cogroup(visited.groupBy(*cell)).applyInArrow(search, schema)
             .union(begun.mapInArrow(found_at_home, schema)))
    best = Window.partitionBy("query_id", "version").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int"), F.col("id").alias(id_col), "score"))
