"""Similarity join of documents on word n-grams: MinHash forest, then exact Jaccard.

Each document's set of n-gram hashes gets one short MinHash signature per
tree of a forest.  A subtree, the documents that share the shortest prefix
worth following, is sorted by signature, so that equal prefixes of any
length lie next to each other.  Documents that agree furthest down are
compared first; then the prefix is shortened step by step, and each time
only documents that are not together yet are compared.  It stops at the
length at which the chance to miss a pair at the threshold is below the
target.

Candidates whose remaining signatures agree well enough form loose groups.
Within a group the whole n-gram sets are compared, so links and their
counts are exact, and a group of any size is split into bounded cells.
Documents with equal n-gram sets are compared once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.cells import cells, grouped, local_roots
from logtally.llm.chunks import text_batches
from logtally.llm.storage import stored
from logtally.operators.graph import connected_components

TREES, DEEPEST = 16, 6
SUBTREE_ROWS = 4096
MIX = np.uint64(0x9E3779B97F4A7C15)


def prefix_length(similarity: float, recall: float) -> int:
    """The longest prefix at which a pair of this ``similarity`` still meets with the chance ``recall``."""
    length = DEEPEST
    while length > 1 and 1 - (1 - similarity ** length) ** TREES < recall:
        length -= 1
    return length


def word_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words.

    Words are separated by white space.  A text of fewer words is one run; a
    null text or one without words has none.
    """
    lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.fill_null(texts, "")))
    coded = lists.flatten().dictionary_encode()
    names = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(names, categorize=False) | np.uint64(1)
    hashes[names == ""] = 0
    hashes = hashes[coded.indices.to_numpy()]
    rolled = hashes[: max(0, len(hashes) - words + 1)].copy()
    for k in range(1, words):
        rolled = rolled * MIX + hashes[k:k + len(rolled)]
    rolled ^= rolled >> np.uint64(31)
    rolled *= MIX
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    out = []
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if stop - start >= words:
            out.append(np.unique(rolled[start:stop - words + 1]))
        else:
            run = 0
            for h in hashes[start:stop].tolist():
                run = (run * int(MIX) + h) & 0xFFFFFFFFFFFFFFFF
            out.append(np.array([run] if run else [], np.uint64))
    return out


def signatures(sets: list[np.ndarray], count: int, seed: int = 5) -> np.ndarray:
    """``count`` MinHash values of each non-empty set."""
    factors = np.random.default_rng(seed).integers(1, 2 ** 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), count), np.uint64)
    for k, factor in enumerate(factors):
        mixed = values * factor
        mixed ^= mixed >> np.uint64(32)
        out[:, k] = np.minimum.reduceat(mixed * MIX, starts)
    return out


def jaccard_links(sets: list[np.ndarray], similarity: float, part: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The pairs ``i < j`` of sets with at least this Jaccard similarity, of different parts if these are given."""
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    seen = np.zeros(codes.max() + 1, np.int32)
    first, second = [], []
    for i in range(len(sets) - 1):
        own = codes[starts[i]:starts[i] + sizes[i]]
        seen[own] = 1
        shared = np.add.reduceat(seen[codes[starts[i + 1]:]], starts[i + 1:] - starts[i + 1])
        seen[own] = 0
        # In whole numbers, so that a pair exactly at the threshold counts.
        close = shared >= similarity * (sizes[i] + sizes[i + 1:] - shared) - 1e-9
        if part is not None:
            close &= part[i + 1:] != part[i]
        found = np.flatnonzero(close) + i + 1
        first.append(np.full(len(found), i))
        second.append(found)
    return np.concatenate(first), np.concatenate(second)


def trie_groups(marks: np.ndarray, tree: int, shortest: int, likely: float) -> np.ndarray:
    """The group of each document of a subtree, named by one of its members.

    ``marks`` holds a byte of every MinHash value.  Documents are alike if at
    least the share ``likely`` of them agrees, and a group is what such pairs
    join.  Pairs that share the longest prefix come first.
    """
    below = marks[:, [level * TREES + tree for level in range(shortest, DEEPEST)]]
    order = np.lexsort((np.arange(len(marks)), *below.T[::-1]))
    marks, below = marks[order], below[order]
    group = run = np.arange(len(marks))
    group = group.copy()
    for depth in range(below.shape[1], -1, -1) if len(marks) > 2 else [0]:
        opens = (below[1:, :depth] != below[:-1, :depth]).any(axis=1)
        edges = [0, *(np.flatnonzero(opens) + 1).tolist(), len(marks)]
        for start, stop in zip(edges, edges[1:]):
            for i in range(start, stop - 1):
                # Those of a longer common prefix have been compared already.
                apart = np.flatnonzero((group[i + 1:stop] != group[i]) & (run[i + 1:stop] != run[i])) + i + 1
                close = apart[(marks[apart] == marks[i]).mean(axis=1) >= likely] if len(apart) else apart
                if len(close):
                    group[np.isin(group, group[close])] = group[i]
        run = np.concatenate([[0], np.cumsum(opens)])
    out = np.empty_like(group)
    out[order] = order[group]
    return out


def _classes(docs: DataFrame, similarity: float, words: int, recall: float, id_col: str, text_col: str) -> DataFrame:
    """``(node, version, links, first)`` for every text with words: its id and hash, the number of
    other rows it is linked with, and the ``(node, version)`` that comes first in its class."""
    shortest = prefix_length(similarity, recall)
    count = TREES * DEEPEST
    likely = similarity - 4 * (similarity * (1 - similarity) / count) ** 0.5
    rows = (docs.select(F.col(id_col).cast("bigint").alias("node"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
            .filter(F.col("node").isNotNull()))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_batches(batch):
                sets = word_sets(part.column("text"), words)
                filled = [i for i, s in enumerate(sets) if len(s)]
                if not filled:
                    continue
                values = signatures([sets[i] for i in filled], count)
                prefixes = np.zeros((len(filled), TREES), np.uint64)
                for k in range(shortest):
                    prefixes = (prefixes ^ values[:, k * TREES:(k + 1) * TREES]) * MIX
                    prefixes ^= prefixes >> np.uint64(29)
                prefixes += np.arange(TREES, dtype=np.uint64)
                marks = (values >> np.uint64(40)).astype(np.uint8)
                yield pa.record_batch({
                    "node": part.column("node").take(pa.array(filled)),
                    "version": part.column("version").take(pa.array(filled)),
                    "digest": pa.array([hashlib.blake2b(sets[i].tobytes(), digest_size=16).digest() for i in filled], pa.binary()),
                    "prefixes": pa.ListArray.from_arrays(np.arange(len(filled) + 1, dtype=np.int32) * TREES, prefixes.view(np.int64).ravel()),
                    "marks": pa.array([m.tobytes() for m in marks], pa.binary())})

    sketches = stored(rows.mapInArrow(sketch, "node bigint, version bigint, digest binary, prefixes array<bigint>, marks binary"), "sketches")
    # An item stands for all documents of equal n-gram sets.
    items = stored(sketches.groupBy("digest").agg(
        F.min(F.struct("node", "version", "prefixes", "marks")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .select(F.monotonically_increasing_id().alias("item"), "digest", "copies", "first.*"), "distinct-sketches")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in grouped(batches, ["prefix", "low", "high"]):
            marks = np.frombuffer(b"".join(cell["marks"].to_pylist()), np.uint8).reshape(len(cell), -1)
            group = trie_groups(marks, cell["tree"][0].as_py(), shortest, likely)
            together = np.flatnonzero(np.bincount(group, minlength=len(group))[group] > 1)
            if len(together):
                names = cell["item"].to_numpy()
                # Named by its smallest member, a group has the same name in most trees.
                smallest = names.copy()
                np.minimum.at(smallest, group, names)
                yield pa.record_batch({"item": names[together], "root": smallest[group[together]]})

    keyed = items.select("item", "marks", F.posexplode("prefixes").alias("tree", "prefix"))
    near = cells(keyed, ["prefix"], "item", SUBTREE_ROWS).mapInArrow(meet, "item bigint, root bigint")
    groups = connected_components(near, "item", "root").withColumnRenamed("component", "loose")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_batches(batch):
                sets = [s.tobytes() for s in word_sets(part.column("text"), words)]
                yield pa.record_batch({"loose": part.column("loose"), "item": part.column("item"),
                                       "copies": part.column("copies"), "runs": pa.array(sets, pa.binary())})

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in grouped(batches, ["loose", "low", "high"]):
            across = cell["low"][0].as_py() != cell["high"][0].as_py()
            a, b = jaccard_links([np.frombuffer(s, np.uint64) for s in cell["runs"].to_pylist()], similarity,
                                 cell["part"].to_numpy() if across else None)
            if len(a):
                names, copies, linked = cell["item"].to_numpy(), cell["copies"].to_numpy(), np.union1d(a, b)
                links = np.bincount(a, copies[b], len(cell)) + np.bincount(b, copies[a], len(cell))
                yield pa.record_batch({"item": names[linked], "links": links[linked].astype(np.int64),
                                       "root": local_roots(a, b, names)[linked]})

    grouped_items = items.join(groups, "item").select("node", "version", "item", "loose", "copies")
    members = (rows.join(grouped_items, ["node", "version"]).dropDuplicates(["node", "version"])  # of repeated rows one speaks for all
               .select("text", "item", "loose", "copies").mapInArrow(full_sets, "loose bigint, item bigint, copies bigint, runs binary"))
    links = stored(cells(members, ["loose"], "item", part_rows=256)
                   .mapInArrow(verify, "item bigint, links bigint, root bigint"), "document-links")
    linked = (items.select("item", "node", "version").join(links.groupBy("item").agg(F.sum("links").alias("links")), "item")
              .join(connected_components(links, "item", "root"), "item"))
    firsts = linked.groupBy("component").agg(F.min(F.struct("node", "version")).alias("first"))
    known = (items.join(linked.join(firsts, "component").select("item", "links", "first"), "item", "left")
             .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("first", F.struct("node", "version")).alias("first")))
    return sketches.select("node", "version", "digest").distinct().join(known, "digest").drop("digest")


def similar_documents(docs: DataFrame, similarity: float = 0.8, words: int = 5, recall: float = 0.999,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_links, class_id)`` for each row of ``docs``.

    Two documents are linked if the Jaccard similarity of their sets of
    ``words``-word runs is at least ``similarity``.  ``n_links`` counts the
    other rows linked directly, ``class_id`` is the smallest id reachable by
    links.  ``recall`` is the least chance that a pair exactly at the
    threshold is found directly; similar pairs are found more surely, and
    members of a group are all compared.

    A text of fewer words than ``words`` is one run; a null text or one
    without words has no links.  Repeated rows link with each other, and
    texts that share an id are judged each by itself.  A row with a null id
    has no links and a null class.
    """
    found = _classes(docs, similarity, words, recall, id_col, text_col)
    rows = docs.select(F.col(id_col).cast("bigint").alias("node"), F.xxhash64(text_col).alias("version"))
    return (rows.join(found, ["node", "version"], "left")
            .select(F.col("node").alias(id_col), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("first.node", "node").alias("class_id")))


def without_similar_documents(docs: DataFrame, similarity: float = 0.8, words: int = 5, recall: float = 0.999,
                              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each class of :func:`similar_documents`: the first by id.

    Of rows with equal ids and texts one stays.  Of different texts under one
    id only those go that are copies themselves.
    """
    found = _classes(docs, similarity, words, recall, id_col, text_col)
    copies = found.filter(F.struct("node", "version") != F.col("first")).select("node", "version")
    same = (docs[id_col].cast("bigint") == copies["node"]) & (F.xxhash64(docs[text_col]) == copies["version"])
    return docs.join(copies, same, "left_anti").dropDuplicates([id_col, text_col])
