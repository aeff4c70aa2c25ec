"""Removal of byte strings that occur earlier in the corpus, down to the byte.

Whether a place repeats an earlier one is read from suffix order: the
longest previous factor of a suffix is shared with the nearest suffix, up or
down the order, that starts earlier in the corpus.  These previous and next
smaller positions give an array of factor lengths, and where a factor
reaches ``length`` bytes, the later copy goes.  Longer factors need not be
told apart, so suffixes are ordered by their first ``length`` bytes.

A corpus has too many suffixes to order at once, and most have no equal.
The texts are therefore cut into content-defined segments (see
:mod:`logtally.llm.anchors`), whose hashes settle nearly everything:

1. each batch of documents drops its own repeated segments and deals the
   others out by their anchor;
2. a segment without equal anchor is new, one with an equal segment earlier
   is repeated, and the rest, mostly at the edges of copied passages, are
   unsure;
3. the texts of unsure segments are fetched, dealt out by anchor and put in
   suffix order;
4. the repeated places return to their documents.

Segments travel as packed arrays: to their anchors a row per batch and
bucket, back home a row per document.  A passage in very many documents
leaves each batch once.  An anchor with very many
different surroundings is dealt out again by single strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.anchors import run_hashes, segments
from logtally.llm.chunks import ranges, text_batches
from logtally.llm.storage import stored

STRIPE = 800_000
BUCKET_BYTES = 16_000_000
CROWDED = 2000
WINDOWS_AT_ONCE = 150_000

FOUND, REPEATED, UNSURE = 0, 1, 2
FIELDS = {"id": "<i8", "version": "<i8", "start": "<i8", "count": "u1", "key": "<u8", "content": "<u8"}
PACKED = "kind int, target int, document bigint, edition bigint, " + ", ".join(f"{f} binary" for f in FIELDS)


def _packed(kind: int, target: np.ndarray, values: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row of packed arrays per target; fields that are not given are empty."""
    order = np.argsort(target, kind="stable")
    targets, firsts = np.unique(target[order], return_index=True)
    if not len(targets):
        return
    edges = [*firsts.tolist(), len(order)]
    none = pa.nulls(len(targets), pa.int64())
    columns = {"kind": np.full(len(targets), kind, np.int32), "target": targets.astype(np.int32), "document": none, "edition": none}
    for field, kind_of in FIELDS.items():
        whole = values[field][order].astype(kind_of) if field in values else np.zeros(0, kind_of)
        columns[field] = pa.array([whole[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
    yield pa.record_batch(columns)


def _per_document(kind: int, values: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row of packed arrays per document, for the join with the texts."""
    order = np.lexsort((values["start"], values["version"], values["id"]))
    if not len(order):
        return
    i, v = values["id"][order], values["version"][order]
    firsts = np.flatnonzero(np.concatenate([[True], (i[1:] != i[:-1]) | (v[1:] != v[:-1])]))
    edges = [*firsts.tolist(), len(order)]
    columns = {"kind": np.full(len(firsts), kind, np.int32), "target": pa.nulls(len(firsts), pa.int32()),
               "document": i[firsts].astype(np.int64), "edition": v[firsts].astype(np.int64)}
    for field, kind_of in FIELDS.items():
        whole = values[field][order].astype(kind_of) if field in values and field not in ("id", "version") else np.zeros(0, kind_of)
        columns[field] = pa.array([whole[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
    yield pa.record_batch(columns)


def _joined(parts: list[dict], *fields: str) -> list[np.ndarray]:
    """The arrays of a document that came back in several rows."""
    return [np.frombuffer(b"".join(p[f] for p in parts), FIELDS[f]) for f in fields]


def _unpacked(rows: pa.Table) -> dict[str, np.ndarray]:
    return {f: np.frombuffer(b"".join(rows[f].to_pylist()), k) for f, k in FIELDS.items()}


def _table(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * len(FIELDS)]
    return pa.Table.from_batches(batches, pa.schema(zip(["kind", "target", "document", "edition", *FIELDS], kinds)))


def _where(values: dict[str, np.ndarray], rows: np.ndarray, *fields: str) -> dict[str, np.ndarray]:
    return {f: values[f][rows] for f in fields or FIELDS}


def _segments_of(batch: pa.RecordBatch, length: int) -> dict[str, np.ndarray]:
    """All segments of a batch of documents, worked through in stripes of bounded size."""
    texts = batch.column("text")
    edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]]
    edges -= edges[0]
    parts = []
    for begin in range(0, len(data), STRIPE):
        stop = min(begin + STRIPE + length - 1, len(data))
        ends = edges[np.searchsorted(edges, begin, side="right"):np.searchsorted(edges, stop)]
        found = segments(data[begin:stop], np.append(ends, stop) - begin, length)
        parts.append((found.start + begin, found.count, found.key, found.content))
    start, count, key, content = (np.concatenate(p) for p in zip(*parts)) if parts else [np.zeros(0, np.int64)] * 4
    document = np.searchsorted(edges, start, side="right") - 1
    return {"id": batch.column("id").to_numpy()[document], "version": batch.column("version").to_numpy()[document],
            "start": start - edges[document], "count": count, "key": key.astype(np.uint64), "content": content.astype(np.uint64)}


def _first_of_equal(s: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The order by anchor, content and place, and which rows of it are the first of their content.

    Equal documents share their places; a place that comes again is left out.
    """
    order = np.lexsort((s["start"], s["version"], s["id"], s["content"], s["key"]))

    def changes(*fields: str) -> np.ndarray:
        changed = np.ones(len(order), bool)
        changed[1:] = np.any([s[f][order[1:]] != s[f][order[:-1]] for f in fields], axis=0)
        return changed

    first = changes("key", "content")
    new = first | changes("id", "version", "start")
    return order[new], first[new]


def longest_previous_factors(shared: np.ndarray, place: np.ndarray, least: int) -> np.ndarray:
    """For suffixes in suffix order: how many bytes each has in common with one that starts earlier.

    ``shared[i]`` is the common prefix of suffix i and the one above, 0 for
    the first, and ``place`` where each starts in the corpus.  Equal places
    are the same suffix.  Factors shorter than ``least`` count as 0.
    """
    factors = np.zeros_like(shared)
    for step in (1, -1):
        # The nearest smaller place above, then below: pointers move on by the pointers of those they hit.
        own = place[::step]
        reach = shared.copy() if step == 1 else np.append(0, shared[:0:-1])
        nearest = np.arange(len(own)) - 1
        searching = np.flatnonzero(reach >= least)
        while len(searching):
            searching = searching[own[nearest[searching]] >= own[searching]]
            hit = nearest[searching]
            reach[searching] = np.minimum(reach[searching], reach[hit])
            nearest[searching] = nearest[hit]
            searching = searching[reach[searching] >= least]
        factors = np.maximum(factors, np.where(reach >= least, reach, 0)[::step])
    return factors


def repeated_windows(texts: np.ndarray, offsets: np.ndarray, counts: np.ndarray, length: int,
                     *origin: np.ndarray) -> np.ndarray:
    """Which suffixes of pieces of ``texts`` start with ``length`` bytes that occur earlier.

    Piece i has ``counts[i]`` suffixes from ``offsets[i]``.  ``origin`` tells
    the place of each suffix in the corpus, most significant first: pieces of
    equal documents can hold the same place several times.
    """
    suffixes = np.lib.stride_tricks.sliding_window_view(texts, length)[ranges(offsets, counts)]
    order = np.argsort(suffixes.view(f"S{length}").ravel(), kind="stable")
    ordered = suffixes[order]
    differs = ordered[1:] != ordered[:-1]
    shared = np.append(0, np.where(differs.any(axis=1), differs.argmax(axis=1), length))
    along = np.lexsort(origin[::-1])
    new = np.any([o[along[1:]] != o[along[:-1]] for o in origin], axis=0)
    place = np.zeros(len(along), np.int64)
    place[along[1:]] = np.cumsum(new)
    repeated = np.zeros(len(order), bool)
    repeated[order] = longest_previous_factors(shared, place[order], length) >= length
    return repeated


def _spans(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of intervals, given in order of their starts."""
    reach = np.maximum.accumulate(stop)
    opens = np.ones(len(start), bool)
    opens[1:] = start[1:] > reach[:-1]
    return start[opens], reach[np.append(np.flatnonzero(opens)[1:] - 1, len(start) - 1)]


def _whole_characters(data: bytes, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans without characters that they hold in part."""
    raw = np.frombuffer(data + b"\0", np.uint8)
    for _ in range(3):  # a character has at most three bytes after its first
        start = start + ((raw[start] & 0xC0) == 0x80)
        stop = stop - ((raw[stop] & 0xC0) == 0x80)
    return start, stop


def remove_repeated_strings(docs: DataFrame, length: int = 100, whole_characters: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``kept_bytes``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte is removed if some ``length``-byte string over it also starts
    earlier: in a document of smaller id, or further up in the same one.
    Matches are judged on the texts as given, as UTF-8 bytes, and never
    cross documents.  ``kept_bytes`` is what is left, ``n_spans`` the number
    of removed runs.  With ``whole_characters`` a character removed only in
    part stays, so that ``kept_bytes`` is text again.  The other columns
    stay; columns of these names are replaced.

    A null text counts as empty, a null id as the smallest.  Rows with equal
    ids and different texts follow each other in a fixed order; equal rows
    count as one document and get the same result.  ``length`` lies between
    40 and 250.
    """
    spark = docs.sparkSession
    added = ("kept_bytes", "n_bytes", "n_removed", "n_spans")
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = [c for c in docs.columns if c not in added]
    # The other columns travel as one, so that none can clash with those used here.
    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(-2 ** 63)).alias("id"), F.xxhash64(text).alias("version"),
                       F.col(text_col).alias("text"), F.struct(*[F.col(f"`{c}`") for c in own if c != text_col]).alias("row"))
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _segments_of(batch, length)
            order, first = _first_of_equal(found)
            yield from _packed(FOUND, (found["key"][order[first]] % np.uint64(buckets)).astype(np.int64), _where(found, order[first]))
            yield from _per_document(REPEATED, _where(found, order[~first], "id", "version", "start", "count"))

    found = stored(rows.withColumn("text", F.coalesce("text", F.lit(""))).drop("row")
                   .mapInArrow(find, PACKED), "segments")

    def classify(group: pa.Table) -> pa.Table:
        s = _unpacked(group)
        order, first = _first_of_equal(s)
        again = _where(s, order[~first], "id", "version", "start", "count")
        rest = order[first]
        _, same, counts = np.unique(s["key"][rest], return_inverse=True, return_counts=True)
        shared = rest[counts[same] > 1]
        unsure = _where(s, shared, "id", "version", "start", "count", "key")
        # Marks anchors with so many surroundings that single strings are dealt out instead.
        unsure["content"] = (counts[same][counts[same] > 1] > CROWDED).astype(np.uint64)
        return _table([*_per_document(REPEATED, again), *_per_document(UNSURE, unsure)])

    judged = stored(found.filter(F.col("kind") == FOUND).groupBy("target").applyInArrow(classify, PACKED), "judged-segments")

    def at_home(packs: DataFrame) -> DataFrame:
        return (packs.groupBy(F.col("document").alias("id"), F.col("edition").alias("version"))
                .agg(F.collect_list(F.struct("start", "count", "key", "content")).alias("parts")))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for part in text_batches(batch.filter(batch.column("parts").is_valid())):
                pieces = []
                for i, version, text, parts in zip(*[part.column(c) for c in ("id", "version", "text", "parts")]):
                    if (i, version) == last:  # the join puts equal documents next to each other; one speaks for all
                        continue
                    last = i, version
                    data = np.frombuffer(text.as_buffer(), np.uint8)
                    start, count, key, crowded = _joined(parts.as_py(), "start", "count", "key", "content")
                    start, count = start.astype(np.int64), count.astype(np.int64)
                    if crowded.any():
                        single = np.flatnonzero(crowded)
                        places = ranges(start[single], count[single])
                        hashes = np.concatenate([run_hashes(data[a:a + n + length - 1], length)[0]
                                                 for a, n in zip(start[single], count[single])])
                        start = np.concatenate([start[crowded == 0], places])
                        key = np.concatenate([key[crowded == 0], hashes])
                        count = np.concatenate([count[crowded == 0], np.ones(len(places), np.int64)])
                    pieces.append((np.full(len(start), i.as_py()), np.full(len(start), version.as_py()), start, count, key,
                                   data[ranges(start, count + length - 1)]))
                if not pieces:
                    continue
                i, version, start, count, key, data = (np.concatenate(p) for p in zip(*pieces))
                bucket = (key % np.uint64(buckets)).astype(np.int64)
                order, sizes = np.argsort(bucket, kind="stable"), count + length - 1
                data = data[ranges((np.cumsum(sizes) - sizes)[order], sizes[order])]
                out = _table(_packed(UNSURE, bucket, {"id": i, "version": version, "start": start, "count": count, "key": key}))
                stops = np.cumsum(np.bincount(bucket, sizes, buckets).astype(np.int64))[out["target"].to_numpy()]
                blobs = [data[a:b].tobytes() for a, b in zip(np.concatenate([[0], stops[:-1]]), stops)]
                yield from out.set_column(out.schema.get_field_index("content"), "content", pa.array(blobs, pa.binary())).to_batches()

    def decide(group: pa.Table) -> pa.Table:
        data = np.frombuffer(b"".join(group["content"].to_pylist()), np.uint8)
        s = {f: np.frombuffer(b"".join(group[f].to_pylist()), k) for f, k in FIELDS.items() if f != "content"}
        count = s["count"].astype(np.int64)
        offsets = np.cumsum(count + length - 1) - count - length + 1
        order = np.lexsort((s["start"], s["version"], s["id"], s["key"]))
        key = s["key"][order]
        edges = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
        totals = np.concatenate([[0], np.cumsum(count[order])])[edges]
        repeated, at = [], 0
        while at < len(edges) - 1:
            stop = max(at + 1, int(np.searchsorted(totals, totals[at] + WINDOWS_AT_ONCE, side="right")) - 1)
            own = order[edges[at]:edges[stop]]
            # Across anchors the corpus order does not hold, but equal strings have equal anchors.
            row, start = np.repeat(own, count[own]), ranges(s["start"][own], count[own])
            hit = repeated_windows(data, offsets[own], count[own], length, s["id"][row], s["version"][row], start)
            repeated.append((row[hit], start[hit]))
            at = stop
        row, start = (np.concatenate(p) for p in zip(*repeated))
        again = {"id": s["id"][row], "version": s["version"][row], "start": start, "count": np.ones(len(row), np.int64)}
        return _table(_per_document(REPEATED, again))

    # The texts take the same columns and join as at the end, so that they are shuffled once for both.
    decided = (rows.join(at_home(judged.filter(F.col("kind") == UNSURE)), ["id", "version"], "left").mapInArrow(fetch, PACKED)
               .groupBy("target").applyInArrow(decide, PACKED))
    again = found.filter(F.col("kind") == REPEATED).union(judged.filter(F.col("kind") == REPEATED)).union(decided)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_batches(batch):
                kept, removed, runs = [], [], []
                for value, parts in zip(part.column("text"), part.column("parts")):
                    data = value.as_buffer().to_pybytes() if value.is_valid else b""
                    start = stop = np.zeros(0, np.int64)
                    if parts.is_valid:
                        start, count = (a.astype(np.int64) for a in _joined(parts.as_py(), "start", "count"))
                        order = np.argsort(start)
                        start, stop = _spans(start[order], (start + count)[order] + length - 1)
                    if whole_characters:
                        start, stop = _whole_characters(data, start, stop)
                    kept.append(b"".join(data[a:b] for a, b in zip([0, *stop.tolist()], [*start.tolist(), len(data)])))
                    removed.append(len(data) - len(kept[-1]))
                    runs.append(len(start))
                sizes = pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64())
                yield pa.record_batch([part.column("row"), part.column("text"), pa.array(kept, pa.binary()), sizes,
                                       pa.array(removed, pa.int64()), pa.array(runs, pa.int64())], ["row", "text", *added])

    schema = rows.select("row", "text").limit(0).withColumns(
        {"kept_bytes": F.lit(b""), **{c: F.lit(0).cast("bigint") for c in added[1:]}}).schema
    result = rows.join(at_home(again), ["id", "version"], "left").mapInArrow(cut, schema)
    return result.select(*[(F.col("text") if c == text_col else F.col("row")[c]).alias(c) for c in own], *added)
