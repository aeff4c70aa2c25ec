"""Order-preserving packing of documents into fixed-length training sequences.

Each task walks over its documents in order and cuts their joined token
stream into windows of at most the sequence length.  Windows end at the
ends of documents or sentences, chosen by dynamic programming: the cost of
a window is its padding plus a penalty where it cuts a document.  As the
padding is linear in the two ends of a window, the best start for an end is
the minimum over a sliding range, kept in a monotone queue, so the time is
linear in the number of possible cuts.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.chunks import TextEncoder, text_batches

SENTENCE_END = r"[.!?][\"')\]]*\s*$|\n"
#: Padding tokens that a cut may cost: between sentences of a document, and inside a sentence.
SENTENCE_PENALTY, INNER_PENALTY = 16, 128


def choose_cuts(ends: np.ndarray, penalties: np.ndarray, length: int) -> np.ndarray:
    """Window ends, as indexes into the possible cuts ``ends`` (ascending, gaps of at most ``length``).

    Minimises the sum of ``length - size`` over the windows but the last,
    which may be continued, plus the penalties of the chosen cuts.
    """
    places, extra = [0, *ends.tolist()], [0, *penalties.tolist()]
    last = len(places) - 1
    came = [0] * (last + 1)
    queue = deque([(0, 0, 0)])  # (cost up to a cut plus its place, place, index), both ascending
    for j in range(1, last + 1):
        place = places[j]
        while queue[0][1] < place - length:
            queue.popleft()
        best, _, came[j] = queue[0]
        if j == last:
            # No padding is counted here, so take the cheapest start in reach.
            came[j] = min(queue, key=lambda q: q[0] - q[1])[2]
            break
        value = best + length + extra[j]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, place, j))
    chosen = []
    while last:
        chosen.append(last - 1)
        last = came[last]
    return np.array(chosen[::-1], np.int64)


def _with_inner_cuts(ends: np.ndarray, penalties: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Add cuts inside sentences longer than a window, an eighth of a window apart."""
    gaps = np.diff(ends, prepend=0)
    step = max(1, length // 8)
    more = [np.arange(ends[i] - gaps[i] + step, ends[i], step) for i in np.flatnonzero(gaps > length)]
    if not more:
        return ends, penalties
    inner = np.concatenate(more)
    order = np.argsort(np.concatenate([ends, inner]), kind="stable")
    return np.concatenate([ends, inner])[order], np.concatenate([penalties, np.full(len(inner), INNER_PENALTY)])[order]


class _Stream:
    """The documents of one task; what the last window holds waits for the documents after it."""

    def __init__(self, length: int, number: int):
        self.length, self.number = length, number
        self.ids = np.zeros(0, "<u4")
        self.names: list = []
        self.starts = np.zeros(0, np.int64)  # place of each document's first token; below 0 if it was cut
        self.ends = np.zeros(0, np.int64)
        self.cuts = np.zeros(0, np.int64)

    def add(self, names: list, ids: np.ndarray, ends: np.ndarray, sentences: np.ndarray) -> dict:
        held = len(self.ids)
        self.ids = np.concatenate([self.ids, ids]).astype("<u4")
        self.names = self.names + names
        self.starts = np.concatenate([self.starts, held + np.concatenate([[0], ends[:-1]])])
        self.ends = np.concatenate([self.ends, held + ends])
        self.cuts = np.concatenate([self.cuts, held + sentences])
        places = np.union1d(self.cuts, self.ends)
        penalties = np.where(np.isin(places, self.ends), 0, SENTENCE_PENALTY)
        places, penalties = _with_inner_cuts(places, penalties, self.length)
        return self._take(places[choose_cuts(places, penalties, self.length)[:-1]])

    def rest(self) -> dict:
        return self._take(np.array([len(self.ids)] if len(self.ids) else [], np.int64))

    def _take(self, windows: np.ndarray) -> dict:
        stop = int(windows[-1]) if len(windows) else 0
        edges = np.unique(np.concatenate([[0], windows, self.ends[self.ends < stop]])).astype(np.int64)
        begin, end = edges[:-1], edges[1:]
        document = np.searchsorted(self.ends, begin, side="right")
        window = np.searchsorted(windows, begin, side="right")
        opened = np.concatenate([[0], windows])[window]
        raw = memoryview(self.ids).cast("B")
        out = {"id": [self.names[i] for i in document], "start": begin - self.starts[document], "length": end - begin,
               "ids_crc32": np.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(begin.tolist(), end.tolist())], np.int64),
               "doc_tokens": (self.ends - self.starts)[document], "sequence_id": self.number + window, "offset": begin - opened}
        self.number += len(windows)
        kept = int(np.searchsorted(self.ends, stop, side="right"))
        self.ids, self.names, self.cuts = self.ids[stop:], self.names[kept:], self.cuts[self.cuts > stop] - stop
        self.starts, self.ends = self.starts[kept:] - stop, self.ends[kept:] - stop
        return out


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of documents that make up each training sequence of at most ``length`` tokens.

    A document is its token ids by the ``tokenizers`` library, without added
    tokens, then ``end_id``.  Columns: the id, ``start`` (the document's ids
    before the piece), ``length``, ``ids_crc32`` (of the piece's ids as
    little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence.  Every id lies in exactly one piece, and
    documents keep the order in which the table holds them.

    A null text is an empty document of one id.  Repeated rows and ids are
    packed as separate documents.  Only the last sequence of a task is short
    of documents to fill it with.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_path)
        stream, id_type = _Stream(length, TaskContext.get().partitionId() << 33), None
        for batch in batches:
            id_type = batch.column("id").type
            for part in text_batches(batch):
                ids, ends, cut, chunk_ends = encoder(part.column("text"))
                closes = pc.match_substring_regex(cut.words, SENTENCE_END).to_numpy(zero_copy_only=False)[cut.codes]
                document = np.repeat(np.arange(len(ends)), np.diff(cut.offsets))
                sentences = (chunk_ends + document)[closes]
                out = stream.add(part.column("id").to_pylist(), np.insert(ids, ends, end_id),
                                 ends + np.arange(1, len(ends) + 1), sentences[sentences > 0])
                yield pa.record_batch(out | {"id": pa.array(out["id"], id_type)})
        if id_type is not None:
            out = stream.rest()
            yield pa.record_batch(out | {"id": pa.array(out["id"], id_type)})

    return rows.mapInArrow(pack, f"id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                                 "sequence_id bigint, offset bigint").withColumnRenamed("id", id_col)
