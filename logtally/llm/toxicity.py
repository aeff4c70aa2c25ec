"""Toxicity scores of documents by a recurrent network over overlapping windows.

Each word enters the network with what a labelled sample says about the
word itself and about its character runs, so that unseen spellings of known
words still count.  The network reads windows of words that overlap by half,
over the whole text; the highest windows and their number give the
document's score.

The sample is the only bounded part: at most ``sample_rows`` labelled
documents of each class are brought to the driver to train on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.chunks import ranges, text_batches
from logtally.llm.gated_network import new_network, train, window_logits

WINDOW, STRIDE = 32, 16
GRAM_BITS = 18
EXCERPTS = 8
MARKS = ".,;:!?\"'()[]{}<>*_-"


@dataclass
class _Words:
    """Texts as codes into distinct words, with the words' hashes and character runs."""

    codes: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    grams: np.ndarray
    gram_starts: np.ndarray


def _read(texts: pa.Array) -> _Words:
    lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.fill_null(texts, "")))
    offsets = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    words = pc.utf8_trim(pc.utf8_lower(coded.dictionary), characters=MARKS)
    framed = pc.binary_join_element_wise(" ", words, "  ", "")
    raw = np.frombuffer(framed.buffers()[2], np.uint8).astype(np.uint32)
    edges = np.frombuffer(framed.buffers()[1], np.int32)[framed.offset:framed.offset + len(framed) + 1].astype(np.int64)
    runs = raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24
    runs = (runs * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)
    starts, counts = edges[:-1], np.maximum(np.diff(edges) - 3, 1)
    grams = runs[np.minimum(ranges(starts, counts), max(len(runs) - 1, 0))] if len(runs) else np.zeros(len(words), np.uint32)
    return _Words(coded.indices.to_numpy(), offsets - offsets[0],
                  pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False), grams, np.cumsum(counts) - counts)


def _features(words: _Words, table: np.ndarray, values: np.ndarray, gram_values: np.ndarray) -> np.ndarray:
    place = np.minimum(np.searchsorted(table, words.hashes), len(table) - 1)
    own = np.where(table[place] == words.hashes, values[place], 0)
    grams = gram_values[words.grams]
    sizes = np.diff(np.append(words.gram_starts, len(grams)))
    return np.stack([own, np.maximum.reduceat(grams, words.gram_starts), np.add.reduceat(grams, words.gram_starts) / sizes,
                     np.minimum.reduceat(grams, words.gram_starts)], axis=1).astype(np.float32) / 3


def _windows(words: _Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(codes, there, document)`` of all overlapping windows; a text has at least one."""
    sizes = np.diff(words.offsets)
    counts = np.maximum(1, -(-(sizes - WINDOW) // STRIDE) + 1)
    document = np.repeat(np.arange(len(sizes)), counts)
    starts = ranges(np.zeros(len(sizes), np.int64), counts) * STRIDE
    places = starts[:, None] + np.arange(WINDOW)
    there = places < sizes[document][:, None]
    return words.codes[np.minimum(places + words.offsets[document][:, None], len(words.codes) - 1)], there, document


def _summary(logits: np.ndarray, document: np.ndarray, count: int) -> np.ndarray:
    """Of each document: the highest window, the second highest that does not overlap it much, and the number of windows."""
    order = np.lexsort((-logits, document))
    first = np.searchsorted(document[order], np.arange(count))
    sizes = np.bincount(document, minlength=count)
    best = logits[order[first]]
    third = logits[order[first + np.minimum(2, sizes - 1)]]
    return np.stack([best, np.where(sizes > 2, third, best), np.log(sizes), np.ones(count)], axis=1).astype(np.float64)


def _odds(toxic: np.ndarray, clean: np.ndarray, toxic_total: int, clean_total: int) -> np.ndarray:
    return np.log((toxic + 0.5) / (toxic_total + 1)) - np.log((clean + 0.5) / (clean_total + 1))


def fit(texts: list[str | None], labels: np.ndarray) -> dict:
    """A model from labelled texts.

    A word's value is its log odds between the classes over documents.  For
    training, each document's own share is taken out of the counts, as a new
    text has none in them.
    """
    labels = np.asarray(labels, bool)
    words = _read(pa.array(texts, pa.string()))
    document = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    pairs = np.unique(document * len(words.hashes) + words.codes)
    in_doc, code = np.divmod(pairs, len(words.hashes))
    table, name = np.unique(words.hashes, return_inverse=True)
    pairs = np.unique(in_doc * len(table) + name[code])
    counts = [np.bincount(pairs[labels[pairs // len(table)] == c] % len(table), minlength=len(table)) for c in (True, False)]
    gram_sizes = np.diff(np.append(words.gram_starts, len(words.grams)))
    gram_pairs = np.unique((np.repeat(in_doc, gram_sizes[code]) << GRAM_BITS) | words.grams[ranges(words.gram_starts[code], gram_sizes[code])])
    gram_counts = [np.bincount(gram_pairs[labels[gram_pairs >> GRAM_BITS] == c] & ((1 << GRAM_BITS) - 1), minlength=1 << GRAM_BITS)
                   for c in (True, False)]
    totals = [int(labels.sum()), int((~labels).sum())]

    codes, there, window_of = _windows(words)
    tables = []
    for own in (1, 0):  # features as seen from a clean and from a toxic document
        less = [1 - own, own]
        sides = [[np.maximum(c - w, 0) for c, w in zip(pair, less)] for pair in (counts, gram_counts)]
        tables.append(_features(words, table, *[_odds(*s, *[max(t - w, 0) for t, w in zip(totals, less)]) for s in sides]))
    features = np.concatenate(tables)
    codes = codes + np.where(labels[window_of], len(words.hashes), 0)[:, None]
    # Train on each document's most telling windows, and on some others.
    telling = np.where(there, np.maximum(features[codes, 0], 0), 0).sum(axis=1)
    order = np.lexsort((-telling, window_of))
    rank = np.arange(len(order)) - np.searchsorted(window_of[order], window_of[order])
    chosen = order[(rank < 1) | (~labels[window_of[order]] & ((rank < 3) | (rank % 40 == 0)))]
    target = labels[window_of[chosen]].astype(float)
    weights = np.where(target == 1, (target == 0).sum() / max(1, target.sum()), 1.0) ** 0.5
    net = train(new_network(features.shape[1]), features[codes[chosen]].astype(np.float64), there[chosen], target, weights)
    net = {k: v.astype(np.float32) for k, v in net.items()}

    # Logistic regression from the windows' logits to the document.
    summary = _summary(window_logits(net, features, codes, there), window_of, len(texts))
    scale = np.zeros(summary.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(summary @ scale, -30, 30)))
        hessian = (summary * (p * (1 - p))[:, None]).T @ summary + 0.1 * np.eye(len(scale))
        scale -= np.linalg.solve(hessian, summary.T @ (p - labels) + 0.1 * scale)
    seen = counts[0] + counts[1] > 1
    seen[0] = True
    return {"net": net, "scale": scale, "table": table[seen], "values": _odds(*counts, *totals)[seen].astype(np.float32),
            "grams": _odds(*gram_counts, *totals).astype(np.float32)}


def score_texts(model: dict, texts: pa.Array) -> np.ndarray:
    """The chance that each text is toxic; 0 for a text without words, and for all by an empty model."""
    if not model:
        return np.zeros(len(texts))
    words = _read(texts)
    features = _features(words, model["table"], model["values"], model["grams"])
    codes, there, document = _windows(words)
    summary = _summary(window_logits(model["net"], features, codes, there), document, len(texts))
    empty = pc.equal(pc.utf8_trim_whitespace(pc.fill_null(texts, "")), "").to_numpy(zero_copy_only=False)
    return np.where(empty, 0.0, 1 / (1 + np.exp(-np.clip(summary @ model["scale"], -30, 30))))


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, sample_rows: int = 1000,
                   sample_chars: int = 8_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> dict:
    """Fit a model on labelled documents.

    At most ``sample_rows`` documents of each class train it, chosen by a
    hash of their id among those for which ``usable``, a condition on the
    labels table, holds.  A text of more than ``sample_chars`` characters
    enters with that many, as excerpts spread evenly over all of it.  Null
    labels are left out; a document with several labels is toxic if one says
    so.  Without both toxic and clean documents nothing can be learned, and
    the model scores every text 0.
    """
    known = labels.filter(F.col(label_col).isNotNull() & (F.lit(True) if usable is None else usable))
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    text, piece = F.col(text_col), sample_chars // EXCERPTS
    spread = [F.substr(text, F.floor((F.length(text) - piece) * k / (EXCERPTS - 1)).cast("int") + 1, F.lit(piece)) for k in range(EXCERPTS)]
    texts = docs.select(F.col(id_col).alias("id"), F.when(F.length(text) <= sample_chars, text).otherwise(F.concat_ws(" ", *spread)).alias("text"))
    texts = texts.filter(F.trim("text") != "")
    rows = []
    for label in (1, 0):
        # Some ids have no text, so twice as many are looked up.
        picked = known.filter(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(2 * sample_rows)
        rows.append(texts.join(F.broadcast(picked), "id").orderBy(F.xxhash64("id"), "id").limit(sample_rows)
                    .select("text", "label").toPandas())
    sample = pd.concat(rows)
    if sample["label"].nunique() < 2:
        return {}
    return fit(sample["text"].tolist(), sample["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``toxicity`` (0 to 1) and ``is_toxic`` (0.5 or more), from whole texts.

    Only the text enters the score.  A null text or one without words scores
    0.  Columns of these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("toxicity", "is_toxic")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_batches(batch, text_col, 2_000_000):
                scores = score_texts(shared.value, part.column(text_col))
                yield pa.record_batch([*part.columns, pa.array(scores), pa.array(scores >= 0.5)],
                                      [*part.schema.names, "toxicity", "is_toxic"])

    rows = docs.select(*[F.col(f"`{c}`") for c in kept])
    schema = rows.limit(0).withColumns({"toxicity": F.lit(0.0), "is_toxic": F.lit(False)}).schema
    return rows.mapInArrow(score, schema)
