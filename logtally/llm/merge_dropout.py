"""Varied subword segmentations that decode to the same text.

Byte-pair merges of a SentencePiece vocabulary are taken from an agenda,
best piece first.  A hash decides for each candidate merge whether it is
skipped.  It is keyed with a seed, the document and the place of the word, so
that a word falls apart in different ways wherever it occurs, and the same
seed gives the same segmentation on every run and after every retry.  The
short words of a batch take their merges side by side in numpy, and
occurrences of a word share the work as long as they skip the same merges.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.anchors import mixed
from logtally.llm.chunks import Chunked, cut_before, ranges, text_batches, text_bytes

SPACE = "▁"
# Words are merged side by side in tables of these widths; longer ones go one by one.
WIDTHS = (6, 10, 16, 32)
NO_MERGE = np.iinfo(np.int32).max
# Factors of the hash that decides which merges are skipped.
PLACE, START, MIX = 0x27D4EB2F, 0x165667B1, 0x9E3779B97F4A7C15
ALL_BITS = 2 ** 64 - 1


class MergeAgenda:
    """Encoding and decoding with a SentencePiece byte-pair model with byte fallback."""

    def __init__(self, model_path: str, dropout: float):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        size = model.get_piece_size()
        ordinary = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {model.id_to_piece(i): i for i in ordinary}
        # Earlier merges have higher scores; equal scores keep the order of ids.
        best_first = sorted(ordinary, key=lambda i: (-model.get_score(i), i))
        self.order = {model.id_to_piece(i): place for place, i in enumerate(best_first)}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        texts = [b""] * size
        for piece, i in self.ids.items():
            texts[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            texts[i] = bytes([value])
        self.text_sizes = np.array([len(t) for t in texts])
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes
        self.texts = np.frombuffer(b"".join(texts), np.uint8)
        self.limit = int(dropout * 2 ** 32)
        self.places = np.full(size, NO_MERGE, np.int32)
        self.places[best_first] = np.arange(len(best_first))
        self.at_place = np.array(best_first, np.int32)
        # A character outside the vocabulary gets a number above all ids; it merges with nothing.
        self.outside = size
        self.characters = np.arange(size, size + 0x110000, dtype=np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        self.characters[ord(" ")], self.characters[ord(SPACE)] = self.characters[ord(SPACE)], size + ord(SPACE)
        merges = sorted((self.ids[piece[:cut]] << 32 | self.ids[piece[cut:]], i) for piece, i in self.ids.items()
                        for cut in range(1, len(piece)) if piece[:cut] in self.ids and piece[cut:] in self.ids)
        # Characters that stand side by side in some piece; between all others a text can be cut.
        self.beside = np.unique([ord(a) << 21 | ord(b) for piece in self.ids for a, b in zip(piece, piece[1:])]).astype(np.int64)
        self.pairs = np.array([pair for pair, _ in merges] + [1 << 62], np.int64)
        self.merged = np.array([i for _, i in merges] + [0], np.int32)

    def cut(self, texts: pa.Array) -> Chunked:
        """Words with the spaces before them, a word mark before each text counted in; no merge crosses a cut.

        Long words, as in scripts without spaces, are cut further wherever
        no piece holds the two characters side by side.
        """
        data, offsets = text_bytes(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")))
        space = data == 0x20
        words = cut_before(data, offsets, space & ~np.concatenate([[False], space[:-1]]))
        long = np.flatnonzero(pc.greater(pc.utf8_length(words.words), WIDTHS[-1]).to_numpy(zero_copy_only=False))
        if not len(long):
            return words
        lengths = pc.utf8_length(words.words.take(pa.array(long))).to_numpy()
        text = "".join(words.words.take(pa.array(long)).to_pylist())
        characters = np.frombuffer(text.replace(SPACE, "\0").replace(" ", SPACE).encode("utf-32-le"), np.uint32).astype(np.int64)
        apart = np.ones(len(characters), bool)
        apart[1:] = ~np.isin(characters[:-1] << 21 | characters[1:], self.beside)
        apart[np.cumsum(lengths) - lengths] = True
        starts = np.flatnonzero(apart)
        parts = pa.array([text[a:b] for a, b in zip(starts, [*starts[1:], len(text)])]).dictionary_encode()
        # Each word has one code of its own, or those of its parts.
        counts = np.ones(len(words.words), np.int64)
        edges = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]))
        counts[long] = np.diff(edges)
        codes = np.repeat(np.arange(len(counts)), counts)
        codes[ranges((np.cumsum(counts) - counts)[long], counts[long])] = len(counts) + parts.indices.to_numpy()
        sizes = counts[words.codes]
        codes = codes[ranges((np.cumsum(counts) - counts)[words.codes], sizes)]
        return Chunked(codes, np.concatenate([[0], np.cumsum(sizes)])[words.offsets],
                       pa.concat_arrays([words.words, parts.dictionary]))

    def segment(self, text: str, key: int = 0) -> list[int]:
        """The ids of ``text``; spaces become word marks, and a word mark in the text goes by its bytes.

        ``key``, a number of 64 bits, decides which merges are skipped.
        """
        parts: list[str | None] = [SPACE if c == " " else c if c != SPACE else "\0" + c for c in text]
        order, limit, count = self.order, self.limit, len(parts)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        agenda = [(order[pair], i, pair) for i, pair in enumerate(map(str.__add__, parts, parts[1:])) if pair in order]
        heapify(agenda)
        while agenda:
            place, i, pair = heappop(agenda)
            j = after[i]
            if parts[i] is None or j >= count or parts[i] + parts[j] != pair:
                continue
            drawn = (key ^ place * PLACE ^ i * START) * MIX & ALL_BITS
            if (drawn ^ drawn >> 32) * MIX >> 32 & 0xFFFFFFFF < limit:
                continue
            parts[i], parts[j] = pair, None
            after[i] = k = after[j]
            if k < count:
                before[k] = i
                if (joined := pair + parts[k]) in order:
                    heappush(agenda, (order[joined], i, joined))
            h = before[i]
            if h >= 0 and (joined := parts[h] + pair) in order:
                heappush(agenda, (order[joined], h, joined))
        out: list[int] = []
        for part in parts:
            if part is not None:
                if part in self.ids:
                    out.append(self.ids[part])
                else:
                    out.extend(self.bytes[b] for b in part.removeprefix("\0" if part != "\0" else "").encode())
        return out

    def _candidates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of the merge of each ``left`` and ``right``; ``NO_MERGE`` if there is none."""
        pairs = left.astype(np.int64) << 32 | right
        row = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[row] == pairs, self.places[self.merged[row]], NO_MERGE)

    def _skips(self, keys: np.ndarray, places: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Whether each key skips the merge of this place that starts at this character."""
        drawn = keys ^ places.astype(np.uint64) * np.uint64(PLACE) ^ starts.astype(np.uint64) * np.uint64(START)
        drawn *= np.uint64(MIX)
        drawn ^= drawn >> np.uint64(32)
        drawn *= np.uint64(MIX)
        return drawn >> np.uint64(32) < np.uint64(self.limit)

    def segment_words(self, words: list[str], which: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(ids, sizes, taken)``: distinct segmentations in a row, how many ids each has, and which one each occurrence takes.

        Occurrence i is of ``words[which[i]]`` and gets what :meth:`segment`
        gives with ``keys[i]``.  Long words go through :meth:`segment`.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        parts = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        kind = np.searchsorted(WIDTHS, lengths)
        kinds = kind[which]
        taken, tables, total = np.zeros(len(which), np.int64), [np.zeros((0, 1), np.int32)], 0
        for k, width in enumerate(WIDTHS):
            rows, own = np.flatnonzero(kind == k), np.flatnonzero(kinds == k)
            if not len(own):
                continue
            columns = np.arange(width)
            inside = columns < lengths[rows, None]
            table = np.full(inside.shape, -1, np.int32)
            table[inside] = parts[(starts[rows, None] + columns)[inside]]
            for at, leaf, done in self._merge_side_by_side(table, np.searchsorted(rows, which[own]), keys[own]):
                taken[own[at]] = total + leaf
                tables.append(done)
                total += len(done)
        for i in np.flatnonzero(kinds == len(WIDTHS)).tolist():
            taken[i] = total
            tables.append(np.array([self.segment(words[which[i]], int(keys[i]))], np.int32))
            total += 1
        sizes = np.concatenate([(t >= 0).sum(axis=1) for t in tables])
        ids = np.concatenate([t[t >= 0] for t in tables]).astype(np.int64)
        return *self._with_bytes(ids, sizes), taken

    def _with_bytes(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``ids`` with each character outside the vocabulary replaced by the ids of its bytes."""
        outside = np.flatnonzero(ids >= self.outside)
        if not len(outside):
            return ids, sizes
        characters, which = np.unique(ids[outside] - self.outside, return_inverse=True)
        encoded = [[self.bytes[b] for b in chr(c).encode()] for c in characters.tolist()]
        counts = np.ones(len(ids), np.int64)
        counts[outside] = np.array([len(e) for e in encoded])[which]
        out = np.repeat(ids, counts)
        out[out >= self.outside] = [i for c in which.tolist() for i in encoded[c]]
        ends = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum(sizes)])]
        return out, np.diff(ends)

    def _merge_side_by_side(self, parts: np.ndarray, row: np.ndarray,
                            keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Merge the ``parts`` of one word per row until none can be merged.

        ``row`` tells the word of each occurrence.  In each round an
        occurrence takes or skips the first merge of its agenda; those that
        did the same so far share a row.  Gives finished occurrences, their
        rows, and the parts of these.
        """
        columns = np.arange(parts.shape[1])
        starts = np.broadcast_to(columns.astype(np.int32), parts.shape)
        places = self._candidates(parts[:, :-1], parts[:, 1:])
        here = np.arange(len(row))
        while len(here):
            best = places.argmin(axis=1)
            found = places[np.arange(len(parts)), best]
            ended = found == NO_MERGE
            done = ended[row]
            yield here[done], (np.cumsum(ended) - 1)[row[done]], parts[ended]
            here, row, keys = here[~done], row[~done], keys[~done]
            branch = 2 * row + self._skips(keys, found[row], starts[row, best[row]])
            there = np.zeros(2 * len(parts), bool)
            there[branch] = True
            row = (np.cumsum(there) - 1)[branch]
            origin, skipped = np.divmod(np.flatnonzero(there), 2)
            parts, starts, places, best, found = (a[origin] for a in (parts, starts, places, best, found))
            skips, merges = np.flatnonzero(skipped), np.flatnonzero(skipped == 0)
            places[skips, best[skips]] = NO_MERGE
            # The right part of each merge leaves its row, and the merge its agenda.
            at = best[merges]
            parts[merges, at] = self.at_place[found[merges]]
            for table, gone, filling in ((parts, at + 1, -1), (starts, at + 1, 0), (places, at, NO_MERGE)):
                old = table[merges]
                moved = np.full_like(old, filling)
                moved[:, :-1] = np.where(columns[:old.shape[1] - 1] >= gone[:, None], old[:, 1:], old[:, :-1])
                table[merges] = moved
            for side in (at - 1, at):
                near = (side >= 0) & (side < places.shape[1])
                r, c = merges[near], side[near]
                places[r, c] = self._candidates(parts[r, c], parts[r, c + 1])

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that ``ids`` stand for, and how many each gives."""
        sizes = self.text_sizes[ids]
        return self.texts[ranges(self.text_starts[ids], sizes)], sizes


def segment_documents(docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 1,
                      keep_ids: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, ids_crc32, restored[, ids])`` for each row of ``docs``.

    ``ids`` are the document's token ids, with a word mark before the text
    as the vocabulary expects; at ``dropout`` 0 they equal the library's.
    ``restored`` tells whether the ids decode to exactly the text.  The
    checksum covers the ids as little-endian unsigned 32-bit integers.  Every
    occurrence of a word skips merges of its own, which follow from the seed,
    the document and the word's place in it.  A null or empty text has no
    ids; repeated rows get the same ids.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed))
    rows = docs.select(F.col(id_col).alias("id"), key.alias("key"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        agenda = MergeAgenda(model_path, dropout)
        for batch in batches:
            for part in text_batches(batch):
                texts = pc.fill_null(part.column("text"), "")
                of_text = part.column("key").to_numpy().view(np.uint64)
                cut = agenda.cut(texts)
                lengths = np.diff(cut.offsets)
                keys = mixed(np.repeat(of_text, lengths) + ranges(np.zeros(len(lengths), np.int64), lengths).astype(np.uint64))
                flat, sizes, taken = agenda.segment_words(cut.words.to_pylist(), cut.codes, keys)
                ids = flat[ranges((np.cumsum(sizes) - sizes)[taken], sizes[taken])]
                counts = np.diff(np.concatenate([[0], np.cumsum(sizes[taken])])[cut.offsets])
                raw, byte_counts = agenda.decode(ids)
                stops = np.concatenate([[0], np.cumsum(byte_counts)])[np.concatenate([[0], np.cumsum(counts)])]
                decoded, packed = memoryview(raw), memoryview(ids.astype("<u4")).cast("B")
                edges = 4 * np.concatenate([[0], np.cumsum(counts)])
                columns = {
                    "id": part.column("id"), "n_tokens": counts,
                    "ids_crc32": np.array([zlib.crc32(packed[a:b]) for a, b in zip(edges[:-1], edges[1:])], np.int64),
                    "restored": [bytes(decoded[a + 1:b]) == t.as_buffer().to_pybytes() if b > a else not t.as_buffer().size
                                 for a, b, t in zip(stops[:-1], stops[1:], texts)]}
                if keep_ids:
                    columns["ids"] = pa.ListArray.from_arrays((edges // 4).astype(np.int32), ids.astype(np.int32))
                yield pa.record_batch(columns)

    schema = f"id {kind}, n_tokens bigint, ids_crc32 bigint, restored boolean" + ", ids array<int>" * keep_ids
    return rows.mapInArrow(segment, schema).withColumnRenamed("id", id_col)


def decode_documents(segmented: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``segmented`` with the text that the ids of :func:`segment_documents` stand for; null ids give a null text.

    A column named like ``text_col`` is replaced; all others stay as they are.
    """
    @F.arrow_udf("binary")
    def texts(ids: pa.Array) -> pa.Array:
        raw, counts = MergeAgenda(model_path, 0.0).decode(ids.flatten().to_numpy())
        stops = np.concatenate([[0], np.cumsum(counts)])[np.cumsum(np.concatenate([[0], pc.fill_null(pc.list_value_length(ids), 0)]))]
        data = memoryview(raw)
        # The first byte is the word mark before the text.
        return pa.array([bytes(data[a + 1:b]) if there else None for a, b, there in zip(stops[:-1], stops[1:], ids.is_valid().to_pylist())],
                        pa.binary())

    return segmented.withColumn(text_col, texts(F.col(ids_col)).cast("string"))
