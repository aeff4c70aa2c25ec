"""Dictionary-coded text chunks: the shared first step of the tokenizing operators.

Tokenizing every occurrence of every word again is what makes tokenizing a
corpus slow.  A text is therefore cut at white space, each batch's distinct
chunks are encoded once, and the documents' token ids are put together from
the chunks' ids with numpy.  The cuts lie only where the tokenizers cut as
well, so the ids equal those of the whole text; a text that holds a special
string, which changes how the space around it is read, is encoded whole.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 8_000_000
# Chunks kept between batches, and the longest of them in characters: a few tens of megabytes at most.
CACHED_CHUNKS, LONGEST_CACHED = 300_000, 48
# UTF-8 of the white space beyond ASCII, by its first bytes and the last ones that may follow.
WIDE_SPACES = [("\xc2", "\x85\xa0"), ("\xe1\x9a", "\x80"), ("\xe2\x80", "\x80\x81\x82\x83\x84\x85\x86\x87\x88\x89\x8a\xa8\xa9\xaf"),
               ("\xe2\x81", "\x9f"), ("\xe3\x80", "\x80")]


def text_batches(batch: pa.RecordBatch, column: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` of about ``limit`` bytes of text each, so memory does not follow row counts."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` for each pair."""
    total = int(lengths.sum())
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return np.arange(total, dtype=np.int64) + shift


@dataclass
class Chunked:
    """Texts as codes into ``words``; text i has the codes ``offsets[i]:offsets[i + 1]``."""

    codes: np.ndarray
    offsets: np.ndarray
    words: pa.Array


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each starts and the last ends; a null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def cut_before(data: np.ndarray, offsets: np.ndarray, places: np.ndarray) -> Chunked:
    """Chunks of the texts in ``data``, each of which starts where a text does or where ``places`` is true."""
    places[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(places)
    edges = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
    coded = pa.Array.from_buffers(pa.string(), len(starts), [None, edges, pa.py_buffer(data)]).dictionary_encode()
    return Chunked(coded.indices.to_numpy(), np.searchsorted(starts, offsets), coded.dictionary)


def _white(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to white space, and which are the first of their character."""
    white = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    first = (data & 0xC0) != 0x80
    for lead, last in WIDE_SPACES:
        lead = lead.encode("latin-1")
        at = np.flatnonzero(data[:max(0, len(data) - len(lead))] == lead[0])
        for k, byte in enumerate(lead[1:], 1):
            at = at[data[at + k] == byte]
        at = at[np.isin(data[at + len(lead)], list(last.encode("latin-1")))]
        for k in range(len(lead) + 1):
            white[at + k] = True
    return white, first


def chunked(texts: pa.Array, keep_space: bool, whole: np.ndarray) -> Chunked:
    """Cut ``texts`` at white space, but for those that are ``whole``.

    Without ``keep_space`` a chunk is a word and the white space after it.
    Otherwise the tokenizer joins a word with one space before it and takes
    all other white space before that as a token run of its own; so does
    this, with the last white character before a word apart if it is none.
    """
    data, offsets = text_bytes(texts)
    white, first = _white(data)
    before = np.concatenate([[False], white[:-1]])
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    if not keep_space:
        places = before & ~white
    else:
        places = white & ~before
        words = np.flatnonzero(before & ~white)  # where a word follows white space in its text
        last = words - 1
        while (inside := ~first[last]).any():
            last = last - inside
        places[last] = True
        places[words[data[last] != 0x20]] = True
    places[np.repeat(whole, np.diff(offsets))] = False
    return cut_before(data, offsets, places)


class ChunkIds:
    """Token ids of chunks, each distinct chunk encoded once and kept for the next batch.

    ``encode`` takes a list of texts and returns their ids in a row and the
    number of ids of each.  At most ``CACHED_CHUNKS`` chunks of at most
    ``LONGEST_CACHED`` characters are kept; others are encoded again when met.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def table(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(ids, starts, lengths)``: chunk i has ``ids[starts[i]:starts[i] + lengths[i]]``."""
        words = chunks.to_pylist()
        known = self.known.get
        rows = np.fromiter((known(w, -1) for w in words), np.int64, len(words))
        missing = np.flatnonzero(rows < 0)
        new = [words[i] for i in missing]
        ids, lengths = self.encode(new)
        ends = np.cumsum(lengths)
        starts = np.concatenate([self.starts, len(self.ids) + ends - lengths])
        sizes = np.concatenate([self.sizes, lengths])
        rows[missing] = len(self.starts) + np.arange(len(missing))
        all_ids = np.concatenate([self.ids, ids])
        kept = np.flatnonzero(np.fromiter(map(len, new), np.int64, len(new)) <= LONGEST_CACHED)[:CACHED_CHUNKS - len(self.starts)]
        if len(kept):
            self.known.update(zip([new[i] for i in kept], range(len(self.starts), len(self.starts) + len(kept))))
            held = ids[ranges((ends - lengths)[kept], lengths[kept])]
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths[kept]) - lengths[kept]])
            self.sizes = np.concatenate([self.sizes, lengths[kept]])
            self.ids = np.concatenate([self.ids, held])
        return all_ids, starts[rows], sizes[rows]


def byte_characters() -> dict[str, int]:
    """The printable character by which byte-level vocabularies write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class VocabularyEncoder:
    """Encodes many short texts with a byte-pair vocabulary file of the ``tokenizers`` library.

    The library spends most of its time on the offsets of each text, which
    are not needed here.  Ordinary chunks are therefore joined into one long
    text and merged in a single call of ``tiktoken`` with the file's own
    vocabulary; the token lengths tell where each chunk ends.  Chunks that
    the joined form could treat otherwise (special strings, unusual white
    space or letters) go through the library itself.  Both give the same ids.

    Two kinds of file are known: byte-level tokens that hold their leading
    space, and lower-cased words whose last token carries an end mark.
    """

    SPACED = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    PRETOKEN = r"('s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+)"
    END = "\0"

    def __init__(self, path: str):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_padding()
        self.library.no_truncation()
        steps = json.loads(self.library.to_str())
        self.special = [t["content"] for t in steps["added_tokens"]]
        suffix = steps["model"].get("end_of_word_suffix") or ""
        self.keep_space = not suffix
        to_byte = byte_characters()
        ranks: dict[bytes, int] = {}
        for token, number in steps["model"]["vocab"].items():
            if token not in self.special:
                ended = bool(suffix) and token.endswith(suffix)
                body = token[:-len(suffix)] if ended else token
                ranks[bytes(to_byte[c] for c in body) + self.END.encode() * ended] = number
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = [len(b) for b in ranks]
        self.split = regex.compile(self.SPACED if self.keep_space else self.PRETOKEN)
        self.joined = tiktoken.Encoding("joined", pat_str=self.SPACED if self.keep_space else r"[^\x00]*\x00",
                                        mergeable_ranks=ranks, special_tokens={})

    def has_special(self, texts: pa.Array) -> np.ndarray:
        """Which texts hold one of the vocabulary's special strings."""
        found = np.zeros(len(texts), bool)
        for special in self.special:
            found |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        return found

    def pretokens(self, word: str) -> list[str]:
        """The parts of a chunk that the tokenizer merges on their own."""
        return self.split.findall(word if self.keep_space else word.lower())

    def _plain(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Which words can be joined, and the text that stands for each of these."""
        if self.keep_space:
            plain = pc.match_substring_regex(words, r"^ [!-~\x{c0}-\x{17f}]([!-~\n\x{c0}-\x{17f}]*[!-~\x{c0}-\x{17f}])?$")
        else:
            plain = pc.match_substring_regex(words, r"^[!-~\n\x{c0}-\x{12f}\x{131}-\x{17f}]+$")
        for special in self.special:
            plain = pc.and_not(plain, pc.match_substring(words, special))
        taken = words.filter(plain)
        if not self.keep_space:
            taken = pc.utf8_lower(taken)
            # Most words are letters alone or letters and one mark; the split pattern is slow and left to the rest.
            body, mark = pc.utf8_slice_codeunits(taken, 0, -1), pc.utf8_slice_codeunits(taken, -1, None)
            marked = pc.and_(pc.utf8_is_alpha(body), pc.match_substring_regex(mark, r"^[!-/:-@]$"))
            letters = pc.utf8_is_alpha(taken)
            other = pc.invert(pc.or_(marked, letters))
            split = pc.replace_substring_regex(taken.filter(other), self.PRETOKEN, r"\1" + self.END)
            split = pc.replace_substring(split, "\n", "")
            ended = pc.if_else(marked, pc.binary_join_element_wise(body, mark, "", self.END),
                               pc.binary_join_element_wise(taken, self.END, ""))
            taken = pc.replace_with_mask(ended, other, split)
        return plain.to_numpy(zero_copy_only=False), taken

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not words:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if not self.keep_space:
            words = [w.strip(" \t\n\v\f\r") for w in words]
        plain, taken = self._plain(pa.array(words, pa.string()))
        ids = self.joined.encode_to_numpy("".join(taken.to_pylist()), disallowed_special=())
        stops = np.cumsum(pc.binary_length(taken).to_numpy(zero_copy_only=False), dtype=np.int64)
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), stops, side="right")
        rest = np.flatnonzero(~plain)
        others = [e.ids for e in self.library.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)]
        lengths = np.zeros(len(words), np.int64)
        lengths[plain] = np.diff(ends, prepend=0)
        lengths[rest] = list(map(len, others))
        out = np.empty(int(lengths.sum()), np.uint32)
        starts = np.cumsum(lengths) - lengths
        out[ranges(starts[plain], lengths[plain])] = ids
        out[ranges(starts[rest], lengths[rest])] = [t for row in others for t in row]
        return out, lengths


class TextEncoder:
    """Token ids of whole texts, through dictionary-coded chunks; a null text counts as empty."""

    def __init__(self, path: str):
        self.encode = VocabularyEncoder(path)
        self.chunk_ids = ChunkIds(self.encode)

    def cut(self, texts: pa.Array) -> Chunked:
        """The chunks of the texts; one that may not be cut is a single chunk."""
        texts = pc.fill_null(texts, "")
        return chunked(texts, self.encode.keep_space, self.encode.has_special(texts))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Chunked, np.ndarray]:
        """``(ids, ends, chunks, chunk_ends)``: text i has ``ids[ends[i - 1]:ends[i]]``.

        ``chunk_ends`` holds the token position after each chunk.
        """
        cut = self.cut(texts)
        ids, starts, lengths = self.chunk_ids.table(cut.words)
        sizes = lengths[cut.codes]
        chunk_ends = np.cumsum(sizes)
        ends = np.concatenate([[0], chunk_ends])[cut.offsets[1:]]
        return ids[ranges(starts[cut.codes], sizes)], ends, cut, chunk_ends
