"""Fill-in-the-middle examples: documents cut in three at word ends, and put in another order.

The UTF-8 bytes of a batch are read as 64-bit words.  Arithmetic on whole
words marks every byte that ends a unit; counting the marks of each word
gives running totals, in which the word holding the n-th unit of a document
is found by binary search, and its byte from the running count inside it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

ONES = np.uint64(0x0101010101010101)
HIGH = ONES << np.uint64(7)
LOW = ~HIGH


def _each(byte: int) -> np.uint64:
    return ONES * np.uint64(byte)


def white_marks(words: np.ndarray) -> np.ndarray:
    """The high bit of each byte that is a space or one of the control characters from tab to carriage return."""
    low = words & LOW
    control = (low + _each(0x80 - 0x09)) & ~(low + _each(0x80 - 0x0E))
    space = ~((low ^ _each(0x20)) + LOW)
    return (control | space) & ~words & HIGH


def unit_end_marks(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The high bit of each byte that ends a unit, by words; ``ends`` are where the non-empty texts in ``data`` end.

    A unit is a word with the white space before it, or white space that ends the text.
    """
    padded = np.full(-(-len(data) // 8) * 8 + 8, 0x20, np.uint8)
    padded[:len(data)] = data
    white = white_marks(padded.view("<u8"))
    before_white = (white[:-1] >> np.uint64(8)) | (white[1:] << np.uint64(56))
    marks = ~white[:-1] & before_white
    marks.view(np.uint8)[ends - 1] = 0x80
    return marks


def _nth_in_word(marks: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The byte that holds the ``n``-th mark of each word, from 1."""
    running = (marks >> np.uint64(7)) * ONES  # in each byte, the marks up to and including it
    fewer = (HIGH + (n.astype(np.uint64) - np.uint64(1)) * ONES - running) & HIGH
    return np.bitwise_count(fewer).astype(np.int64)


def cut_units(data: np.ndarray, offsets: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each text's number of units, and the bytes before its two cuts.

    Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``.  With n units, the cuts
    fall after the smaller and the larger of ``first % (n + 1)`` and ``second % (n + 1)`` units.
    """
    starts, ends = offsets[:-1], offsets[1:]
    marks = unit_end_marks(data, ends[ends > starts])
    total = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])
    # Marks before a byte: those of the words before its own, and those lower in its own.
    word, byte = offsets // 8, (offsets % 8).astype(np.uint64)
    below = np.append(marks, np.uint64(0))[word] & ((np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1))
    before = total[word] + np.bitwise_count(below)
    units = np.diff(before)

    def place(count: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(count), np.int64)
        some = np.flatnonzero(count)
        rank = before[some] + count[some]
        at = np.searchsorted(total, rank) - 1
        cut[some] = at * 8 + _nth_in_word(marks[at], rank - total[at]) + 1 - starts[some]
        return cut

    a, b = first % (units + 1), second % (units + 1)
    return units, place(np.minimum(a, b)), place(np.maximum(a, b))


@F.arrow_udf(StructType().add("n", LongType()).add("first", IntegerType()).add("second", IntegerType()))
def _cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    text = text.cast(pa.large_binary())
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int64)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    n, a, b = cut_units(data, offsets - offsets[0], first.to_numpy(), second.to_numpy())
    return pa.StructArray.from_arrays([pa.array(n), pa.array(a, pa.int32()), pa.array(b, pa.int32())],
                                      ["n", "first", "second"])


def original_text(output: Column, form: Column) -> Column:
    """The text from which :func:`fill_in_middle` made ``output``."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``n_units``, ``form``, ``output``, ``prefix_chars`` and ``middle_chars``.

    ``rate`` percent of the documents are cut after two random units and
    rearranged: ``suffix_first`` percent of them as suffix, prefix, middle
    (form ``spm``), the others as prefix, suffix, middle (``psm``), each part
    after its marker.  The rest are ``plain`` and keep their text, as do empty
    texts and those that hold a marker.  All choices follow from ``seed`` and
    the id, so rows with the same id are cut by the same draws.

    A null text counts as empty, a null id draws as an empty one.  Columns
    named like the new ones are replaced; all others stay as they are.
    """
    new = ("n_units", "form", "output", "prefix_chars", "middle_chars")
    names = [c for c in docs.columns if c not in new]
    rows = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)])
    text = F.coalesce(f"c{names.index(text_col)}", F.lit(""))
    name = F.coalesce(F.col(f"c{names.index(id_col)}").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), name), 256)
    draw = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]
    plain = (text == "") | (draw[2] % 100 >= rate)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.contains(text, F.lit(marker))
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm")

    cut = rows.withColumn("cut", _cuts(text, draw[0], draw[1])).withColumn("form", form)
    data, first, second = text.cast("binary"), F.col("cut.first"), F.col("cut.second")
    prefix = F.substring(data, F.lit(1), first).cast("string")
    middle = F.substring(data, first + 1, second - first).cast("string")
    suffix = F.substring(data, second + 1, F.octet_length(text)).cast("string")
    output = (F.when(F.col("form") == "plain", text)
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))

    def unless_plain(length: Column) -> Column:
        return F.when(F.col("form") != "plain", length.cast("bigint"))

    return cut.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(names)], F.col("cut.n").alias("n_units"), "form",
                      output.alias("output"), unless_plain(F.length(prefix)).alias("prefix_chars"),
                      unless_plain(F.length(middle)).alias("middle_chars"))
