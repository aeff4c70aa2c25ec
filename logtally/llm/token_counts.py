"""Token counts of texts without tokenizing every word.

A vocabulary holds many strings that the tokenizer turns into exactly one
token when they stand alone.  :func:`whole_tokens` proves which, once, by
encoding each of them.  Counting then cuts the distinct words of a batch
into the pieces that the tokenizer merges on their own, and looks these up in
that set; the byte-pair merges run only for the pieces outside it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.chunks import TextEncoder, byte_characters, text_batches


def whole_tokens(tokenizer_path: str) -> list[str]:
    """The vocabulary strings that encode alone as one token; at most one per vocabulary entry."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    steps = json.loads(tokenizer.to_str())
    suffix = steps["model"].get("end_of_word_suffix") or ""
    to_byte = byte_characters()
    texts = []
    for token in steps["model"]["vocab"]:
        body = token.removesuffix(suffix) if suffix else token
        raw = bytes(to_byte[c] for c in body if c in to_byte)
        try:
            texts.append(raw.decode())
        except UnicodeDecodeError:
            continue  # a part of a character is no text of its own
    texts = sorted({t for t in texts if t})
    encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [t for t, e in zip(texts, encoded) if len(e) == 1]


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens, over_limit)`` for each row of ``docs``.

    Counts equal those of the ``tokenizers`` library for the vocabulary file
    ``tokenizer_path``, without added begin or end tokens; special strings
    inside a text count as the one token they stand for.  A null text counts
    as empty: no bytes, no tokens.  Rows with equal or null ids stay separate
    rows.  ``over_limit`` tells whether there are more than ``limit`` tokens.
    """
    single = whole_tokens(tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_path)
        known = pa.array(single, pa.string())
        for batch in batches:
            for part in text_batches(batch):
                texts = pc.fill_null(part.column("text"), "")
                cut = encoder.cut(texts)
                special = encoder.encode.has_special(cut.words)
                pieces = [[w] if s else encoder.encode.pretokens(w) for w, s in zip(cut.words.to_pylist(), special)]
                coded = pa.array(list(chain.from_iterable(pieces)), pa.string()).dictionary_encode()
                sizes = np.ones(len(coded.dictionary), np.int64)
                rest = pc.invert(pc.is_in(coded.dictionary, known))
                _, _, merged = encoder.chunk_ids.table(coded.dictionary.filter(rest))
                sizes[rest.to_numpy(zero_copy_only=False)] = merged
                running = np.concatenate([[0], np.cumsum(sizes[coded.indices.to_numpy()])])
                lengths = np.diff(running[np.cumsum([0, *map(len, pieces)])])
                before = np.concatenate([[0], np.cumsum(lengths[cut.codes])])
                totals = np.diff(before[cut.offsets])
                yield pa.record_batch({"id": part.column("id"), "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                                       "n_tokens": totals, "over_limit": totals > limit})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")
            .withColumnRenamed("id", id_col))
