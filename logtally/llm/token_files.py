"""Token-id files: frequency-ranked ids in a byte-aligned variable-length code.

The documents are sorted by id over the cluster; every task then tokenizes
its range and writes blocks of some million tokens.  Within a block the
tokens are numbered by falling frequency, so the most frequent 256 take one
byte and nearly all others two.  The byte counts lie apart from the bytes,
four to a control byte, so a reader expands a whole block by one table
lookup per control byte and never branches per token.

The blocks are rows of a Parquet folder, written by Spark's own committer:
a lost executor or repeated task leaves no half-written block behind.

========== =====================================================
column     meaning
========== =====================================================
shard      number of the file's range; ranges ascend by document
first      ids in the shard before this block
doc_ids    the block's documents in order
doc_sizes  number of ids of each
tokens     token id of each rank (little-endian 32-bit)
control    two bits for each rank: its number of bytes less one
data       the ranks' bytes, lowest first
========== =====================================================
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.chunks import TextEncoder, text_batches

BLOCK_TOKENS = 4_000_000
#: For each control byte, which of four times four bytes are present.
PRESENT = (np.arange(4) <= ((np.arange(256)[:, None] >> (2 * np.arange(4))) & 3)[:, :, None]).reshape(256, 16)


def encode_numbers(values: np.ndarray) -> tuple[bytes, bytes]:
    """``(control, data)`` of unsigned 32-bit numbers; the last control byte is filled up with zeros."""
    padded = np.zeros(-(-len(values) // 4) * 4, "<u4")
    padded[:len(values)] = values
    sizes = ((padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)).reshape(-1, 4)
    control = sizes[:, 0] | sizes[:, 1] << 2 | sizes[:, 2] << 4 | sizes[:, 3] << 6
    return control.astype(np.uint8).tobytes(), padded.view(np.uint8).reshape(-1, 16)[PRESENT[control]].tobytes()


def decode_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that :func:`encode_numbers` wrote."""
    present = PRESENT[np.frombuffer(control, np.uint8)]
    out = np.zeros(present.shape, np.uint8)
    out[present] = np.frombuffer(data, np.uint8)
    return out.reshape(-1).view("<u4")[:count]


def _block(shard: int, first: int, doc_ids: list, sizes: list[int], ids: np.ndarray, kind: pa.DataType) -> pa.RecordBatch:
    counts = np.bincount(ids)
    tokens = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[tokens] = np.arange(len(tokens))
    control, data = encode_numbers(rank[ids])
    return pa.record_batch({
        "shard": pa.array([shard], pa.int32()), "first": pa.array([first], pa.int64()),
        "n_tokens": pa.array([len(ids)], pa.int64()), "doc_ids": pa.array([doc_ids], pa.list_(kind)),
        "doc_sizes": pa.array([sizes], pa.list_(pa.int64())),
        "tokens": [tokens.astype("<u4").tobytes()], "control": [control], "data": [data]})


def write_token_files(docs: DataFrame, tokenizer_path: str, output: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize ``docs`` and write them to the new folder ``output`` in ascending order of ``id_col``.

    Ids are those of the ``tokenizers`` library without added tokens, and
    ``end_id`` follows each document.  A null text is written as empty, a
    null id sorts first, and rows with equal ids follow each other in an
    order given by their texts.  An existing ``output`` is an error.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, first = TextEncoder(tokenizer_path), TaskContext.get().partitionId(), 0
        held: list[np.ndarray] = []
        doc_ids, sizes, id_type = [], [], None
        for batch in batches:
            id_type = batch.column("id").type
            for part in text_batches(batch):
                ids, ends, _, _ = encoder(part.column("text"))
                held.append(np.insert(ids, ends, end_id))
                doc_ids += part.column("id").to_pylist()
                sizes += (np.diff(ends, prepend=0) + 1).tolist()
                if sum(map(len, held)) >= BLOCK_TOKENS:
                    yield _block(shard, first, doc_ids, sizes, np.concatenate(held), id_type)
                    first += sum(sizes)
                    held, doc_ids, sizes = [], [], []
        if doc_ids:
            yield _block(shard, first, doc_ids, sizes, np.concatenate(held), id_type)

    schema = (f"shard int, first bigint, n_tokens bigint, doc_ids array<{kind}>, doc_sizes array<bigint>, "
              "tokens binary, control binary, data binary")
    ranged = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    ranged.mapInArrow(blocks, schema).write.parquet(output)


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """``(id, start, n_tokens, ids_crc32)`` of each document in ``folder``, from its decoded ids.

    ``start`` counts the ids of all documents before it; the checksum covers
    the document's ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(folder)
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names if name != "doc_ids"}
                tokens = np.frombuffer(block["tokens"], "<u4")
                raw = memoryview(tokens[decode_numbers(block["control"], block["data"], block["n_tokens"])]).cast("B")
                sizes = np.array(block["doc_sizes"], np.int64)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.record_batch({"id": batch.column("doc_ids")[row].values, "shard": np.full(len(ends), block["shard"], np.int32),
                                       "start": ends - sizes + block["first"], "n_tokens": sizes, "ids_crc32": pa.array(sums, pa.int64())})

    rows = files.mapInArrow(documents, f"id {kind}, shard int, start bigint, n_tokens bigint, ids_crc32 bigint")
    # One row per shard: few, whatever the number of documents.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(shards), "shard").select(
        F.col("id").alias(id_col), (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
