"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, works on all documents that the
stage before it kept, and returns what it keeps with the columns of the
``documents`` table; the last returns the pieces of the training sequences.
:func:`run` writes every stage's result to shared storage before the next
one reads it, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.jaccard_forest import without_similar_documents
from logtally.llm.line_dedup import remove_repeated_lines
from logtally.llm.packing import pack_documents
from logtally.llm.queries import held_out, tokenizer
from logtally.llm.storage import stored
from logtally.llm.suffix_dedup import remove_repeated_strings
from logtally.llm.toxicity import score_toxicity, train_toxicity
from logtally.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects; ``folder`` holds the labels it learns from."""
    model = train_toxicity(docs, read_table(spark, folder, "labels"), usable=~held_out())
    return score_toxicity(docs, model).filter(~F.col("is_toxic")).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete runs of lines seen earlier, and documents of which nothing is left."""
    cut = remove_repeated_lines(docs).filter((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and one of several equal rows."""
    return without_similar_documents(docs)


def without_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete passages of 100 bytes or more seen earlier, and documents of which nothing is left."""
    cut = remove_repeated_strings(docs, whole_characters=True)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept_bytes").cast("string"))
    kept = cut.withColumn("text", text).filter((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in training sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near-duplicate documents", without_near_copies),
    ("repeated strings", without_repeated_strings),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
