"""The operators applied to the whole tables of a folder, with production settings.

Each function takes ``(spark, folder)``.  Tokenizer files are looked up in
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.cap_filters import similar_vectors
from logtally.llm.exact_dedup import exact_duplicates, folded
from logtally.llm.exact_topk import exact_top_k
from logtally.llm.jaccard_forest import similar_documents
from logtally.llm.line_dedup import remove_repeated_lines
from logtally.llm.merge_dropout import segment_documents
from logtally.llm.middle_cuts import fill_in_middle, original_text
from logtally.llm.packing import pack_documents
from logtally.llm.shallot_clusters import cluster_vectors
from logtally.llm.storage import scratch_path
from logtally.llm.suffix_dedup import remove_repeated_strings
from logtally.llm.token_counts import count_tokens
from logtally.llm.token_files import read_token_files, write_token_files
from logtally.llm.toxicity import score_toxicity, train_toxicity
from logtally.sources.tables import read_table


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written as compact token-id files, and each document's place and checksum read back."""
    output = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), output)
    return read_token_files(spark, output)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 512 tokens."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of highest inner product for every vector whose id is divisible by 20."""
    return exact_top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links between vectors of a label with a cosine of at least 0.98, and the group each belongs to."""
    return similar_vectors(read_table(spark, folder, "embeddings"))


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents: links at 0.8 or more of shared five-word runs, and the class of each document."""
    return similar_documents(read_table(spark, folder, "documents"))


def varied_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's subword segmentation with a tenth of the merges skipped, and whether it decodes to the text."""
    return segment_documents(read_table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"))


def held_out() -> Column:
    """Whether a document is held out of training: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document by a model that has not seen the held-out fifth."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = score_toxicity(docs.select("doc_id", "text"), train_toxicity(docs, labels, usable=~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         F.col("is_toxic").cast("int").alias("predicted"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, how many of them repeat an earlier run, and a digest of the text that stays."""
    kept = remove_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_removed", F.length("text").alias("n_chars_kept"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that lie in 100-byte strings seen earlier, and a digest of the rest."""
    cut = remove_repeated_strings(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with digests of the result and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 40 centroids to each vector, with the sum of squared distances in its cluster and over all."""
    assigned, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    whole = F.sum("cluster_inertia").over(Window.partitionBy())  # one row for each centroid
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).withColumn("inertia", whole)
    known = sums.join(centroids, "cluster").select("cluster", "cluster_inertia", "inertia",
                                                   F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which row stays of each group of documents with equal texts, letter case of A to Z aside."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = exact_duplicates(docs.withColumn("text_sha256", F.sha2(folded(F.col("text")), 256)))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
