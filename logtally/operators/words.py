"""Word-frequency operators over tokenised lines (column ``word``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.fields import SPACE
from logtally.operators.ranking import top_n, top_n_per_group


def word_count(words: DataFrame) -> DataFrame:
    """Occurrences per distinct word (the empty word included)."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, n: int) -> DataFrame:
    """The ``n`` most frequent words, ties by word in byte order, with their rank."""
    ranked = top_n(counts, [F.col("count").desc(), F.col("word").asc()], n)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "count")


def non_empty_words(line: str = "line"):
    """The words of a line with the empty ones left out.

    Empty words come only from leading, doubled or trailing spaces, so this
    is the line with spaces trimmed from both ends, cut at runs of spaces;
    a blank line gives no words.
    """
    trimmed = F.trim(F.col(line), F.lit(SPACE))
    return F.when(trimmed == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(trimmed, " +", -1))


def bigram_count(lines: DataFrame) -> DataFrame:
    """Occurrences of adjacent non-empty word pairs within each line.

    Pairs are built from two array slices of the line's words, so each line
    is handled in place with no self-join; pairs never cross lines.
    """
    ws = non_empty_words("line")
    n = F.size(ws)
    pairs = F.when(n >= 2, F.arrays_zip(F.slice(ws, 1, n - 1).alias("first_word"),
                                       F.slice(ws, 2, n - 1).alias("second_word")))
    exploded = lines.select(F.explode(pairs).alias("p"))
    return (exploded.select(F.col("p.first_word").alias("first_word"), F.col("p.second_word").alias("second_word"))
            .groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("count")))


def case_folded_count(words: DataFrame) -> DataFrame:
    """Counts of lower-cased non-empty words and their number of spellings.

    Words are counted per exact spelling first, so lower-casing and the
    spelling count run once per distinct spelling, not once per word.
    """
    per_spelling = word_count(words.filter(F.col("word") != ""))
    return (per_spelling.groupBy(F.lower("word").alias("word"))
            .agg(F.sum("count").cast("bigint").alias("count"), F.count(F.lit(1)).alias("variants")))


def file_keywords(words: DataFrame, files: Column, n: int) -> DataFrame:
    """``(path, rank, word, score)``: the ``n`` words that best set each file apart, of ``words`` with their ``path``.

    The score is a word's occurrences in the file times the logarithm of
    ``files``, the number of files, over the number that hold the word.
    """
    counts = words.groupBy("path", "word").agg(F.count(F.lit(1)).alias("count"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    scored = counts.join(spread, "word").select(
        "path", "word", F.round(F.col("count") * F.ln(files / F.col("holding")), 6).alias("score"))
    best = top_n_per_group(scored, ["path"], [F.desc("score"), F.asc("word")], n)
    return best.select("path", F.col("rank").cast("int").alias("rank"), "word", "score")
