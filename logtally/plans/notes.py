"""Queries over the free-text notes (``text_lines``).

Words are the pieces of a line cut at every single space, trailing empty
pieces dropped: an empty line holds one empty word, a line of spaces none,
and doubled or leading spaces make empty words.  Words compare exactly.

All counts are ``explode`` + grouped aggregation: the partial aggregation
in the scan stage collapses frequent words (the empty word, common short
words) before the shuffle, so a word holding a large share of the text
costs one shuffled row per task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import words
from logtally.operators.parsing import tokens
from logtally.operators.search_index import read_index, write_index
from logtally.plans.sql_fragments import NOTE_WORDS, SPLIT_SPACES
from logtally.session import checkpoint_dir
from logtally.sources.sinks import copy_lines as copy_to
from logtally.sources.tables import read_lines_table

TEXT_LINES = "text_lines"
NOTES_ROOT = "/wordcount/"


def _notes(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines_table(spark, folder, TEXT_LINES)


def directory_of(path: Column | str) -> Column:
    """The path up to and including its last slash."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, r"\A(.*/)", 1)


def file_name_of(path: Column | str) -> Column:
    """The part of the path after its last slash."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, r"([^/]*)\z", 1)


def is_hidden_name(name: Column) -> Column:
    return name.startswith("_") | name.startswith(".")


# --- counts -------------------------------------------------------------------------

def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """How often each word occurs across all note lines."""
    return words.word_count(tokens(_notes(spark, folder).select("line")))


WORD_COUNT_SQL = f"WITH {NOTE_WORDS.strip()} SELECT word, count(*) AS count FROM note_words GROUP BY word"


def word_count_dir(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over the files lying directly in the notes folder.

    As a plain folder scan reads it: subfolders and names starting with
    ``_`` or ``.`` are left out.  The path test is a pushed-down filter.
    """
    lines = _notes(spark, folder)
    name = F.substring(F.col("path"), len(NOTES_ROOT) + 1, 1 << 30)
    direct = lines.filter(F.col("path").startswith(NOTES_ROOT) & ~name.contains("/")
                          & ~is_hidden_name(name) & (name != ""))
    return words.word_count(tokens(direct.select("line")))


WORD_COUNT_DIR_SQL = f"""
WITH note_words AS (
  SELECT unnest({SPLIT_SPACES}) AS word FROM text_lines
  WHERE regexp_full_match(path, '/wordcount/[^/_.][^/]*')
)
SELECT word, count(*) AS count FROM note_words GROUP BY word
"""


def word_count_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every note file separately."""
    return tokens(_notes(spark, folder).select("path", "line"), keep=["path"]).groupBy("path", "word").agg(
        F.count(F.lit(1)).alias("count"))


WORD_COUNT_PER_FILE_SQL = (
    f"WITH {NOTE_WORDS.strip()} SELECT path, word, count(*) AS count FROM note_words GROUP BY path, word"
)


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token with its line position and 1-based index in the line."""
    return tokens(_notes(spark, folder).select("path", "line_no", "line"),
                  keep=["path", "line_no"], with_position=True)


TOKENIZE_LINES_SQL = f"""
SELECT path, line_no, CAST(pos AS INTEGER) AS position, w[pos] AS word
FROM (SELECT path, line_no, {SPLIT_SPACES} AS w FROM text_lines), range(1, len(w) + 1) AS r(pos)
"""


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent words, ties by word in byte order."""
    return words.top_words(word_count(spark, folder), 20)


TOP_WORDS_SQL = f"""
WITH {NOTE_WORDS.strip()}, counted AS (SELECT word, count(*) AS count FROM note_words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM counted ORDER BY count DESC, word LIMIT 20
"""


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent words with their counts (exact counts are within any error bound)."""
    return words.top_words(word_count(spark, folder), 20).select("word", F.col("count").alias("est_count"))


def word_file_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per word: number of files containing it and total occurrences."""
    per_file = word_count_per_file(spark, folder)
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"),
                                        F.sum("count").cast("bigint").alias("count"))


WORD_FILE_FREQUENCY_SQL = (
    f"WITH {NOTE_WORDS.strip()} "
    "SELECT word, count(DISTINCT path) AS files, count(*) AS count FROM note_words GROUP BY word"
)


def vocabulary_by_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Files, lines, words and distinct words per folder of notes."""
    lines = _notes(spark, folder).select("path", "line").withColumn("directory", directory_of("path"))
    line_stats = lines.groupBy("directory").agg(F.count_distinct("path").alias("files"),
                                                F.count(F.lit(1)).alias("lines"))
    word_stats = (tokens(lines, keep=["directory"]).groupBy("directory", "word").agg(F.count(F.lit(1)).alias("n"))
                  .groupBy("directory").agg(F.sum("n").cast("bigint").alias("words"),
                                            F.count(F.lit(1)).alias("distinct_words")))
    return (line_stats.join(word_stats, "directory", "left")
            .select("directory", "files", "lines",
                    F.coalesce("words", F.lit(0)).cast("bigint").alias("words"),
                    F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words")))


VOCABULARY_BY_DIRECTORY_SQL = f"""
WITH lines AS (SELECT path, line, regexp_extract(path, '^(.*/)', 1) AS directory FROM text_lines),
ws AS (SELECT directory, unnest({SPLIT_SPACES}) AS word FROM lines),
l AS (SELECT directory, count(DISTINCT path) AS files, count(*) AS lines FROM lines GROUP BY 1),
w AS (SELECT directory, count(*) AS words, count(DISTINCT word) AS distinct_words FROM ws GROUP BY 1)
SELECT l.directory, files, lines, coalesce(words, 0) AS words, coalesce(distinct_words, 0) AS distinct_words
FROM l LEFT JOIN w USING (directory)
"""


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated vocabulary size per folder (HyperLogLog++, 1% relative standard error)."""
    ws = tokens(_notes(spark, folder).select(directory_of("path").alias("directory"), "line"),
                keep=["directory"])
    return ws.groupBy("directory").agg(F.approx_count_distinct("word", 0.01).cast("double").alias("words_estimate"))


def line_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines, empty lines, space-only lines, longest and total length in code points."""
    lines = _notes(spark, folder).select("path", "line")
    length = F.char_length("line")
    space_only = (length > 0) & (F.rtrim(F.col("line"), F.lit(" ")) == "")
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(length == 0).alias("empty_lines"),
        F.count_if(space_only).alias("space_only_lines"),
        F.max(length).cast("bigint").alias("max_chars"),
        F.sum(length).cast("bigint").alias("total_chars"),
    )


LINE_LENGTH_STATS_SQL = """
SELECT path, count(*) AS lines, count(*) FILTER (WHERE length(line) = 0) AS empty_lines,
       count(*) FILTER (WHERE length(line) > 0 AND rtrim(line, ' ') = '') AS space_only_lines,
       CAST(max(length(line)) AS BIGINT) AS max_chars, CAST(sum(length(line)) AS BIGINT) AS total_chars
FROM text_lines GROUP BY path
"""


def bigram_count(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of adjacent non-empty word pairs within lines."""
    return words.bigram_count(_notes(spark, folder).select("line"))


BIGRAM_COUNT_SQL = f"""
WITH ws AS (SELECT list_filter({SPLIT_SPACES}, lambda x: x <> '') AS w FROM text_lines),
pairs AS (SELECT w[i] AS first_word, w[i + 1] AS second_word FROM ws, range(1, len(w)) AS r(i))
SELECT first_word, second_word, count(*) AS count FROM pairs GROUP BY 1, 2
"""


def case_folded_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of lower-cased non-empty words with their number of spellings."""
    return words.case_folded_count(tokens(_notes(spark, folder).select("line")))


CASE_FOLDED_WORD_COUNT_SQL = f"""
WITH {NOTE_WORDS.strip()}, spelled AS (SELECT word, count(*) AS n FROM note_words WHERE word <> '' GROUP BY word)
SELECT lower(word) AS word, CAST(sum(n) AS BIGINT) AS count, count(*) AS variants FROM spelled GROUP BY 1
"""


def duplicate_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Note lines (not blank or spaces only) found at two or more positions."""
    lines = _notes(spark, folder).select("path", "line")
    kept = lines.filter(F.rtrim(F.col("line"), F.lit(" ")) != "")
    return (kept.groupBy("line").agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("path").alias("files"))
            .filter(F.col("occurrences") >= 2))


DUPLICATE_TEXT_LINES_SQL = """
SELECT line, count(*) AS occurrences, count(DISTINCT path) AS files
FROM (SELECT DISTINCT path, line_no, line FROM text_lines)
WHERE rtrim(line, ' ') <> '' GROUP BY line HAVING count(*) >= 2
"""


def copy_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the notes to a fresh folder under the session's checkpoint folder; return the copy's lines.

    The copy is counted against the input before it is returned.
    """
    target = f"{checkpoint_dir(spark).rstrip('/')}/copy-lines-{uuid.uuid4().hex}"
    copy_to(_notes(spark, folder).select("line"), target)
    return spark.read.text(target).select(F.col("value").alias("line"))


COPY_LINES_SQL = "SELECT line FROM text_lines"


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Files under the notes folder tree (hidden names skipped) with line and byte counts.

    Bytes are the file size written as UTF-8 with one LF after each line.
    """
    lines = _notes(spark, folder).select("path", "line")
    visible = lines.filter(F.col("path").startswith(NOTES_ROOT) & ~is_hidden_name(file_name_of("path")))
    return visible.groupBy("path").agg(F.count(F.lit(1)).alias("lines"),
                                       F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"))


FILE_INVENTORY_SQL = """
SELECT path, count(*) AS lines, CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS bytes
FROM text_lines
WHERE starts_with(path, '/wordcount/') AND NOT regexp_matches(path, '/[_.][^/]*$')
GROUP BY path
"""


# --- search and keywords ------------------------------------------------------------------------

def note_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write a search index of the notes below the session's checkpoint folder; return it: for each word, its files and lines."""
    index = f"{checkpoint_dir(spark).rstrip('/')}/note-index-{uuid.uuid4().hex}"
    write_index(_notes(spark, folder), index)
    return read_index(spark, index)


NOTE_SEARCH_INDEX_SQL = f"""
WITH {NOTE_WORDS.strip()}
SELECT word, path, list(DISTINCT line_no ORDER BY line_no) AS lines FROM note_words GROUP BY word, path
"""


def file_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that best set each note file apart from the others."""
    lines = _notes(spark, folder).select("path", "line")
    files = lines.select(F.count_distinct("path")).scalar()
    return words.file_keywords(tokens(lines, keep=["path"]), files, 10)


FILE_KEYWORDS_SQL = f"""
WITH {NOTE_WORDS.strip()},
counts AS (SELECT path, word, count(*) AS n FROM note_words GROUP BY path, word),
scored AS (
  SELECT path, word, round(n * ln((SELECT count(DISTINCT path) FROM text_lines) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM counts
)
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS INTEGER) AS rank, word, score
FROM scored QUALIFY row_number() OVER (PARTITION BY path ORDER BY score DESC, word) <= 10
"""
