"""Exact duplicates by progressive refinement: length, then a hash of the start, then a hash of the whole text.

Length and start come from one scan, since both need the text column.  Only
texts that share both with another text are hashed in full.  Which ones do
is passed on as a fixed number of marked slots, so that no text is ever
shuffled and what is broadcast does not grow with the corpus; a text whose
slot is marked for another's sake is hashed without need, nothing more.

Everything is column expressions, joins and pre-aggregated groups.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.storage import stored

SLOTS = 2 ** 24  # 64 to a row: at most 262,144 rows are broadcast
START = 64  # characters


def folded(text: Column) -> Column:
    """The text with A to Z in lower case and all else as it is; a null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when they are identical after lower-casing A to Z.  Of
    ``group_size`` rows with equal texts the one with the largest id,
    ``keep_id``, is ``kept``.  A null text equals an empty one.  A null id is
    smaller than any other.  Rows that share both id and text are counted
    singly and share the decision.  Columns named like the three new ones are
    replaced; all others stay as they are.
    """
    names = [c for c in docs.columns if c not in ("keep_id", "group_size", "kept")]
    rows = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)])
    row_id, text = F.col(f"c{names.index(id_col)}"), F.col(f"c{names.index(text_col)}")
    rows = (rows.withColumn("size", F.octet_length(F.coalesce(text, F.lit(""))))
            .withColumn("start", F.xxhash64(folded(F.left(text, F.lit(START)))))
            .withColumn("slot", F.pmod(F.xxhash64("size", "start"), F.lit(SLOTS)))
            .withColumn("word", F.floor(F.col("slot") / 64)).withColumn("bit", (F.col("slot") % 64).cast("int")))

    marked = stored(rows.groupBy("size", "start", "word", "bit").count().filter("count > 1")
                    .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("marks")), "shared-starts")
    alone = F.coalesce(F.bit_get("marks", "bit") == 0, F.lit(True))
    # A text of its own gets a key of its own, which spreads such rows evenly; no hash holds a space.
    own_key = F.concat_ws(" ", "size", "start")
    keyed = (rows.join(F.broadcast(marked), "word", "left")
             .withColumn("key", F.when(alone, own_key).otherwise(F.sha2(folded(text), 256))))

    groups = (keyed.filter(~alone).groupBy("key").agg(F.max(row_id).alias("last"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1"))
    keep_id = F.when(F.col("n").isNull(), row_id).otherwise(F.col("last"))
    return (keyed.join(groups, "key", "left")
            .select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(names)], keep_id.alias("keep_id"),
                    F.coalesce("n", F.lit(1)).cast("bigint").alias("group_size"), row_id.eqNullSafe(keep_id).alias("kept")))
