"""Removal of repeated runs of lines, by winnowed fingerprints.

A run is worth deleting if it has a few lines or enough characters.  Of the
lines in every such shortest run the one with the smallest hash is selected;
equal runs select the same line, so any repeated run is sure to hold a
shared fingerprint.  The work follows from that:

1. the selected lines are counted over the corpus; most occur once, and
   nothing around them can be a repeat;
2. around the others, the runs that selected them are matched with their
   first occurrence in the corpus, whatever surrounds it there;
3. matches extend to both sides as long as the next run matches too, and the
   later occurrence is deleted whole.

Everything is column expressions and joins.  Only hashes move until the end,
and a line in very many documents is a count, never a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.storage import stored


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _run(i: Column, count: int, least: int) -> Column:
    """The ``count`` lines from line ``i`` with the place of the one they select, or null if they have fewer than ``least`` characters.

    Works on the arrays ``keys`` and ``checks``, two hashes of every line, and ``sizes``.
    """
    keys, checks, sizes = ([F.get(c, i + k) for k in range(count)] for c in ("keys", "checks", "sizes"))
    selected = F.least(*keys) if count > 1 else keys[0]
    place = F.coalesce(*[F.when(key == selected, i + k) for k, key in enumerate(keys)])
    return F.when(sum(sizes[1:], sizes[0]) >= least, F.struct(  # the sum is null beyond the end
        i.alias("line"), (i + count).alias("stop"), selected.alias("selected"), place.alias("place"),
        F.xxhash64(*keys).alias("key"), F.xxhash64(*checks).alias("check")))


def remove_repeated_lines(docs: DataFrame, window: int = 3, long_line: int = 60,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the runs of lines that occur earlier, and the columns ``n_lines`` and ``n_removed``.

    Earlier means in a document of smaller id, or further up in the same
    one.  A run is deleted if it has at least ``window`` lines or at least
    ``long_line`` characters.  Lines are compared without white space at
    their ends, by 128 bits of hashes.  Blank lines count as part of a run,
    but blank lines alone are never a repeat, and those more than
    ``window - 1`` lines away from the text of a run stay.

    A null text stays null and has no lines.  Repeated rows count as one
    document and all keep the same lines.  Columns named like the two new
    ones are replaced; all other columns stay as they are.
    """
    own = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    document = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"))
    # All columns travel as one, so that none can clash with those used here.
    keyed = docs.select(document.alias("document"), F.col(text_col).alias("text"),
                        F.struct(*[F.col(f"`{c}`") for c in own if c != text_col]).alias("row"))
    lines = F.transform(_lines(F.col("text")), lambda line: F.trim(line))
    hashed = stored(keyed.filter(F.col("text").isNotNull()).withColumn("lines", lines)
                    .select("document", F.transform("lines", lambda line: F.xxhash64(line)).alias("keys"),
                            F.transform("lines", lambda line: F.xxhash64(F.lit(1), line)).alias("checks"),
                            F.transform("lines", lambda line: F.length(line)).alias("sizes"))
                    .groupBy("document").agg(*[F.first(c).alias(c) for c in ("keys", "checks", "sizes")]), "line-hashes")

    # The shortest runs worth deleting: ``window`` lines that are not all blank, or fewer with enough characters.
    lengths = [(count, 1 if count == window else long_line) for count in range(1, window + 1)]

    def selections(_: Column, i: Column) -> Column:
        return F.array(*[_run(i, count, least)["place"] for count, least in lengths])

    # Runs side by side mostly select the same line, which counts once.
    places = F.array_distinct(F.array_compact(F.flatten(F.transform("keys", selections))))
    selected = hashed.select("document", F.inline(F.transform(places, lambda place: F.struct(F.get("keys", place).alias("selected"), place.alias("place")))))
    shared = selected.groupBy("selected").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("selected")
    around = selected.join(shared, "selected").groupBy("document").agg(F.collect_list("place").alias("places"))

    def runs_around(place: Column) -> Column:
        runs = F.array(*[_run(place - before, count, least) for count, least in lengths for before in range(count)])
        return F.filter(runs, lambda r: r["place"] == place)

    marks = hashed.join(around, "document").select("document", F.inline(F.flatten(F.transform("places", runs_around))))
    first = (marks.groupBy("key", "check").agg(F.min(F.struct("document", "line")).alias("first"), F.count(F.lit(1)).alias("n"))
             .filter("n > 1").select("key", "check", "first"))
    repeated = marks.join(first, ["key", "check"]).filter(F.struct("document", "line") > F.col("first"))
    removed = repeated.select("document", F.explode(F.sequence("line", F.col("stop") - 1)).alias("line")).groupBy("document").agg(
        F.collect_set("line").alias("gone"))

    # One array of all line numbers less the deleted ones, instead of a search for every line.
    stays = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    kept = F.when(F.col("gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(stays, lambda i: F.get("lines", i)), "\n"))
    cut = (keyed.join(removed, "document", "left").withColumn("lines", _lines(F.col("text"))).withColumn("kept", kept)
           .withColumn("count", F.coalesce(F.size("lines"), F.lit(0))).withColumn("less", F.coalesce(F.size("gone"), F.lit(0))))
    return cut.select(*[(F.col("kept") if c == text_col else F.col("row")[c]).alias(c) for c in own],
                      F.col("count").alias("n_lines"), F.col("less").alias("n_removed"))
