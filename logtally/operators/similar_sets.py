"""The items whose member sets are most alike, found exactly, without a pair for every two items of a busy member.

Most pairs meet in a member that few items have; those pairs are counted by
a join on such members.  A busy member, which very many items have, is
kept as part of each item's list of busy members instead.  Two items that
share nothing but busy members have a similarity that follows from these
lists and from their sizes alone, so items with the same list and size are
looked up as one, and only where that can beat what an item already has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.operators.ranking import top_n_per_group
from logtally.session import checkpoint_dir

BUSY = 1000


def _similarity(shared: Column) -> Column:
    return shared / (F.col("size") + F.col("other_size") - shared)


def most_similar(visits: DataFrame, item: str, member: str, k: int, busy: int = BUSY) -> DataFrame:
    """``(item, rank, other, shared, similarity)``: the ``k`` most similar other items of each item.

    The similarity of two items is the number of members that both have,
    over the number that at least one has; items that share none are never
    listed.  Equal ones rank by the other item's name.  ``busy`` is the
    number of items above which a member counts as busy; it changes the
    work, not the result.
    """
    checkpoint_dir(visits.sparkSession)
    pairs = visits.select(F.col(item).alias("item"), F.col(member).alias("member")).distinct().checkpoint()
    crowded = pairs.groupBy("member").count().filter(F.col("count") > busy).select("member", F.lit(True).alias("busy"))
    marked = pairs.join(crowded, "member", "left")
    items = marked.groupBy("item").agg(F.count(F.lit(1)).alias("size"),
                                       F.sort_array(F.collect_set(F.when(F.col("busy"), F.col("member")))).alias("common")).checkpoint()
    others = items.select(*[F.col(c).alias(f"other_{c}") for c in items.columns]).withColumnRenamed("other_item", "other")
    common = F.size(F.array_intersect("common", "other_common"))
    best = [F.desc("similarity"), F.asc("other")]

    quiet = marked.filter(F.col("busy").isNull()).select("member", "item")
    met = (quiet.join(quiet.withColumnRenamed("item", "other"), "member").filter(F.col("item") < F.col("other"))
           .groupBy("item", "other").agg(F.count(F.lit(1)).alias("quiet"))
           .join(items, "item").join(others, "other").withColumn("shared", F.col("quiet") + common)
           .withColumn("similarity", _similarity(F.col("shared"))))
    both_ways = met.select(F.inline(F.array(*[F.struct(F.col(a).alias("item"), F.col(b).alias("other"), "shared", "similarity")
                                              for a, b in (("item", "other"), ("other", "item"))])))
    near = top_n_per_group(both_ways, ["item"], best, k).drop("rank").checkpoint()

    # Items with busy members whose busy overlap alone might reach their k-th similarity so far.
    reached = near.groupBy("item").agg(F.when(F.count(F.lit(1)) == k, F.min("similarity")).alias("reached"))
    asking = (items.join(reached, "item", "left").withColumn("reached", F.coalesce("reached", F.lit(0.0)))
              .filter((F.size("common") > 0) & (F.size("common") / F.col("size") >= F.col("reached"))))
    asked = asking.groupBy("common", "size").agg(F.min("reached").alias("reached"))
    # Of items that look the same, the first k and one in place of the asking item itself are enough.
    first = top_n_per_group(others.filter(F.size("other_common") > 0), ["other_common", "other_size"], [F.asc("other")], k + 1)
    kinds = first.select("other_common", "other_size").distinct()
    alike = (asked.withColumn("member", F.explode("common"))
             .join(kinds.withColumn("member", F.explode("other_common")), "member").drop("member").distinct()
             .withColumn("shared", common.cast("bigint")).withColumn("similarity", _similarity(F.col("shared")))
             .filter(F.col("similarity") >= F.col("reached")))
    known = top_n_per_group(alike.join(first.drop("rank"), ["other_common", "other_size"]), ["common", "size"], best, k + 1)
    by_busy = (asking.select("item", "common", "size").join(known, ["common", "size"]).filter(F.col("item") != F.col("other"))
               .select("item", "other", "shared", "similarity"))

    found = (near.unionByName(by_busy).groupBy("item", "other")
             .agg(F.max(F.struct("similarity", "shared")).alias("v")).select("item", "other", "v.*"))
    return top_n_per_group(found, ["item"], best, k).select(
        F.col("item").alias(item), F.col("rank").cast("int").alias("rank"), "other", "shared", "similarity")
