"""Connected components of a two-sided graph, as iterated DataFrame joins.

Nodes on the left (for example phones) are linked through nodes on the
right (for example devices).  Every left node starts with its own label;
each round passes the smallest label of a left node's neighbours'
neighbours back to it (right node label = min over its left nodes, then
left node label = min over its right nodes) and then lets every left node
jump to its label's label.  Labels only decrease, and the loop stops when
a round changes none; the jumps keep the number of rounds near the
logarithm of the component diameter rather than the diameter itself.

Each round is two joins and two grouped ``min`` aggregations (partial
aggregation absorbs a right node shared by very many left nodes) and ends
with a reliable checkpoint, so the plan does not grow with the rounds and
a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.session import checkpoint_dir


def connected_components(edges: DataFrame, left: str, right: str, max_rounds: int = 100) -> DataFrame:
    """``(left, component)``: each left node with the smallest left node of its component."""
    checkpoint_dir(edges.sparkSession)
    links = edges.select(F.col(left).alias("_l"), F.col(right).alias("_r")).distinct().checkpoint()
    labels = links.select(F.col("_l")).distinct().withColumn("_label", F.col("_l"))
    for _ in range(max_rounds):
        labelled = links.join(labels, "_l")
        right_labels = labelled.groupBy("_r").agg(F.min("_label").alias("_rl"))
        spread_labels = (labelled.join(right_labels, "_r").groupBy("_l")
                         .agg(F.min("_rl").alias("_label"), F.min("_label").alias("_old")))
        # Pointer jumping: a label is itself a left node, so taking the
        # label's own label halves the remaining distance on long chains.
        # A large component makes its label a skewed join key; adaptive
        # execution splits that partition.
        target = spread_labels.select(F.col("_l").alias("_label"), F.col("_label").alias("_jump"))
        jumped = F.least(F.col("_label"), F.coalesce(F.col("_jump"), F.col("_label")))
        updated = (spread_labels.join(target, "_label", "left")
                   .select("_l", jumped.alias("_label"), "_old").checkpoint())
        changed = updated.filter(F.col("_label") != F.col("_old")).limit(1).count()
        labels = updated.select("_l", "_label")
        if changed == 0:
            return labels.select(F.col("_l").alias(left), F.col("_label").alias("component"))
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
