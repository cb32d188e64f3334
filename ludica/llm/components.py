"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludica.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for links ``a`` and ``b``.

    Each round gives every node the smallest label around it, and then that
    label's own label, so that long chains shrink quickly.  A label is a minimum
    taken in parts before the shuffle, which keeps a node with many links cheap.
    """
    both = stored(links.where("a != b").select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
                  .select("l.a", "l.b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        around = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        nearer = labels.join(around, labels["node"] == around["a"]) \
                       .select("node", "component", F.least("component", "near").alias("near"))
        leads = labels.select(F.col("node").alias("lead"), F.col("component").alias("further"))
        moved = stored(nearer.join(leads, nearer["near"] == leads["lead"], "left")
                       .select("node", F.col("component").alias("before"), F.least("near", "further").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where("component != before").isEmpty():
            return labels
