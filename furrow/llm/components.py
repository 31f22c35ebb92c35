"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component) for every end of a link (a, b): the smallest node that links lead to.

    Each round gives both ends of a link the smaller of their labels and then lets every node take its label's label,
    so chains shorten by half and more each round. Minima combine before the shuffle, so a node with very many links
    costs one row per task. Labels are checkpointed each round: a lost executor repeats one round at most.
    """
    ends = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
    labels = labels.select("node", F.least("node", "label").alias("label"), F.lit(True).alias("moved")).checkpoint()
    while labels.where("moved").limit(1).count():
        near = ends.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        step = labels.join(near, F.col("a") == F.col("node")).select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        hop = labels.select(F.col("node").alias("via"), F.col("label").alias("hop"))
        step = step.join(hop, F.col("label") == F.col("via")).select("node", "old", F.least("label", "hop").alias("label"))
        labels = step.select("node", "label", (F.col("label") < F.col("old")).alias("moved")).checkpoint()
    return labels.select("node", F.col("label").alias("component"))
