"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framesift.llm.saved import saved


def smallest_reachable(links: DataFrame, a: str, b: str, known: DataFrame | None = None) -> DataFrame:
    """``node`` and ``smallest``, the smallest node that links lead to, for each node that has a link.

    Each round merges every group of nodes with the smallest group next to it and with that one's own choice, and
    goes on with the links that are left between groups, so their number falls fast and long chains take few rounds.
    Nothing is collected but whether links are left.  ``known`` is the result for earlier links, which count too.
    """
    labels = links.select(F.explode(F.array(a, b)).alias("node")).distinct()
    if known:
        labels = labels.join(known, "node", "full")
    else:
        labels = labels.withColumn("smallest", F.col("node"))
    labels = saved(labels.select("node", F.coalesce("smallest", "node").alias("smallest")), "labels")

    def between(edges: DataFrame, groups: DataFrame) -> DataFrame:
        for end in ("x", "y"):
            edges = edges.join(groups.toDF(end, "group"), end).drop(end).withColumnRenamed("group", end)
        return saved(edges.select("x", "y").where("x != y").distinct(), "edges")

    edges = links.select(F.col(a).alias("x"), F.col(b).alias("y"))
    if known:
        edges = between(edges, labels)
    while not edges.isEmpty():
        ends = edges.unionByName(edges.select(F.col("y").alias("x"), F.col("x").alias("y")))
        nearest = saved(ends.groupBy("x").agg(F.least("x", F.min("y")).alias("near")), "nearest")
        merged = nearest.join(nearest.toDF("near", "further"), "near").select(F.col("x").alias("group"), "further")
        merged = saved(merged, "merged")
        labels = (labels.join(merged, F.col("smallest") == F.col("group"), "left")
                  .select("node", F.coalesce("further", "smallest").alias("smallest")))
        edges = between(edges, merged)
    return saved(labels, "labels")
