"""Connected components of a graph that no machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lendflow.llm.text import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node reachable, for all nodes of the links (`a`, `b`).

    In each round a node takes the smallest label among its neighbours and then the label of that
    label, so even long chains need few rounds.  Labels are minima, which combine before the shuffle;
    the joins read stored tables, whose hot keys adaptive execution can split.
    """
    edges = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = cut_lineage(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
                         .select("node", F.least("node", "label").alias("label")))
    while True:
        heard = edges.join(labels, edges["b"] == labels["node"]).select(F.col("a").alias("node"), "label")
        lower = cut_lineage(heard.union(labels).groupBy("node").agg(F.min("label").alias("label")))
        above = lower.select(F.col("node").alias("label"), F.col("label").alias("next"))
        after = cut_lineage(lower.join(above, "label").select("node", F.col("next").alias("label")))
        if after.join(labels, ["node", "label"], "left_anti").isEmpty():
            return after.select("node", F.col("label").alias("component"))
        labels = after
