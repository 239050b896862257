"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proficio.session import pin


def _lowest_neighbours(links: DataFrame) -> DataFrame:
    """For each node the lowest node among itself and its neighbours, followed two steps further."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("near")).unionByName(
        links.select(F.col("b").alias("node"), F.col("a").alias("near")))
    low = both.groupBy("node").agg(F.least(F.col("node"), F.min("near")).alias("low"))
    for _ in range(2):
        low = pin(low)
        step = low.select(F.col("node").alias("low"), F.col("low").alias("lower"))
        low = low.join(step, "low").select("node", F.col("lower").alias("low"))
    return low


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the lowest node reachable from it.

    Each round sends every node to a lower neighbour and replaces the links by
    those between what is left, so a round at least halves the nodes that can
    still move, and long chains take a logarithmic number of rounds.  Hot
    nodes meet only partially aggregated minima and joins that adaptive
    execution can split.  Rows with a null end are ignored; an empty table gives
    an empty result.
    """
    links = pin(links.where("a <> b").select("a", "b").distinct())
    labels = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        low = pin(_lowest_neighbours(links))
        moved = low.select(F.col("node").alias("component"), "low")
        labels = pin(labels.join(moved, "component", "left").select(
            "node", F.coalesce("low", "component").alias("component")))
        ends = [low.select(F.col("node").alias(c), F.col("low").alias(f"{c}_low")) for c in ("a", "b")]
        links = pin(links.join(ends[0], "a").join(ends[1], "b").where("a_low <> b_low").select(
            F.least("a_low", "b_low").alias("a"), F.greatest("a_low", "b_low").alias("b")).distinct())
    return labels
