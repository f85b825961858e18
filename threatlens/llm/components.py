"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm.frames import written


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for links (a, b); the component is its smallest node.

    Large-star joins each node's larger neighbours to the smallest node near it, small-star
    its smaller ones and itself, until nothing changes: then all nodes hang on their
    component's smallest. Each step sends a link per link, however many a node has, and
    writes its links to the shared workspace, so lost executors cost one step at most.
    Links of a node with itself, repeated links and links with a null are of no effect.
    """
    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()

    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct(), "components")
    before = state(links)
    while before[0]:
        links = written(_star(_star(links, large=True), large=False), "components")
        after = state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
    return links.select("node", F.col("near").alias("component")).union(roots)


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One step. `links` has each link once, from the larger node to the smaller."""
    if large:
        both = links.union(links.select("near", "node"))
        least = both.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
        # a node's larger neighbours: links in which it is the smaller end
        moved = (links.join(least.withColumnRenamed("node", "near"), "near")
                 .select("node", F.col("least").alias("near")))
        return moved.where("node <> near").distinct()
    least = links.groupBy("node").agg(F.min("near").alias("least"))
    moved = links.join(least, "node").select(F.col("near").alias("node"), F.col("least").alias("near")).where("node <> near")
    return moved.union(least.select("node", F.col("least").alias("near"))).distinct()
