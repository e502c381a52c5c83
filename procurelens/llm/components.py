"""Connected components of a graph whose edges are a DataFrame, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm.storage import saved


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """One contraction: each node's neighbours are re-linked to the smallest of them.

    The large step moves the larger neighbours, the small step the smaller ones. The smallest neighbour comes from an
    aggregation that combines before its shuffle, and joins back to the edges, where adaptive execution splits the
    edges of a node that has very many.
    """
    if large:
        edges = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = edges.join(least, "u")
    if large:
        moved = linked.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        own = least.select("u", F.col("m").alias("v"))
        moved = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(own)
    return moved.filter("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (two long columns); the component is its smallest node.

    Each round writes its edges to the shared folder. The rounds end when every edge leads to a smallest node, which
    takes about the logarithm of the longest chain. Self-links name no other node and are left out; no edges give no
    rows.
    """
    u, v = edges.columns
    edges = edges.select(F.col(u).cast("long").alias("u"), F.col(v).cast("long").alias("v")).filter("u != v")
    edges, before = saved(edges, "components"), None
    while True:
        edges = saved(_stars(_stars(edges, large=True), large=False), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
