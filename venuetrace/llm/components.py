"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuetrace.llm.scratch import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Returns ``node, component`` for every node that ``links(src, dst)`` joins to another.

    ``component`` is the smallest node reachable. Self-links and links with a
    null end are ignored, so a table of nothing else gives no rows. Each pass
    hangs every node's larger neighbours, then its smaller ones, under the
    smallest node it knows; passes needed grow with the logarithm of the longest
    chain. No pass gathers the neighbours of a node in one place: only their
    minimum is aggregated, and Spark may split a much-linked node in the join.
    """
    edges = saved(
        links.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("parent"))
        .distinct(),
        "components",
    )
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        larger = _hang(both, F.col("parent") > F.col("node"))
        edges = saved(_hang(larger, F.lit(True), keep_parent=True), "components")
    return edges.select("node", F.col("parent").alias("component"))


def _hang(edges: DataFrame, which: Column, keep_parent: bool = False) -> DataFrame:
    """Links the neighbours that ``which`` selects (and the node itself) to the node's smallest neighbour."""
    smallest = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    smallest = smallest.withColumn("lowest", F.least("lowest", "node"))
    moved = edges.where(which).join(smallest, "node").select(F.col("parent").alias("node"), F.col("lowest").alias("parent"))
    if keep_parent:
        moved = moved.unionByName(smallest.select("node", F.col("lowest").alias("parent")))
    return moved.where(F.col("node") != F.col("parent")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first())
