"""Connected components of a link table, by hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecraft.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Every node keeps a parent, at first its smallest neighbour. In each pass a
    node and its parent take the smallest grandparent found across their links,
    so trees hook onto each other and flatten at once; the number of passes
    grows with the logarithm of a component's size. All steps are joins and
    minimum aggregates, which combine before the shuffle, so a node with very
    many links costs no more than its rows. Each pass is written to the shared
    folder, so that a lost executor repeats one pass, not all.

    An empty link table gives an empty result; repeated links, links in both
    directions and links from a node to itself change nothing.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    edges = materialize(both.toDF("a", "b"), "links")
    parents = materialize(
        edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        .select("node", F.least("node", "low").alias("parent")),
        "parents",
    )
    before = _total(parents)
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        known = parents.join(up, "parent")
        low = (
            edges.join(known.select(F.col("node").alias("b"), "grand"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("grand").alias("low"))
        )
        seen = known.join(low, "node")
        offers = seen.select("node", F.least("low", "grand").alias("parent")).union(seen.select("parent", "low"))
        parents = materialize(offers.groupBy("node").agg(F.min("parent").alias("parent")), "parents")
        after = _total(parents)
        if after == before:
            return parents.select("node", F.col("parent").alias("component"))
        before = after


def _total(parents: DataFrame):
    """Parents only ever fall, so an unchanged sum means that none has changed."""
    return parents.agg(F.sum(F.col("parent").cast("decimal(38,0)"))).first()[0]
