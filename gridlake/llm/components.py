"""Connected components of a large graph, as repeated DataFrame steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.tables import saved


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` with ``m``, the smallest of ``a`` and all that it is linked to.
    The rebalance step lets the rows of a node with very many links be split."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    return links.join(least.hint("rebalance"), "a").select("a", "b", F.least("a", "m").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """node and root (the smallest node of its component) for every node in
    ``links`` (a, b); no rows for roots themselves.

    Every round ties each node's larger neighbours, then its smaller ones, to
    the smallest node it knows.  The links end as stars around the roots; the
    number of rounds grows with the logarithm of the longest path."""
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outward = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        inward = _with_least(outward)
        edges = saved(inward.select("a", F.col("m").alias("b")).unionByName(inward.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                      .distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
