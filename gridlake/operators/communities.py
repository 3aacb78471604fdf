"""Communities of customers, places and age groups in the relationship graph.

Communities start as places with their customers and are joined while that
raises modularity: the share of edges inside communities, less what chance would
give.  Only the communities and the number of edges between them take part in
the joining, never single customers, so a place with very many customers is one
row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.operators.graph import age_group, customer_edges, place_of


def _start(partner: DataFrame, as_of) -> DataFrame:
    """vertex and community: a place with its customers, customers without a
    place with their age group.  Of several, the first in text order counts."""
    named = lambda c: F.when(c != "", c)
    homes = partner.select(F.col("business_partner_no").cast("string").alias("vertex"), named(place_of(F.col("business_partner_address"))).alias("place"),
                           named(age_group(F.col("business_partner_birthdate"), as_of)).alias("age"))
    customers = homes.groupBy("vertex").agg(F.min("place").alias("place"), F.min("age").alias("age")).select(
        "vertex", F.coalesce("place", "age").alias("community"), F.lit(1).alias("order"))
    others = homes.select(F.explode(F.array("place", "age")).alias("vertex")).where("vertex is not null").distinct().select(
        "vertex", F.col("vertex").alias("community"), F.lit(0).alias("order"))
    return customers.unionAll(others).where("community is not null").groupBy("vertex").agg(F.min_by("community", "order").alias("community"))


def _joined(links: DataFrame, sizes: DataFrame, m: int) -> DataFrame:
    """(community, into): communities to be joined with a larger one.

    Each community picks the partner that it gains most with.  It joins if its
    pick is larger and stays itself.  A community takes those that want to join
    it in the order of how large it may be for them to still gain, and stops at
    the first that would not."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "edges"))
    degree = sizes.select(F.col("community").alias("b"), F.col("degree").alias("b_degree"))
    known = both.join(sizes.select(F.col("community").alias("a"), F.col("degree").alias("a_degree")), "a").join(degree, "b")
    gain = F.col("edges") / float(m) - F.col("a_degree") / (2.0 * m) * F.col("b_degree") / float(m)
    picks = known.withColumn("gain", gain).where("gain > 1e-15").groupBy("a").agg(F.max(F.struct("gain", "b_degree", "b", "edges", "a_degree")).alias("pick"))
    wishes = picks.select("a", "pick.*", (F.struct(F.col("pick.b_degree"), F.col("pick.b")) > F.struct(F.col("pick.a_degree"), F.col("a"))).alias("up"))
    moving = wishes.where("up").select(F.col("a").alias("b"))
    most = 2.0 * m * F.col("edges") / F.col("a_degree")
    order = Window.partitionBy("b").orderBy(F.desc("most"), "a")
    taken = wishes.where("up").join(moving, "b", "left_anti").withColumn("most", most).withColumn(
        "size", F.col("b_degree") + F.coalesce(F.sum("a_degree").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    fits = F.min((F.col("size") < F.col("most") * (1 - 1e-12)).cast("int")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return taken.withColumn("fits", fits).where("fits = 1").select(F.col("a").alias("community"), F.col("b").alias("into"))


def customer_communities(partner: DataFrame, as_of) -> DataFrame:
    """vertex and community of every vertex on an edge of the attribute graph.
    No two communities can be joined without lowering modularity or leaving it."""
    from gridlake.plans.workspace import materialize

    edges = materialize(customer_edges(partner, as_of))
    m = edges.count()
    start = materialize(_start(partner, as_of))
    ends = edges.join(start.select(F.col("vertex").alias("a"), F.col("community").alias("ca")).hint("rebalance"), "a") \
        .join(start.select(F.col("vertex").alias("b"), F.col("community").alias("cb")).hint("rebalance"), "b")
    links = materialize(ends.groupBy(F.least("ca", "cb").alias("a"), F.greatest("ca", "cb").alias("b")).agg(F.count("*").alias("edges")))
    named = materialize(links.select(F.explode(F.array("a", "b")).alias("community")).distinct().withColumn("now", F.col("community")))
    while True:
        sizes = links.select(F.explode(F.array("a", "b")).alias("community"), "edges").groupBy("community").agg(F.sum("edges").alias("degree"))
        steps = materialize(_joined(links.where("a <> b"), sizes, m))
        if steps.isEmpty():
            break
        into = lambda c: steps.select(F.col("community").alias(c), F.col("into").alias(f"{c}_into"))
        now = {c: F.coalesce(f"{c}_into", c) for c in ("a", "b")}
        links = materialize(links.join(into("a"), "a", "left").join(into("b"), "b", "left").groupBy(
            F.least(*now.values()).alias("x"), F.greatest(*now.values()).alias("y")).agg(F.sum("edges").alias("edges")).toDF("a", "b", "edges"))
        named = materialize(named.join(into("now"), "now", "left").select("community", F.coalesce("now_into", "now").alias("now")))
    vertices = edges.select(F.explode(F.array("a", "b")).alias("vertex")).distinct()
    return vertices.join(start, "vertex").join(named.hint("rebalance"), "community").select("vertex", F.col("now").alias("community"))
