"""Mixing document sources to target weights by pivotal dependent rounding.

Every source gets a target number of words.  A document of a source starts
with the same expected number of copies, target / source words; its whole part
is taken and the fraction is rounded so that the source's words hardly move:
documents are paired, and words of expected mass pass from one to the other
until one of the two fractions is 0 or 1.  The other goes on to the next pair.
Each document's expected copies stay as they were, up to the last document of
a source, which is rounded to the nearer side.

The pairing is a reduction tree: blocks of about ``BLOCK`` documents of one
source settle all but one of their documents each, those left over form the
blocks of the next level, until one document per source is left.  A source
with a third of all rows is thus spread over many groups.  All draws are
hashes of the document, so reruns agree.

Repeated rows (same id, source and size) get the same number of copies.  NULL
sources form a source of their own; empty or NULL texts have no words and are
copied by a draw of their own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.plans.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
BLOCK = 64


def word_count(text: str | Column) -> Column:
    """Words of a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """source, source_size, units, target: words each source should give.

    Sources in code-point order, NULL last, take the ``weights`` in turn and
    divide ``share`` of all words by them.  A target stops at ``most`` times
    its source; what is left over goes to the others by weight.  That is the
    level L at which the sum of least(cap, weight * L) reaches the total, found
    with running sums over one row per source."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("units"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (order % len(weights) + 1).cast("int"))
    ranked = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    below = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.partitionBy()
    left_over = F.sum("source_size").over(every) * share - (F.sum("cap").over(below) - F.col("cap"))
    sharing = F.sum("weight").over(every) - F.sum("weight").over(below) + F.col("weight")
    levels = ranked.withColumn("level", left_over / sharing)
    target = F.least("cap", F.col("weight") * F.max("level").over(every))
    return levels.select("source", "source_size", "units", target.alias("target"))


def _settle(units: Column) -> Column:
    """Pairs the units of a block: (done, rest), where ``done`` lists settled
    units with ``take`` 0 or 1 and ``rest`` is the one still open.

    Once a unit waits for partners, a draw by its fraction decides whether it
    gains words up to 1 or gives them away down to 0."""
    def waiting(x: Column, p: Column) -> Column:
        return F.struct(x["unit"].alias("unit"), x["words"].alias("words"), x["draw"].alias("draw"), p.alias("p"),
                        (x["draw"] < p).alias("gains"))

    def settled(x: Column, take: Column) -> Column:
        return F.array(F.struct(x["unit"].alias("unit"), take.cast("int").alias("take")))

    def pair(state: Column, x: Column) -> Column:
        rest, gains = state["rest"], state["rest"]["gains"]
        needs = F.when(gains, 1 - rest["p"]).otherwise(rest["p"]) * rest["words"]
        offers = F.when(gains, x["p"]).otherwise(1 - x["p"]) * x["words"]
        sign = F.when(gains, 1.0).otherwise(-1.0)
        clip = lambda p: F.greatest(F.lit(0.0), F.least(F.lit(1.0), p))
        return F.when(needs <= offers, F.struct(
            F.concat(state["done"], settled(rest, gains)).alias("done"),
            waiting(x, clip(x["p"] - sign * needs / x["words"])).alias("rest"),
        )).otherwise(F.struct(
            F.concat(state["done"], settled(x, ~gains)).alias("done"),
            F.struct(rest["unit"].alias("unit"), rest["words"].alias("words"), rest["draw"].alias("draw"),
                     clip(rest["p"] + sign * offers / rest["words"]).alias("p"), gains.alias("gains")).alias("rest"),
        ))

    first = F.element_at(units, 1)
    none = F.filter(settled(first, F.lit(0)), lambda _: F.lit(False))
    start = F.struct(none.alias("done"), waiting(first, first["p"]).alias("rest"))
    return F.aggregate(F.slice(units, 2, F.greatest(F.size(units) - 1, F.lit(0))), start, pair)


def choose_copies(sized: DataFrame, targets: DataFrame, seed: int = 17) -> DataFrame:
    """unit (doc_id, source, size) and its number of ``copies``, for every
    different unit of ``sized``."""
    unit = F.struct("doc_id", "source", "size")
    units = sized.groupBy("doc_id", "source", "size").agg((F.count("*") * F.col("size")).cast("double").alias("words"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = (units.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
             .select(unit.alias("unit"), "source", "words", "units", F.floor(ratio + 1e-12).cast("int").alias("whole"),
                     F.greatest(ratio - F.floor(ratio + 1e-12), F.lit(0.0)).alias("p"),
                     (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "source", "size"), F.lit(1 << 40)) / float(1 << 40))
                     .alias("draw")))
    rated = materialize(rated)
    still = (F.col("words") > 0) & (F.col("p") > 0)
    # of units without words, or without a fraction, nothing has to be paired
    takes = [rated.where(~still).select("unit", (F.col("draw") < F.col("p")).cast("int").alias("take"))]
    open_units = rated.where(still).select("unit", "source", "words", "units", "p", "draw")
    largest = targets.agg(F.max("units")).first()[0] or 0
    levels = max(1, math.ceil(math.log(max(largest, 2), BLOCK)))
    for level in range(1, levels + 1):
        blocks = F.ceil(F.col("units") / float(BLOCK**level))
        block = F.pmod(F.xxhash64(F.lit(seed + level), "unit"), blocks)
        # large documents first, so that small ones are left to even out the rest
        listed = F.array_sort(F.collect_list(F.struct((-F.col("words")).alias("order"), "draw", "unit", "words", "p")))
        settled = materialize(open_units.groupBy("source", "units", block.alias("block"))
                              .agg(listed.alias("listed")).select("source", "units", _settle(F.col("listed")).alias("s")))
        takes.append(settled.select(F.explode("s.done").alias("d")).select("d.unit", "d.take"))
        open_units = settled.select("s.rest.unit", "source", "s.rest.words", "units", "s.rest.p", "s.rest.draw")
    takes.append(open_units.select("unit", (F.col("p") >= 0.5).cast("int").alias("take")))
    take = takes[0]
    for more in takes[1:]:
        take = take.unionByName(more)
    per_source = targets.select(F.col("source").alias("of"), F.floor(F.when(
        F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0) + 1e-12).cast("int").alias("whole"))
    return take.join(per_source, F.col("unit.source").eqNullSafe(F.col("of"))) \
        .select("unit", (F.col("whole") + F.col("take")).alias("copies"))


def plan_mix(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_COPIES,
             seed: int = 17) -> DataFrame:
    """doc_id, size, source_size, target, copies and taken (copies * size, in
    words) for every row of ``docs`` (doc_id, text, source)."""
    sized = materialize(docs.select("doc_id", "source", word_count("text").alias("size")))
    targets = materialize(source_targets(sized, weights, share, most))
    copies = choose_copies(sized, targets, seed).select(
        F.col("unit.doc_id").alias("d"), F.col("unit.source").alias("s"), F.col("unit.size").alias("z"), "copies")
    rows = sized.join(copies, F.col("doc_id").eqNullSafe(F.col("d")) & F.col("source").eqNullSafe(F.col("s"))
                      & (F.col("size") == F.col("z")))
    totals = targets.select(F.col("source").alias("of"), "source_size", "target")
    return rows.join(totals, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), "source")


def mix_documents(docs: DataFrame, **how) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``plan_mix`` says,
    with the columns of ``docs``."""
    plan = plan_mix(docs, **how).where("copies > 0").select(
        F.col("doc_id").alias("d"), F.col("source").alias("s"), F.col("size").alias("z"), "copies").distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), word_count("text").alias("size"))
    return (rows.join(plan, F.col("row.doc_id").eqNullSafe(F.col("d")) & F.col("row.source").eqNullSafe(F.col("s"))
                      & (F.col("size") == F.col("z")))
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))
