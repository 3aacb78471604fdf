"""Active customers over any range of days, from one stored sketch a day.

A day's sketch holds the distinct customers of that day in a few kilobytes,
however many there were.  Sketches merge without counting anybody twice, so a
range is covered by two overlapping runs of 1, 2, 4, 8, ... days, and every
such run is made of two runs of half its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.dates import as_date

# 2^14 registers: a standard error of 0.8 percent
REGISTER_BITS = 14


def daily_sketches(timeline: DataFrame) -> DataFrame:
    """day and sketch of the distinct customers with an activity on it.  Each
    task sketches its own rows before the shuffle."""
    return timeline.where("activity_date is not null").groupBy(F.col("activity_date").alias("day")).agg(
        F.hll_sketch_agg("business_partner_no", REGISTER_BITS).alias("sketch"))


def active_customers(sketches: DataFrame, first, last, lengths: list[int]) -> DataFrame:
    """For every day from ``first`` to ``last`` and every length: how many
    different customers were active on that day or the length - 1 days before,
    estimated from the daily sketches alone."""
    spark = sketches.sparkSession
    before = F.date_sub(as_date(first), max(lengths) - 1)
    days = spark.range(1).select(F.explode(F.sequence(before, as_date(last))).alias("day"))
    runs, length, found = days.join(sketches, "day", "left"), 1, []

    def merged(by: int) -> DataFrame:
        """Each day's run joined with the one that ended ``by`` days earlier."""
        earlier = runs.select(F.date_add("day", by).alias("day"), F.col("sketch").alias("earlier"))
        both = F.coalesce(F.hll_union("sketch", "earlier"), "sketch", "earlier")
        return runs.join(earlier, "day", "left").select("day", both.alias("sketch"))

    for wanted in sorted(set(lengths)):
        while 2 * length <= wanted:
            runs, length = merged(length), 2 * length
        whole = merged(wanted - length) if wanted > length else runs
        found.append(whole.where(F.col("day") >= as_date(first)).select(
            "day", F.lit(wanted).alias("days"), F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("bigint").alias("customers")))
    every = found[0]
    for more in found[1:]:
        every = every.unionAll(more)
    return every
