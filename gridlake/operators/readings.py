"""What a contract normally uses at a time of year, and readings that do not fit.

A reading is taken as the contract's level times the season of its month.  Both
are medians, so single wrong readings do not move them.  Medians are taken over
logarithms in steps of ``STEP``, which keeps the memory of a median bounded
however many readings a contract or month has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.dates import as_date

STEP = 0.001
DEVIATIONS = 3.0


def _median(value: Column) -> Column:
    return F.percentile(F.round(value / STEP), F.lit(0.5)) * STEP


def levels_and_seasons(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(contract_no, level) and (month, season) of ``readings`` (contract_no,
    date, kwh above 0), as logarithms; a season has 12 rows at most."""
    rows = readings.select("contract_no", F.month("date").alias("month"), F.log("kwh").alias("log_kwh"))
    season = None
    for _ in range(2):
        plain = F.col("log_kwh") if season is None else F.col("log_kwh") - F.col("season")
        seasonal = rows if season is None else rows.join(F.broadcast(season), "month")
        level = seasonal.groupBy("contract_no").agg(_median(plain).alias("level"))
        season = rows.join(level.hint("rebalance"), "contract_no").groupBy("month").agg(_median(F.col("log_kwh") - F.col("level")).alias("season"))
    return level, season


def usual_readings(readings: DataFrame) -> DataFrame:
    """``readings`` with ``expected``, the logarithm of the usual use, and
    ``off``, how far the reading's is from it."""
    level, season = levels_and_seasons(readings)
    expected = F.col("level") + F.col("season")
    return readings.withColumn("month", F.month("date")).join(level.hint("rebalance"), "contract_no").join(F.broadcast(season), "month").select(
        *readings.columns, expected.alias("expected"), (F.log("kwh") - expected).alias("off"))


def unusual_readings(readings: DataFrame, deviations: float = DEVIATIONS) -> DataFrame:
    """``readings`` with expected_kwh, and unusual where a reading is further off
    than ``deviations`` robust standard deviations of all readings."""
    usual = usual_readings(readings)
    spread = usual.agg((1.4826 * _median(F.abs("off"))).alias("spread"))
    return usual.crossJoin(F.broadcast(spread)).select(*readings.columns, F.exp("expected").alias("expected_kwh"),
                                                       (F.abs("off") > deviations * F.greatest("spread", F.lit(STEP))).alias("unusual"))


def forecast_readings(readings: DataFrame, contract: DataFrame, cutoff) -> DataFrame:
    """contract_no, month (its first day) and expected kwh for the twelve months
    from ``cutoff`` on, for every contract read in the twelve months before it
    and not ended by then.

    ``readings`` (contract_no, date, kwh) on or after the cutoff are not looked
    at.  A contract that never used anything is expected to go on so."""
    cut = as_date(cutoff)
    known = readings.where((F.col("date") < cut) & F.col("kwh").isNotNull())
    level, season = levels_and_seasons(known.where("kwh > 0"))
    ended = contract.where(F.col("c_contract_end_date") < cut).select(F.col("c_contract_no").alias("contract_no"))
    running = known.where(F.col("date") >= F.add_months(cut, -12)).groupBy("contract_no").agg(F.avg("kwh").alias("recent")).join(ended, "contract_no", "left_anti")
    months = running.join(level, "contract_no", "left").select(
        "*", F.explode(F.sequence(F.trunc(cut, "month"), F.add_months(F.trunc(cut, "month"), 11), F.expr("interval 1 month"))).alias("first"))
    usual = F.exp(F.col("level") + F.coalesce("season", F.lit(0.0)))
    return months.withColumn("month", F.month("first")).join(F.broadcast(season), "month", "left").select(
        "contract_no", F.col("first").alias("month"), F.coalesce(usual, "recent").alias("kwh"))
