"""The risk that a running contract switches supplier within a year.

The model learns from the past as it was then: on the cutoff's day of each
earlier year, every contract running that day is described by what was known,
and labelled with whether it switched in the following twelve months.  The
contracts running on the cutoff are described in the same way.  Nothing dated on
or after the cutoff is read, later end dates included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.dates import as_date
from gridlake.operators.billing import customer_types

FEATURES = ["type_odds", "years", "log_years", "log_kwh"]
YEARS_BACK = 8


def _snapshots(contract: DataFrame, partner: DataFrame, switch: DataFrame, consumption: DataFrame, cutoff) -> DataFrame:
    """contract_no, years_back, kind, years, log_kwh and switched for every
    contract and every yearly day on which it was running."""
    cut = as_date(cutoff)
    first = F.min(F.when(F.col("c_contract_start_date") < cut, F.struct("c_contract_start_date", "c_business_partner_no")))
    contracts = contract.groupBy(F.col("c_contract_no").alias("contract_no")).agg(first.alias("first"), F.min("c_contract_end_date").alias("ended")).select(
        "contract_no", F.col("first.c_contract_start_date").alias("since"), F.col("first.c_business_partner_no").alias("business_partner_no"), "ended")
    switches = switch.where(F.col("s_switch_date") < cut).groupBy(F.col("s_contract_no").alias("contract_no")).agg(F.min("s_switch_date").alias("switched_on"))
    # the readings of the twelve months before each yearly day
    back = F.floor(F.months_between(cut, F.date_add("co_consumption_date", 1)) / 12).cast("int")
    used = consumption.where(F.col("co_consumption_date") < cut).groupBy(F.col("co_contract_no").alias("contract_no"), back.alias("years_back")).agg(
        F.avg("co_kwh_month").alias("kwh"))
    day = F.add_months(cut, -12 * F.col("years_back"))
    running = contracts.where(F.col("since") < cut).join(switches, "contract_no", "left").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(YEARS_BACK))).alias("years_back")).withColumn("day", day).where(
        (F.col("since") < F.col("day")) & F.coalesce(F.col("ended") >= F.col("day"), F.lit(True)) & F.coalesce(F.col("switched_on") >= F.col("day"), F.lit(True)))
    years = F.datediff("day", "since") / 365.25
    return running.join(used, ["contract_no", "years_back"], "left").join(customer_types(partner).hint("rebalance"), "business_partner_no", "left").select(
        "contract_no", "years_back", F.coalesce("customer_type", F.lit("")).alias("kind"), years.alias("years"), F.log1p(years).alias("log_years"),
        F.log1p(F.greatest(F.coalesce("kwh", F.lit(0.0)), F.lit(0.0))).alias("log_kwh"),
        F.coalesce(F.col("switched_on") < F.add_months("day", 12), F.lit(False)).cast("double").alias("switched"))


def _odds(switched: Column, n: Column, share: float) -> Column:
    """Log odds of switching, drawn towards the overall share where few were seen."""
    chance = (switched + 10 * share) / (n + 10)
    return F.log(chance / (1 - chance))


def switch_risk(contract: DataFrame, partner: DataFrame, switch: DataFrame, consumption: DataFrame, cutoff) -> DataFrame:
    """contract_no and risk of every contract running on ``cutoff``: started
    before it, with neither an end nor a switch before it in any of its rows.

    A logistic regression on customer type, time since the start, and use of
    the last twelve months.  If the past holds no switch, or nothing else, the
    risk is the overall share with one case assumed on either side."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    from gridlake.plans.workspace import materialize

    snapshots = materialize(_snapshots(contract, partner, switch, consumption, cutoff))
    past, now = snapshots.where("years_back > 0"), snapshots.where("years_back = 0")
    n, switched = past.agg(F.count("*"), F.coalesce(F.sum("switched"), F.lit(0.0))).first()
    if not 0 < switched < n:
        return now.select("contract_no", F.lit((switched + 1) / (n + 2)).alias("risk"))
    share = switched / n
    odds = past.groupBy("kind").agg(_odds(F.sum("switched"), F.count("*"), share).alias("type_odds"))
    described = VectorAssembler(inputCols=FEATURES, outputCol="features")
    prepare = lambda rows: described.transform(rows.join(odds.hint("rebalance"), "kind", "left").fillna(_log_odds(share), ["type_odds"]))
    model = LogisticRegression(labelCol="switched", regParam=1e-4, maxIter=50).fit(prepare(past))
    return model.transform(prepare(now)).select("contract_no", vector_to_array("probability")[1].alias("risk"))


def _log_odds(share: float) -> float:
    from math import log

    return log(share / (1 - share))
