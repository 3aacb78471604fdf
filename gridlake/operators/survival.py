"""How long contracts run before they first switch supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.dates import as_date
from gridlake.functions.parse import normalise_label
from gridlake.functions.sql_text import conformed_sql
from gridlake.operators.billing import customer_types


def time_to_switch(contract: DataFrame, partner: DataFrame, switch: DataFrame, profiles: DataFrame, as_of) -> DataFrame:
    """Kaplan-Meier estimate per profile: for every duration in days on which a
    contract switched, the contracts still at risk, those that switched, and the
    share that lasts longer.

    A contract is watched from its earliest start to its earliest end, at most
    to ``as_of``; one that has not switched by then counts as at risk until its
    last day and as nothing after.  Its profile is its customers' type (the
    alphabetically first if they differ); contracts without a listed profile, a
    start, or a single watched day are left out.  Contracts are reduced to
    counts per profile and duration before anything is ordered."""
    types = customer_types(partner).withColumnRenamed("business_partner_no", "c_business_partner_no")
    known = profiles.select(normalise_label("profile_name").alias("profile")).distinct()
    watched = contract.join(types.hint("rebalance"), "c_business_partner_no", "left").groupBy("c_contract_no").agg(
        F.min("customer_type").alias("profile"), F.min("c_contract_start_date").alias("since"),
        F.least(F.min("c_contract_end_date"), as_date(as_of)).alias("until")).where("since <= until").join(known, "profile", "left_semi")
    switches = switch.select(F.col("s_contract_no").alias("c_contract_no"), "s_switch_date").distinct()
    within = F.when(F.col("s_switch_date").between(F.col("since"), F.col("until")), F.col("s_switch_date"))
    lasted = watched.join(switches, "c_contract_no", "left").groupBy("c_contract_no", "profile", "since", "until").agg(F.min(within).alias("switched_on"))
    counts = lasted.groupBy("profile", F.datediff(F.coalesce("switched_on", "until"), "since").alias("days")).agg(
        F.count("*").alias("contracts"), F.count("switched_on").alias("switched"))
    longer = Window.partitionBy("profile").orderBy(F.desc("days"))
    shorter = Window.partitionBy("profile").orderBy("days")
    stay = 1 - F.col("switched") / F.col("at_risk")
    # a product as the sum of logarithms; once everybody has switched it is 0 for good
    survival = F.when(F.min(stay).over(shorter) > 0, F.exp(F.sum(F.log(stay)).over(shorter))).otherwise(0.0)
    return counts.withColumn("at_risk", F.sum("contracts").over(longer)).where("switched > 0").select(
        "profile", "days", "at_risk", "switched", survival.alias("survival"))


# The same estimate as DuckDB SQL over the landed tables.
TIME_TO_SWITCH_SQL = f"""
WITH t AS (SELECT business_partner_no AS k, min(lower(trim(business_partner_type))) AS profile FROM business_partner GROUP BY 1),
c AS (SELECT c_contract_no AS n, min(profile) AS profile, min(c_contract_start_date) AS since,
             least(min(c_contract_end_date), DATE '2025-01-01') AS until
      FROM ({conformed_sql("contract")}) LEFT JOIN t ON k = c_business_partner_no GROUP BY 1),
d AS (SELECT n, profile, min(s_switch_date) AS switched_on, datediff('day', since, coalesce(min(s_switch_date), until)) AS days
      FROM c LEFT JOIN ({conformed_sql("supplier_switch")}) ON s_contract_no = n AND s_switch_date BETWEEN since AND until
      WHERE since <= until AND profile IN (SELECT lower(trim(profile_name)) FROM customer_profiles) GROUP BY n, profile, since, until),
f AS (SELECT profile, days, count(switched_on) AS switched FROM d GROUP BY 1, 2 HAVING count(switched_on) > 0),
r AS (SELECT f.*, (SELECT count(*) FROM d WHERE d.profile = f.profile AND d.days >= f.days) AS at_risk FROM f)
SELECT profile, CAST(days AS INTEGER) AS days, at_risk, switched,
       (SELECT product(1 - q.switched / q.at_risk) FROM r q WHERE q.profile = r.profile AND q.days <= r.days) AS survival
FROM r"""
