"""Customer profile settings estimated from the landed data.

Profiles drive generated data and billing rules; these jobs measure what real
customers of each profile do.  Child tables are reduced to one row per
customer or contract before they meet the customer types, so a customer that
holds a large share of the bills never loads one task with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.dates import has_ended
from gridlake.functions.parse import normalise_label
from gridlake.functions.sql_text import conformed_sql
from gridlake.operators.billing import customer_types

# Generated payment delays spread evenly over 0 to 3 times the setting, so their mean is 1.5 times it.
MEAN_DELAY_FACTOR = 1.5


def _ratio(total: Column, count: Column) -> Column:
    return total / F.when(count != 0, count)


def calibrate_profiles(partner: DataFrame, contract: DataFrame, switch: DataFrame, billing: DataFrame,
                       payment: DataFrame) -> DataFrame:
    """One row per customer type with the settings its customers show.

    Inputs are conformed tables without repeated rows.  A contract is a pair
    of customer and contract number; it has ended when any of its rows has a
    real end date.  The rate comes from bills with a readable kWh value and a
    readable amount that is not negative.  Child rows without a customer row
    count for no profile; a setting without a denominator is NULL."""
    switched = switch.select(F.col("s_contract_no").alias("c_contract_no"), F.lit(1).alias("switched")).distinct()
    contracts = contract.groupBy("c_business_partner_no", "c_contract_no").agg(
        F.max(has_ended("c_contract_end_date").cast("int")).alias("ended"),
    ).join(switched.hint("rebalance"), "c_contract_no", "left").groupBy(
        F.col("c_business_partner_no").alias("business_partner_no")).agg(
        F.count(F.lit(1)).alias("contracts"), F.sum("ended").alias("ended"), F.count("switched").alias("switched"))

    priced = F.col("b_billing_kwh").isNotNull() & (F.col("b_billing_amount") >= 0)
    bills = billing.where(priced).groupBy(F.col("b_business_partner_no").alias("business_partner_no")).agg(
        F.sum("b_billing_amount").alias("amount"), F.sum("b_billing_kwh").alias("kwh"))

    billed_on = billing.groupBy(F.col("b_billing_no").alias("p_billing_no")).agg(
        F.min("b_billing_date").alias("billing_date"))
    delay = F.datediff("p_payment_date", "billing_date")
    payments = payment.join(billed_on.hint("rebalance"), "p_billing_no").groupBy(
        F.col("p_business_partner_no").alias("business_partner_no")).agg(
        F.sum(delay).alias("delay"), F.count(delay).alias("delays"))

    customers = customer_types(partner)
    for summary in (contracts, bills, payments):
        customers = customers.join(summary, "business_partner_no", "left")
    sums = customers.groupBy(F.col("customer_type").alias("profile")).agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("contracts", "ended", "switched", "delay", "delays")],
        F.sum("amount").alias("amount"), F.sum("kwh").alias("kwh"))
    return sums.select(
        "profile", "customers",
        (F.col("customers") / F.sum("customers").over(Window.partitionBy())).alias("share"),
        (F.col("contracts") / F.col("customers")).alias("contracts_per_customer"),
        _ratio(F.col("ended"), F.col("contracts")).alias("ended_prob"),
        _ratio(F.col("switched"), F.col("contracts")).alias("switch_prob"),
        (_ratio(F.col("delay"), F.col("delays")) / MEAN_DELAY_FACTOR).alias("payment_delay_days"),
        _ratio(F.col("amount"), F.col("kwh")).alias("rate_per_kwh"),
    )


def switch_churn_by_profile(contract: DataFrame, partner: DataFrame, switch: DataFrame, profiles: DataFrame,
                            last_year: int) -> DataFrame:
    """Per profile and calendar year up to ``last_year``: the contracts
    running in it, those of them that switched supplier in it, and the share.

    A contract number runs in every year that one of its rows touches; rows
    without both dates, or ending before they start, add none.  Its profile is
    its customers' type (the alphabetically first if they differ), and
    contracts without a listed profile are left out."""
    start, end = F.col("c_contract_start_date"), F.col("c_contract_end_date")
    runs = (start <= end) & (F.year(start) <= last_year)
    span = F.struct(F.year(start).alias("first"), F.least(F.year(end), F.lit(last_year)).alias("last"))
    types = customer_types(partner).withColumnRenamed("business_partner_no", "c_business_partner_no")
    contracts = contract.join(types.hint("rebalance"), "c_business_partner_no", "left").groupBy("c_contract_no").agg(
        F.min("customer_type").alias("profile"), F.collect_set(F.when(runs, span)).alias("spans"))
    switches = switch.groupBy(F.col("s_contract_no").alias("c_contract_no")).agg(
        F.collect_set(F.year("s_switch_date")).alias("switch_years"))
    known = profiles.select(normalise_label("profile_name").alias("profile")).distinct()
    years = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"]))))
    running = contracts.join(known, "profile", "left_semi").join(switches, "c_contract_no", "left").select(
        "profile", "switch_years", F.explode(years).alias("year"))
    counted = running.groupBy("profile", "year").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count(F.when(F.array_contains("switch_years", F.col("year")), 1)).alias("switched"))
    return counted.withColumn("share", F.col("switched") / F.col("contracts"))


# DuckDB statements of what each query returns, over the landed tables as views.

def _distinct_sql(table: str) -> str:
    return conformed_sql(table).replace(f"FROM {table}", f"FROM (SELECT DISTINCT * FROM {table})")


_TYPES_SQL = f"""t AS (SELECT business_partner_no AS k, min(lower(trim(business_partner_type))) AS profile
      FROM ({conformed_sql("business_partner")}) GROUP BY 1)"""

CALIBRATE_PROFILES_SQL = f"""WITH {_TYPES_SQL},
b AS ({_distinct_sql("billing")}), p AS ({_distinct_sql("payment")}),
c AS (SELECT c_business_partner_no AS k, c_contract_no AS n,
             coalesce(bool_or(year(c_contract_end_date) <> 9999), false) AS ended
      FROM ({conformed_sql("contract")}) GROUP BY 1, 2),
cs AS (SELECT profile, count(*) AS n, avg(ended::INT) AS ended,
              avg((c.n IN (SELECT contract_no FROM supplier_switch))::INT) AS switched
       FROM c JOIN t USING (k) GROUP BY 1),
d AS (SELECT b_billing_no, min(b_billing_date) AS d FROM b GROUP BY 1),
ps AS (SELECT profile, avg(datediff('day', d, p_payment_date)) / 1.5 AS delay
       FROM p JOIN d ON d.b_billing_no = p.p_billing_no JOIN t ON t.k = p.p_business_partner_no GROUP BY 1),
bs AS (SELECT profile, sum(b_billing_amount) / nullif(sum(b_billing_kwh), 0) AS rate
       FROM b JOIN t ON t.k = b.b_business_partner_no
       WHERE b_billing_kwh IS NOT NULL AND b_billing_amount >= 0 GROUP BY 1),
n AS (SELECT profile, count(*) AS customers FROM t GROUP BY 1)
SELECT profile, customers, customers / (SELECT count(*) FROM t) AS share,
       coalesce(cs.n, 0) / customers AS contracts_per_customer, ended AS ended_prob, switched AS switch_prob,
       delay AS payment_delay_days, rate AS rate_per_kwh
FROM n LEFT JOIN cs USING (profile) LEFT JOIN ps USING (profile) LEFT JOIN bs USING (profile)"""

SWITCH_CHURN_BY_PROFILE_SQL = f"""WITH {_TYPES_SQL}, c AS ({conformed_sql("contract")}),
f AS (SELECT c_contract_no AS n, min(profile) AS profile FROM c LEFT JOIN t ON t.k = c.c_business_partner_no GROUP BY 1),
y AS (SELECT DISTINCT c_contract_no AS n, CAST(unnest(range(year(c_contract_start_date),
             least(year(c_contract_end_date), 2024) + 1)) AS INTEGER) AS year
      FROM c WHERE c_contract_start_date <= c_contract_end_date),
s AS (SELECT DISTINCT s_contract_no AS n, year(s_switch_date) AS year FROM ({conformed_sql("supplier_switch")}))
SELECT profile, y.year, count(*) AS contracts, count(s.n) AS switched, count(s.n) / count(*) AS share
FROM y JOIN f USING (n) LEFT JOIN s ON s.n = y.n AND s.year = y.year
WHERE profile IN (SELECT lower(trim(profile_name)) FROM customer_profiles) GROUP BY 1, 2"""
