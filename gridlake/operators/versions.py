"""Contract terms as they were on a given day.

Every captured change is a version of its contract from the day it was
committed on.  On a day, the version with the highest sequence number among
those committed so far holds, in whatever order the changes arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.parse import flag_to_boolean, parse_date
from gridlake.functions.sql_text import conformed_sql, date_sql, flag_sql
from gridlake.operators.billing import customer_profiles
from gridlake.operators.changes import CONTRACT_TIE_ORDER, CONTRACT_VALUE_COLUMNS, latest_of


def contract_versions(contract: DataFrame, changes: DataFrame) -> DataFrame:
    """The landed contract state as seq 0 without a day, and for every contract
    and day with commits the highest change of that day."""
    load = latest_of(contract.select(F.lit("I").alias("op"), F.lit(0).cast("bigint").alias("seq"), *CONTRACT_VALUE_COLUMNS),
                     ["contract_no"], CONTRACT_VALUE_COLUMNS, CONTRACT_TIE_ORDER).withColumn("day", F.lit(None).cast("date"))
    daily = changes.withColumn("day", F.to_date("commit_ts"))
    return load.unionByName(latest_of(daily, ["contract_no", "day"], ["day", *CONTRACT_VALUE_COLUMNS], CONTRACT_TIE_ORDER))


def bill_by_contract_version(consumption: DataFrame, contract: DataFrame, changes: DataFrame, partner: DataFrame,
                             profiles: DataFrame) -> DataFrame:
    """One bill per dated reading, under the terms valid on its day:
    ``version_seq``, the version's customer and that customer's profile rate,
    amount and bill type.  All of them are NULL where no version applies: none
    committed yet, a delete, or a day outside the contract's dates.

    ``contract`` and ``changes`` are landed tables, the others conformed.  A
    contract's versions, one a day at most, meet its readings as one row, so a
    reading is shuffled once and never multiplied."""
    rates = customer_profiles(partner, profiles).select("business_partner_no", F.col("rate_per_kwh").alias("rate"))
    priced = contract_versions(contract, changes).join(rates.hint("rebalance"), "business_partner_no", "left")
    terms = F.struct("seq", "day", "op", "business_partner_no", "rate", parse_date("contract_start_date").alias("since"),
                     parse_date("contract_end_date").alias("until"), F.coalesce(flag_to_boolean("contract_ebill_flag"), F.lit(False)).alias("ebill"))
    versions = priced.groupBy(F.col("contract_no").alias("co_contract_no")).agg(F.collect_list(terms).alias("versions"))

    day = F.col("co_consumption_date")
    known = F.array_max(F.filter("versions", lambda v: v["day"].isNull() | (v["day"] <= day)))
    billed = consumption.where(day.isNotNull()).join(versions.hint("rebalance"), "co_contract_no", "left").withColumn("v", known)
    inside = (F.col("v.op") != "D") & F.coalesce(day >= F.col("v.since"), F.lit(True)) & F.coalesce(day < F.col("v.until"), F.lit(True))
    v = F.when(inside, F.col("v"))
    return billed.select("co_contract_no", day.alias("day"), F.col("co_kwh_month").alias("kwh"), v.alias("v")).select(
        F.col("co_contract_no").alias("contract_no"), F.col("day").alias("billing_date"), F.col("kwh").alias("billing_kwh"),
        F.col("v.seq").alias("version_seq"), "v.business_partner_no", "v.rate", (F.col("kwh") * F.col("v.rate")).alias("billing_amount"),
        F.when(F.col("v.ebill"), "email").when(~F.col("v.ebill"), "paper").alias("billing_type"))


_TERMS = ", ".join(CONTRACT_VALUE_COLUMNS)

# The same bills as DuckDB SQL over the landed tables: for every reading, all versions committed by its day are ranked.
BILL_BY_CONTRACT_VERSION_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS i, * FROM ({conformed_sql("consumption_monthly")}) WHERE co_consumption_date IS NOT NULL),
v AS (SELECT 'I' AS op, 0 AS seq, NULL::DATE AS day, {_TERMS}
      FROM (SELECT *, row_number() OVER (PARTITION BY contract_no ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in CONTRACT_TIE_ORDER)}) AS n
            FROM contract) WHERE n = 1
      UNION ALL SELECT op, seq, CAST(commit_ts AS DATE), {_TERMS} FROM contract_changes),
b AS (SELECT i, r.co_contract_no, co_consumption_date, co_kwh_month, v.*,
             row_number() OVER (PARTITION BY i ORDER BY seq DESC NULLS LAST) AS n
      FROM r LEFT JOIN v ON v.contract_no = r.co_contract_no AND (day IS NULL OR day <= co_consumption_date)),
t AS (SELECT business_partner_no AS k, min(lower(trim(business_partner_type))) AS kind FROM business_partner GROUP BY 1),
p AS (SELECT k, rate_per_kwh AS rate FROM t JOIN customer_profiles ON lower(trim(profile_name)) = kind),
w AS (SELECT *, coalesce(op <> 'D' AND coalesce(co_consumption_date >= {date_sql("contract_start_date")}, true)
                         AND coalesce(co_consumption_date < {date_sql("contract_end_date")}, true), false) AS applies FROM b WHERE n = 1)
SELECT co_contract_no AS contract_no, co_consumption_date AS billing_date, co_kwh_month AS billing_kwh,
       CASE WHEN applies THEN seq END AS version_seq, CASE WHEN applies THEN business_partner_no END AS business_partner_no,
       CASE WHEN applies THEN rate END AS rate, CASE WHEN applies THEN co_kwh_month * rate END AS billing_amount,
       CASE WHEN applies THEN CASE WHEN coalesce({flag_sql("contract_ebill_flag")}, false) THEN 'email' ELSE 'paper' END END AS billing_type
FROM w LEFT JOIN p ON p.k = w.business_partner_no"""
