"""One search document per customer: contact data, contracts and activities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.sql_text import conformed_sql
from gridlake.operators.activities import CUSTOMER_TIMELINE_SQL, customer_timeline
from gridlake.operators.attributes import CUSTOMER_DEBT_SQL, KEY, customer_debt

CONTRACT_ENTRIES = "array<struct<contract_no:bigint,start_date:date,end_date:date,switch_date:date,bills:bigint>>"
ACTIVITY_ENTRIES = "array<struct<activity_type:string,events:bigint,first_date:date,last_date:date>>"
DOCUMENT_SCHEMA = (f"{KEY} bigint, emails array<string>, telephones array<string>, addresses array<string>, "
                   f"contracts {CONTRACT_ENTRIES}, activities {ACTIVITY_ENTRIES}, billed double, paid double")


def _texts(column: str) -> Column:
    return F.sort_array(F.collect_set(column))


def customer_documents(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per partner number of the conformed partner table.

    Contact texts are distinct and sorted.  There is one entry per contract
    number with its earliest start, latest end, latest switch and number of
    bills, and one per activity type with its count and date range.  Bills and
    activities are counted before they meet the customers, so what is gathered
    per customer is as long as its list of contracts.  Lists are empty, not
    NULL, and amounts 0, where a customer has nothing."""
    contacts = tables["business_partner"].where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        _texts("business_partner_email").alias("emails"), _texts("business_partner_telephone").alias("telephones"),
        _texts("business_partner_address").alias("addresses"))

    switches = tables["supplier_switch"].groupBy(F.col("s_contract_no").alias("contract_no")).agg(
        F.max("s_switch_date").alias("switch_date"))
    bills = tables["billing"].groupBy(F.col("b_contract_no").alias("contract_no")).agg(
        F.count(F.lit(1)).alias("bills"))
    contracts = tables["contract"].groupBy(
        F.col("c_business_partner_no").alias(KEY), F.col("c_contract_no").alias("contract_no"),
    ).agg(F.min("c_contract_start_date").alias("start_date"), F.max("c_contract_end_date").alias("end_date"))
    entries = contracts.join(switches, "contract_no", "left").join(bills, "contract_no", "left").groupBy(KEY).agg(
        F.sort_array(F.collect_list(F.struct("contract_no", "start_date", "end_date", "switch_date",
                                             F.coalesce("bills", F.lit(0)).alias("bills")))).alias("contracts"))

    activities = customer_timeline(tables).groupBy(KEY, "activity_type").agg(
        F.count(F.lit(1)).alias("events"), F.min("activity_date").alias("first_date"),
        F.max("activity_date").alias("last_date"),
    ).groupBy(KEY).agg(F.sort_array(F.collect_list(
        F.struct("activity_type", "events", "first_date", "last_date"))).alias("activities"))

    joined = contacts
    for part in (entries, activities, customer_debt(tables["billing"], tables["payment"])):
        joined = joined.join(part, KEY, "left")
    return joined.select(
        KEY, "emails", "telephones", "addresses",
        F.coalesce("contracts", F.array().cast(CONTRACT_ENTRIES)).alias("contracts"),
        F.coalesce("activities", F.array().cast(ACTIVITY_ENTRIES)).alias("activities"),
        F.coalesce("billed", F.lit(0.0)).alias("billed"), F.coalesce("paid", F.lit(0.0)).alias("paid"))


# DuckDB statement of the documents, over the landed tables as views.
CUSTOMER_DOCUMENTS_SQL = f"""WITH bp AS ({conformed_sql("business_partner")}),
k AS (SELECT business_partner_no,
             coalesce(list_sort(list(DISTINCT business_partner_email) FILTER (business_partner_email IS NOT NULL)), []) AS emails,
             coalesce(list_sort(list(DISTINCT business_partner_telephone) FILTER (business_partner_telephone IS NOT NULL)), [])
                 AS telephones,
             coalesce(list_sort(list(DISTINCT business_partner_address) FILTER (business_partner_address IS NOT NULL)), [])
                 AS addresses
      FROM bp WHERE business_partner_no IS NOT NULL GROUP BY 1),
s AS (SELECT s_contract_no AS n, max(s_switch_date) AS d FROM ({conformed_sql("supplier_switch")}) GROUP BY 1),
b AS (SELECT contract_no AS n, count(*) AS bills FROM billing GROUP BY 1),
c AS (SELECT c_business_partner_no, c_contract_no AS n, min(c_contract_start_date) AS s, max(c_contract_end_date) AS e
      FROM ({conformed_sql("contract")}) GROUP BY 1, 2),
cl AS (SELECT c_business_partner_no AS business_partner_no, list({{'contract_no': c.n, 'start_date': c.s, 'end_date': c.e,
              'switch_date': s.d, 'bills': coalesce(b.bills, 0)}} ORDER BY c.n) AS contracts
       FROM c LEFT JOIN s USING (n) LEFT JOIN b USING (n) GROUP BY 1),
a AS (SELECT business_partner_no, activity_type, count(*) AS n, min(activity_date) AS lo, max(activity_date) AS hi
      FROM ({CUSTOMER_TIMELINE_SQL}) GROUP BY 1, 2),
al AS (SELECT business_partner_no, list({{'activity_type': activity_type, 'events': n, 'first_date': lo, 'last_date': hi}}
              ORDER BY activity_type) AS activities FROM a GROUP BY 1),
d AS ({CUSTOMER_DEBT_SQL})
SELECT k.business_partner_no, emails, telephones, addresses, coalesce(contracts, []) AS contracts,
       coalesce(activities, []) AS activities, coalesce(billed, 0) AS billed, coalesce(paid, 0) AS paid
FROM k LEFT JOIN cl USING (business_partner_no) LEFT JOIN al USING (business_partner_no)
LEFT JOIN d USING (business_partner_no)"""
