"""Per-customer attributes: contract, switch, billing and payment summaries.

Each child table is summarised by the partner number on its own, then the
summaries are left-joined to the partner rows.  Bills and payments, the large
tables, need only sums and counts, so they stay in fixed-width hash
aggregation; lists are built from contracts and switches alone.  Partial
aggregation happens before each shuffle, so a customer that holds a large
share of the bills costs one row per map task.  A query that uses the columns
of some summaries only does not read the tables of the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.dates import has_ended, is_open_ended, whole_years

KEY = "business_partner_no"

PARTNER_COLUMNS = [
    "business_partner_no",
    "business_partner_name",
    "business_partner_lastname",
    "business_partner_telephone",
    "business_partner_email",
    "business_partner_birthdate",
    "relation_start_date",
]

SUMMARY_COLUMNS = [
    "contract_amount",
    "contracts",
    "contracts_act",
    "amount_act",
    "switch_amount",
    "switch_dates",
    "avg_billing",
    "avg_kwh",
    "bill_qty",
    "payment_qty",
]

ATTRIBUTE_COLUMNS = PARTNER_COLUMNS + SUMMARY_COLUMNS


def active_contracts(contract: DataFrame) -> DataFrame:
    """Contract rows whose end date lies in the year 9999 (still running)."""
    return contract.where(is_open_ended("c_contract_end_date"))


def ended_contracts(contract: DataFrame) -> DataFrame:
    """Contract rows with a real end date (NULL end dates are neither active nor ended)."""
    return contract.where(has_ended("c_contract_end_date"))


def contract_summary(contract: DataFrame) -> DataFrame:
    """Per partner number: contract_amount (row count), contracts (sorted
    distinct numbers) and first_contract_date; amount_act, contracts_act and
    first_contract_act_date are the same over running contracts, NULL where a
    customer has none."""
    running = is_open_ended("c_contract_end_date")
    active = F.count(F.when(running, 1))
    return contract.groupBy(F.col("c_business_partner_no").alias(KEY)).agg(
        F.count(F.lit(1)).alias("contract_amount"),
        F.sort_array(F.collect_set("c_contract_no")).alias("contracts"),
        F.min("c_contract_start_date").alias("first_contract_date"),
        F.when(active > 0, active).alias("amount_act"),
        F.when(active > 0, F.sort_array(F.collect_set(F.when(running, F.col("c_contract_no"))))).alias("contracts_act"),
        F.min(F.when(running, F.col("c_contract_start_date"))).alias("first_contract_act_date"),
    )


def switch_summary(switch: DataFrame) -> DataFrame:
    """Per partner number: switch_amount (row count) and switch_dates (sorted, repeats kept)."""
    return switch.groupBy(F.col("s_business_partner_no").alias(KEY)).agg(
        F.count(F.lit(1)).alias("switch_amount"), F.sort_array(F.collect_list("s_switch_date")).alias("switch_dates"))


def billing_summary(billing: DataFrame) -> DataFrame:
    """Per partner number: avg_billing and avg_kwh per bill, bill_qty (bills
    with a date) and billed (total amount)."""
    return billing.groupBy(F.col("b_business_partner_no").alias(KEY)).agg(
        F.avg("b_billing_amount").alias("avg_billing"), F.avg("b_billing_kwh").alias("avg_kwh"),
        F.count("b_billing_date").alias("bill_qty"), F.sum("b_billing_amount").alias("billed"))


def payment_summary(payment: DataFrame) -> DataFrame:
    """Per partner number: payment_qty (payments with a date) and paid (total amount)."""
    return payment.groupBy(F.col("p_business_partner_no").alias(KEY)).agg(
        F.count("p_payment_date").alias("payment_qty"), F.sum("p_payment_amount").alias("paid"))


def with_summaries(partner: DataFrame, contract: DataFrame, switch: DataFrame, billing: DataFrame,
                   payment: DataFrame) -> DataFrame:
    """Partner rows (repeats stay repeated) with the columns of all four
    summaries.  A customer without rows of a table gets NULL for that table's
    columns, never 0 or an empty list; child rows without a partner row
    vanish."""
    joined = partner.select(*PARTNER_COLUMNS)
    for summary in (contract_summary(contract), switch_summary(switch), billing_summary(billing),
                    payment_summary(payment)):
        joined = joined.join(summary, KEY, "left")
    return joined


def customer_attributes(partner: DataFrame, contract: DataFrame, switch: DataFrame,
                        billing: DataFrame, payment: DataFrame) -> DataFrame:
    """The attribute table: one row per partner row, contact columns plus the
    summaries.  Inputs are conformed tables."""
    return with_summaries(partner, contract, switch, billing, payment).select(*ATTRIBUTE_COLUMNS)


def monthly_sums(billing: DataFrame) -> DataFrame:
    """Billed amount and kWh per customer and calendar month of dated bills.

    The bill-sized table is reduced here, partially before the shuffle;
    yearly and monthly averages both start from this result, so a plan that
    needs both reads the bills once and reuses the shuffle."""
    return (
        billing.where(F.col("b_billing_date").isNotNull())
        .groupBy(F.col("b_business_partner_no").alias(KEY), F.trunc("b_billing_date", "month").alias("month"))
        .agg(F.sum("b_billing_amount").alias("amount"), F.sum("b_billing_kwh").alias("kwh"))
    )


def yearly_averages(billing: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Per customer with a dated bill: mean yearly billed amount and kWh over
    the calendar years with bills (``years``).  A year whose values are all
    NULL has a NULL sum and does not enter the mean."""
    months = months if months is not None else monthly_sums(billing)
    per_year = months.groupBy(KEY, F.year("month").alias("year")).agg(
        F.sum("amount").alias("amount"), F.sum("kwh").alias("kwh"))
    return per_year.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("years"), F.avg("amount").alias("avg_billing_year"),
        F.avg("kwh").alias("avg_kwh_year"))


def monthly_averages(billing: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """As yearly_averages, per calendar month (year and month) of the bill date."""
    months = months if months is not None else monthly_sums(billing)
    return months.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("months"), F.avg("amount").alias("avg_billing_month"),
        F.avg("kwh").alias("avg_kwh_month"))


def customer_debt(billing: DataFrame, payment: DataFrame) -> DataFrame:
    """Per partner number in either table: billed, paid and debt = billed - paid.

    Amounts are unioned with their side and summed once; a missing side
    counts as zero and no bill is matched to a payment."""
    amounts = billing.select(
        F.col("b_business_partner_no").alias(KEY), F.col("b_billing_amount").alias("billed"),
        F.lit(None).cast("double").alias("paid"),
    ).unionAll(
        payment.select(
            F.col("p_business_partner_no").alias(KEY), F.lit(None).cast("double").alias("billed"),
            F.col("p_payment_amount").alias("paid"),
        )
    )
    sums = amounts.groupBy(KEY).agg(
        F.coalesce(F.sum("billed"), F.lit(0.0)).alias("billed"),
        F.coalesce(F.sum("paid"), F.lit(0.0)).alias("paid"),
    )
    return sums.select(KEY, "billed", "paid", (F.col("billed") - F.col("paid")).alias("debt"))


EXTENDED_COLUMNS = ATTRIBUTE_COLUMNS + [
    "first_contract_date",
    "first_contract_act_date",
    "years_since_creation",
    "avg_billing_year",
    "avg_kwh_year",
    "avg_billing_month",
    "avg_kwh_month",
    "customer_debt",
]


def customer_attributes_extended(partner: DataFrame, contract: DataFrame, switch: DataFrame,
                                 billing: DataFrame, payment: DataFrame, as_of) -> DataFrame:
    """The attribute table plus first-contract dates, whole years as customer
    at ``as_of``, yearly and monthly averages and debt: billed minus paid, a
    missing side as 0, NULL without bills and payments.  Both averages come
    from one monthly reduction of the bills, so bills are read twice and
    payments once."""
    months = monthly_sums(billing)
    yearly = yearly_averages(billing, months).drop("years")
    monthly = monthly_averages(billing, months).drop("months")
    joined = with_summaries(partner, contract, switch, billing, payment) \
        .join(yearly, KEY, "left").join(monthly, KEY, "left")
    has_amounts = F.col("bill_qty").isNotNull() | F.col("payment_qty").isNotNull()
    debt = F.coalesce("billed", F.lit(0.0)) - F.coalesce("paid", F.lit(0.0))
    return joined.withColumns({
        "years_since_creation": whole_years("relation_start_date", F.lit(str(as_of)).cast("date")),
        "customer_debt": F.when(has_amounts, debt),
    }).select(*EXTENDED_COLUMNS)


# ---------------------------------------------------------------- result statements (DuckDB)
# Each statement reads the landed tables as views named like the tables and
# states what the matching function returns; tests compare the two.

def _result_statements(contract_sql: str | None = None):
    from gridlake.functions.sql_text import conformed_sql

    sources = {"bp": conformed_sql("business_partner"), "co": contract_sql or conformed_sql("contract"),
               "sw": conformed_sql("supplier_switch"), "bi": conformed_sql("billing"), "pa": conformed_sql("payment")}
    ctes = ", ".join(f"{alias} AS ({sql})" for alias, sql in sources.items())
    summaries = f"""
    cs AS (SELECT c_business_partner_no AS k, count(*) AS contract_amount,
                  list_sort(list_distinct(list(c_contract_no))) AS contracts,
                  min(c_contract_start_date) AS first_contract_date
           FROM co GROUP BY 1),
    ca AS (SELECT c_business_partner_no AS k, count(*) AS amount_act,
                  list_sort(list_distinct(list(c_contract_no))) AS contracts_act,
                  min(c_contract_start_date) AS first_contract_act_date
           FROM co WHERE year(c_contract_end_date) = 9999 GROUP BY 1),
    ss AS (SELECT s_business_partner_no AS k, count(*) AS switch_amount,
                  coalesce(list_sort(list(s_switch_date) FILTER (WHERE s_switch_date IS NOT NULL)), []) AS switch_dates
           FROM sw GROUP BY 1),
    bs AS (SELECT b_business_partner_no AS k, avg(b_billing_amount) AS avg_billing, avg(b_billing_kwh) AS avg_kwh,
                  count(b_billing_date) AS bill_qty
           FROM bi GROUP BY 1),
    ps AS (SELECT p_business_partner_no AS k, count(p_payment_date) AS payment_qty FROM pa GROUP BY 1)"""
    attributes = f"""WITH {ctes}, {summaries}
SELECT bp.business_partner_no, business_partner_name, business_partner_lastname, business_partner_telephone,
       business_partner_email, business_partner_birthdate, relation_start_date,
       contract_amount, contracts, contracts_act, amount_act, switch_amount, switch_dates,
       avg_billing, avg_kwh, bill_qty, payment_qty
FROM bp LEFT JOIN cs ON cs.k = bp.business_partner_no LEFT JOIN ca ON ca.k = bp.business_partner_no
LEFT JOIN ss ON ss.k = bp.business_partner_no LEFT JOIN bs ON bs.k = bp.business_partner_no
LEFT JOIN ps ON ps.k = bp.business_partner_no"""
    yearly = f"""WITH bi AS ({conformed_sql("billing")}),
y AS (SELECT b_business_partner_no AS k, year(b_billing_date) AS y, sum(b_billing_amount) AS a, sum(b_billing_kwh) AS w
      FROM bi WHERE b_billing_date IS NOT NULL GROUP BY 1, 2)
SELECT k AS business_partner_no, count(*) AS years, avg(a) AS avg_billing_year, avg(w) AS avg_kwh_year FROM y GROUP BY 1"""
    monthly = f"""WITH bi AS ({conformed_sql("billing")}),
m AS (SELECT b_business_partner_no AS k, date_trunc('month', b_billing_date) AS m, sum(b_billing_amount) AS a,
             sum(b_billing_kwh) AS w
      FROM bi WHERE b_billing_date IS NOT NULL GROUP BY 1, 2)
SELECT k AS business_partner_no, count(*) AS months, avg(a) AS avg_billing_month, avg(w) AS avg_kwh_month
FROM m GROUP BY 1"""
    debt = f"""WITH bi AS ({conformed_sql("billing")}), pa AS ({conformed_sql("payment")}),
u AS (SELECT b_business_partner_no AS k, b_billing_amount AS billed, NULL::DOUBLE AS paid FROM bi
      UNION ALL SELECT p_business_partner_no, NULL::DOUBLE, p_payment_amount FROM pa),
s AS (SELECT k, coalesce(sum(billed), 0) AS billed, coalesce(sum(paid), 0) AS paid FROM u GROUP BY 1)
SELECT k AS business_partner_no, billed, paid, billed - paid AS debt FROM s"""
    extended = f"""WITH {ctes}, {summaries},
y AS (SELECT k, avg(a) AS avg_billing_year, avg(w) AS avg_kwh_year FROM (
        SELECT b_business_partner_no AS k, year(b_billing_date) AS y, sum(b_billing_amount) AS a,
               sum(b_billing_kwh) AS w FROM bi WHERE b_billing_date IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
m AS (SELECT k, avg(a) AS avg_billing_month, avg(w) AS avg_kwh_month FROM (
        SELECT b_business_partner_no AS k, date_trunc('month', b_billing_date) AS m, sum(b_billing_amount) AS a,
               sum(b_billing_kwh) AS w FROM bi WHERE b_billing_date IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
d AS (SELECT k, coalesce(sum(billed), 0) - coalesce(sum(paid), 0) AS customer_debt FROM (
        SELECT b_business_partner_no AS k, b_billing_amount AS billed, NULL::DOUBLE AS paid FROM bi
        UNION ALL SELECT p_business_partner_no, NULL::DOUBLE, p_payment_amount FROM pa) GROUP BY 1)
SELECT bp.business_partner_no, business_partner_name, business_partner_lastname, business_partner_telephone,
       business_partner_email, business_partner_birthdate, relation_start_date,
       contract_amount, contracts, contracts_act, amount_act, switch_amount, switch_dates,
       avg_billing, avg_kwh, bill_qty, payment_qty, first_contract_date, first_contract_act_date,
       CAST(CASE WHEN relation_start_date IS NULL THEN NULL
            ELSE datediff('year', relation_start_date, DATE '2025-01-01')
                 - CASE WHEN strftime(DATE '2025-01-01', '%m%d') < strftime(relation_start_date, '%m%d')
                         AND NOT (strftime(relation_start_date, '%m%d') = '0229'
                                  AND strftime(DATE '2025-01-01', '%m%d') = '0228') THEN 1 ELSE 0 END END AS INTEGER)
           AS years_since_creation,
       avg_billing_year, avg_kwh_year, avg_billing_month, avg_kwh_month, customer_debt
FROM bp LEFT JOIN cs ON cs.k = bp.business_partner_no LEFT JOIN ca ON ca.k = bp.business_partner_no
LEFT JOIN ss ON ss.k = bp.business_partner_no LEFT JOIN bs ON bs.k = bp.business_partner_no
LEFT JOIN ps ON ps.k = bp.business_partner_no LEFT JOIN y ON y.k = bp.business_partner_no
LEFT JOIN m ON m.k = bp.business_partner_no LEFT JOIN d ON d.k = bp.business_partner_no"""
    return attributes, yearly, monthly, debt, extended


(CUSTOMER_ATTRIBUTES_SQL, YEARLY_AVERAGES_SQL, MONTHLY_AVERAGES_SQL, CUSTOMER_DEBT_SQL,
 CUSTOMER_ATTRIBUTES_EXTENDED_SQL) = _result_statements()


def _after_changes_sql() -> str:
    from gridlake.operators.changes import APPLY_CONTRACT_CHANGES_SQL

    state = ("SELECT c_business_partner_no, c_contract_no, c_contract_type, c_contract_start_date, "
             f"c_contract_end_date, c_contract_ebill_flag FROM ({APPLY_CONTRACT_CHANGES_SQL})")
    return _result_statements(state)[0]


# The attribute table over the contract state after applying the captured changes.
ATTRIBUTES_AFTER_CHANGES_SQL = _after_changes_sql()
