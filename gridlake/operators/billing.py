"""Billing rules as table operators: calendar, rating, due dates, switches,
reconciliation and per-customer ordering.

They work on conformed tables, whether real or generated.  Lookups that
are customer- or contract-sized are pre-aggregated to one row per key
before they meet the bill-sized tables, so a join never multiplies bills.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.dates import as_date
from gridlake.functions.parse import normalise_label
from gridlake.operators.running import with_total_before
from gridlake.operators.sizing import broadcast_if_small

BILL_COLUMNS = [
    "b_business_partner_no", "b_contract_no", "b_billing_no", "b_billing_date", "b_billing_type",
    "b_billing_kwh", "b_billing_amount",
]


def schedule_day(start: Column, offset: Column) -> Column:
    """Billing day of month ``offset`` months after ``start``.

    The start day is kept in the first month, capped at 30 afterwards and at
    28 from the first February after the start on; a shortened day never
    grows back."""
    d = F.dayofmonth(start)
    m = F.month(start)
    first_february = F.pmod(F.lit(1) - m, F.lit(12)) + 1
    return (
        F.when(offset == 0, d)
        .when(offset >= first_february, F.least(d, F.lit(28)))
        .otherwise(F.least(d, F.lit(30)))
    )


def billing_schedule(contract: DataFrame, as_of) -> DataFrame:
    """Monthly billing dates of each contract row, from its start (included)
    to the earlier of its end and ``as_of`` (excluded); ``billing_seq`` is
    1-based.  A narrow ``explode``; no shuffle."""
    start, end = F.col("c_contract_start_date"), F.col("c_contract_end_date")
    bound = F.least(end, as_date(as_of))
    months = F.months_between(F.trunc(bound, "month"), F.trunc(start, "month")).cast("int")
    valid = contract.where(start.isNotNull() & end.isNotNull() & (start < bound))
    expanded = valid.select(
        "c_business_partner_no", "c_contract_no", "c_contract_start_date", bound.alias("bound"),
        F.explode(F.sequence(F.lit(0), months)).alias("i"),
    )
    base = F.add_months(F.trunc(F.col("c_contract_start_date"), "month"), F.col("i"))
    day = schedule_day(F.col("c_contract_start_date"), F.col("i"))
    dated = expanded.select(
        "c_business_partner_no", "c_contract_no", (F.col("i") + 1).cast("int").alias("billing_seq"),
        F.make_date(F.year(base), F.month(base), day).alias("billing_date"), "bound",
    )
    return dated.where(F.col("billing_date") < F.col("bound")).drop("bound")


def customer_types(partner: DataFrame) -> DataFrame:
    """One row per partner number: its type ignoring case and outer blanks;
    when rows of one number disagree, the alphabetically first."""
    return partner.groupBy("business_partner_no").agg(
        F.min(normalise_label("business_partner_type")).alias("customer_type")
    )


def customer_profiles(partner: DataFrame, profiles: DataFrame) -> DataFrame:
    """Partner number with its matched profile row (NULL columns without a match)."""
    prof = profiles.withColumn("customer_type", normalise_label("profile_name"))
    return customer_types(partner).join(broadcast_if_small(prof, 10_000), "customer_type", "left")


def rate_bills(consumption: DataFrame, partner: DataFrame, contract: DataFrame, profiles: DataFrame,
               keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """One bill per meter reading: amount = kWh x the profile's rate
    (unrounded), type ``email`` when any row of the contract has a true
    e-bill flag, else ``paper``.  ``keep`` names reading columns to carry along."""
    rates = customer_profiles(partner, profiles).select(
        F.col("business_partner_no").alias("co_business_partner_no"), F.col("rate_per_kwh").alias("rate")
    )
    ebill = contract.groupBy(F.col("c_contract_no").alias("co_contract_no")).agg(
        F.bool_or(F.coalesce("c_contract_ebill_flag", F.lit(False))).alias("ebill")
    )
    # the rebalance step lets a join partition with a very busy customer be split
    joined = consumption.join(ebill, "co_contract_no", "left").join(rates.hint("rebalance"), "co_business_partner_no", "left")
    return joined.select(
        "co_business_partner_no", "co_contract_no",
        F.col("co_consumption_date").alias("billing_date"), F.col("co_kwh_month").alias("billing_kwh"),
        "rate", (F.col("co_kwh_month") * F.col("rate")).alias("billing_amount"),
        F.when(F.coalesce("ebill", F.lit(False)), F.lit("email")).otherwise(F.lit("paper")).alias("billing_type"),
        *keep,
    )


def consumption_from_bills(billing: DataFrame) -> DataFrame:
    """One meter reading per bill row, with the bill's date and kWh."""
    return billing.select(
        F.col("b_business_partner_no").alias("co_business_partner_no"),
        F.col("b_contract_no").alias("co_contract_no"),
        F.col("b_billing_date").alias("co_consumption_date"),
        F.col("b_billing_kwh").alias("co_kwh_month"),
    )


def payable_bills(billing: DataFrame, as_of, debt_days: int = 90) -> DataFrame:
    """Bills at least ``debt_days`` old on ``as_of``, with ``age_days``."""
    age = F.datediff(as_date(as_of), F.col("b_billing_date"))
    return billing.where(F.col("b_billing_date").isNotNull() & (age >= debt_days)).select(
        *BILL_COLUMNS, age.cast("int").alias("age_days")
    )


def unpaid_overdue_bills(billing: DataFrame, payment: DataFrame, as_of, debt_days: int = 90) -> DataFrame:
    """Payable bills whose number appears in no payment; a partial payment counts."""
    paid = payment.select(F.col("p_billing_no").alias("b_billing_no")).where(F.col("b_billing_no").isNotNull())
    due = payable_bills(billing, as_of, debt_days)
    return due.join(paid, "b_billing_no", "left_anti").select(
        "b_business_partner_no", "b_contract_no", "b_billing_no", "b_billing_date", "b_billing_amount", "age_days"
    )


def first_switch_dates(switch: DataFrame) -> DataFrame:
    """Earliest non-NULL switch date per contract number."""
    return switch.where(F.col("s_switch_date").isNotNull()).groupBy(
        F.col("s_contract_no").alias("b_contract_no")
    ).agg(F.min("s_switch_date").alias("switch_date"))


def bills_before_switch(billing: DataFrame, switch: DataFrame, scope: str = "contract") -> DataFrame:
    """Bills that predate their contract's first switch.

    ``scope="contract"``: a switched contract keeps bills dated strictly
    before its switch, other contracts keep all bills.  ``scope="customer"``:
    once a customer has any dated switch, only bills of its switched
    contracts dated before their switch remain."""
    firsts = first_switch_dates(switch)
    bills = billing.join(firsts, "b_contract_no", "left")
    before = F.col("b_billing_date").isNotNull() & (F.col("b_billing_date") < F.col("switch_date"))
    if scope == "contract":
        kept = bills.where(F.col("switch_date").isNull() | before)
    elif scope == "customer":
        switched = switch.where(F.col("s_switch_date").isNotNull()).select(
            F.col("s_business_partner_no").alias("b_business_partner_no")
        ).distinct().withColumn("customer_switched", F.lit(True))
        bills = bills.join(switched.hint("rebalance"), "b_business_partner_no", "left")
        kept = bills.where(F.col("customer_switched").isNull() | (F.col("switch_date").isNotNull() & before))
    else:
        raise ValueError("scope must be 'contract' or 'customer'")
    return kept.select(*BILL_COLUMNS)


def billing_reconciliation(billing: DataFrame, consumption: DataFrame) -> DataFrame:
    """Per (contract, date) in either table: rows and largest kWh on each
    side and a status: ``missing_reading``, ``missing_bill``,
    ``kwh_mismatch`` or ``match``.  Both sides are aggregated to one row per
    key before the full outer join, which then needs no further shuffle."""
    bills = billing.where(F.col("b_billing_date").isNotNull()).groupBy(
        F.col("b_contract_no").alias("contract_no"), F.col("b_billing_date").alias("date")
    ).agg(F.count(F.lit(1)).alias("bill_rows"), F.max("b_billing_kwh").alias("bill_kwh"))
    reads = consumption.where(F.col("co_consumption_date").isNotNull()).groupBy(
        F.col("co_contract_no").alias("contract_no"), F.col("co_consumption_date").alias("date")
    ).agg(F.count(F.lit(1)).alias("reading_rows"), F.max("co_kwh_month").alias("reading_kwh"))
    joined = bills.join(reads, ["contract_no", "date"], "full")
    bill_rows = F.coalesce("bill_rows", F.lit(0))
    reading_rows = F.coalesce("reading_rows", F.lit(0))
    status = (
        F.when(reading_rows == 0, "missing_reading")
        .when(bill_rows == 0, "missing_bill")
        .when(~F.col("bill_kwh").eqNullSafe(F.col("reading_kwh")), "kwh_mismatch")
        .otherwise("match")
    )
    return joined.select(
        "contract_no", "date", bill_rows.alias("bill_rows"), reading_rows.alias("reading_rows"),
        "bill_kwh", "reading_kwh", status.alias("status"),
    )


def order_by_date(df: DataFrame, key: str, date_col: str, id_col: str, position: str = "position",
                  tie_breakers: tuple[str, ...] = ()) -> DataFrame:
    """Numbers each key's rows by date (NULL dates last), then id, from 1.
    Rows equal in date and id are ordered by ``tie_breakers``.  A busy
    customer is spread over many tasks, its undated rows too."""
    before = with_total_before(df, [key], [date_col], id_col, list(tie_breakers), F.lit(1), "_before")
    return before.select(*df.columns, (F.col("_before") + 1).cast("int").alias(position))


def schedule_gaps(contract: DataFrame, billing: DataFrame, as_of) -> DataFrame:
    """Billing-calendar dates of each contract with no bill on that date
    (``missing_bill``) and dated bills on a date the calendar does not hold
    (``unscheduled_bill``).  Both sides are reduced to distinct (contract,
    date) pairs before the full outer join, which reuses their partitioning."""
    planned = billing_schedule(contract, as_of).select(
        F.col("c_contract_no").alias("contract_no"), F.col("billing_date").alias("date")).distinct() \
        .withColumn("planned", F.lit(True))
    issued = billing.where(F.col("b_billing_date").isNotNull()).select(
        F.col("b_contract_no").alias("contract_no"), F.col("b_billing_date").alias("date")).distinct() \
        .withColumn("issued", F.lit(True))
    both = planned.join(issued, ["contract_no", "date"], "full")
    status = F.when(F.col("issued").isNull(), F.lit("missing_bill")).when(
        F.col("planned").isNull(), F.lit("unscheduled_bill"))
    return both.select("contract_no", "date", status.alias("status")).where(F.col("status").isNotNull())


# Age bands of open debt, as (label, first day, last day); the last is open-ended.
DEBT_BANDS = [("0-30", 0, 30), ("31-90", 31, 90), ("91-180", 91, 180), ("181+", 181, None)]


def debt_band(age: Column) -> Column:
    expr = F.lit("undated")
    for label, lo, hi in reversed(DEBT_BANDS):
        cond = (age >= lo) if hi is None else (age >= lo) & (age <= hi)
        expr = F.when(cond, F.lit(label)).otherwise(expr)
    return expr


def debt_ageing(billing: DataFrame, payment: DataFrame, as_of) -> DataFrame:
    """Open billed amount per customer and age band on ``as_of``.

    Per bill number the bill is its largest parsed amount and earliest date
    (repeated or re-landed rows collapse); per payment number the largest
    parsed amount counts once.  A bill is open when its amount exceeds what
    its payments cover; its age is the days from its date to ``as_of``, and a bill
    without a readable date is in the band ``undated``.
    Bills and payments are reduced per number before they meet."""
    bills = billing.groupBy("b_billing_no").agg(
        F.min("b_business_partner_no").alias("business_partner_no"),
        F.max("b_billing_amount").alias("billed"), F.min("b_billing_date").alias("billing_date"))
    payments = payment.groupBy("p_payment_no").agg(
        F.min("p_billing_no").alias("b_billing_no"), F.max("p_payment_amount").alias("amount"))
    paid = payments.groupBy("b_billing_no").agg(F.sum("amount").alias("paid"))
    age = F.datediff(as_date(as_of), F.col("billing_date"))
    open_bills = bills.join(paid, "b_billing_no", "left").select(
        "business_partner_no", (F.col("billed") - F.coalesce("paid", F.lit(0.0))).alias("open"), age.alias("age"),
    ).where((F.col("open") > 0) & (F.col("age").isNull() | (F.col("age") >= 0)))
    return open_bills.groupBy("business_partner_no", debt_band(F.col("age")).alias("band")).agg(
        F.count(F.lit(1)).alias("open_bills"), F.sum("open").alias("open_amount"))


def billing_leakage(billing: DataFrame, consumption: DataFrame, partner: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per contract and year: billed amounts, the value of metered energy at
    the customer's rate, and the parts of each without a counterpart on the
    same contract and date (``unbilled`` readings, ``unmetered`` bills).

    Inputs are conformed tables without repeated rows; undated rows are left
    out and NULL values count as 0.  Both tables are summed per contract and
    date in one aggregate, which takes the place of a join."""
    rates = customer_profiles(partner, profiles).select(
        F.col("business_partner_no").alias("co_business_partner_no"), "rate_per_kwh").hint("rebalance")
    none = F.lit(None).cast("double")
    readings = consumption.join(rates, "co_business_partner_no", "left").select(
        F.col("co_contract_no").alias("contract_no"), F.col("co_consumption_date").alias("day"), none.alias("billed"),
        F.coalesce(F.col("co_kwh_month") * F.col("rate_per_kwh"), F.lit(0.0)).alias("metered"))
    bills = billing.select("b_contract_no", "b_billing_date", F.coalesce("b_billing_amount", F.lit(0.0)), none)
    days = readings.unionAll(bills).where(F.col("day").isNotNull()).groupBy("contract_no", "day").agg(
        F.sum("billed").alias("billed"), F.sum("metered").alias("metered"))

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0.0))

    billed, metered = F.col("billed"), F.col("metered")
    return days.groupBy("contract_no", F.year("day").alias("year")).agg(
        total(billed).alias("billed"), total(metered).alias("metered"),
        total(F.when(billed.isNull(), metered)).alias("unbilled"),
        total(F.when(metered.isNull(), billed)).alias("unmetered"))


# ---------------------------------------------------------------- result statements (DuckDB)

def _result_statements() -> dict[str, str]:
    from gridlake.functions.sql_text import conformed_sql

    c, b, p = conformed_sql("contract"), conformed_sql("billing"), conformed_sql("payment")
    s, co, bp = conformed_sql("supplier_switch"), conformed_sql("consumption_monthly"), conformed_sql("business_partner")
    bill_cols = ", ".join(BILL_COLUMNS)
    out = {}
    out["billing_schedule"] = f"""WITH c AS ({c}),
v AS (SELECT c_business_partner_no, c_contract_no, c_contract_start_date AS s,
             least(c_contract_end_date, DATE '2025-01-01') AS bound FROM c
      WHERE c_contract_start_date IS NOT NULL AND c_contract_end_date IS NOT NULL),
e AS (SELECT *, unnest(range(0, 1 + datediff('month', date_trunc('month', s), date_trunc('month', bound)))) AS i
      FROM v WHERE s < bound),
d AS (SELECT *, date_trunc('month', s) + to_months(CAST(i AS INTEGER)) AS base FROM e)
SELECT c_business_partner_no, c_contract_no, CAST(i + 1 AS INTEGER) AS billing_seq, billing_date FROM (
  SELECT *, make_date(year(base), month(base),
         CASE WHEN i = 0 THEN day(s) WHEN i >= ((1 - month(s)) % 12 + 12) % 12 + 1 THEN least(day(s), 28)
              ELSE least(day(s), 30) END) AS billing_date FROM d) WHERE billing_date < bound"""
    out["rate_bills"] = f"""WITH co AS ({co}), bp AS ({bp}), c AS ({c}),
t AS (SELECT business_partner_no, min(lower(trim(business_partner_type))) AS ty FROM bp GROUP BY 1),
r AS (SELECT t.business_partner_no, pr.rate_per_kwh AS rate FROM t
      LEFT JOIN customer_profiles pr ON lower(trim(pr.profile_name)) = t.ty),
e AS (SELECT c_contract_no, bool_or(coalesce(c_contract_ebill_flag, false)) AS ebill FROM c GROUP BY 1)
SELECT co_business_partner_no, co_contract_no, co_consumption_date AS billing_date, co_kwh_month AS billing_kwh,
       r.rate, co_kwh_month * r.rate AS billing_amount,
       CASE WHEN coalesce(e.ebill, false) THEN 'email' ELSE 'paper' END AS billing_type
FROM co LEFT JOIN r ON r.business_partner_no = co.co_business_partner_no
LEFT JOIN e ON e.c_contract_no = co.co_contract_no"""
    out["consumption_from_bills"] = f"""SELECT b_business_partner_no AS co_business_partner_no,
       b_contract_no AS co_contract_no, b_billing_date AS co_consumption_date, b_billing_kwh AS co_kwh_month
FROM ({b})"""
    payable = f"""SELECT {bill_cols}, CAST(datediff('day', b_billing_date, DATE '2025-01-01') AS INTEGER) AS age_days
FROM ({b}) WHERE b_billing_date IS NOT NULL AND datediff('day', b_billing_date, DATE '2025-01-01') >= 90"""
    out["payable_bills"] = payable
    out["unpaid_overdue_bills"] = f"""WITH d AS ({payable}), pa AS ({p})
SELECT b_business_partner_no, b_contract_no, b_billing_no, b_billing_date, b_billing_amount, age_days FROM d
WHERE NOT EXISTS (SELECT 1 FROM pa WHERE pa.p_billing_no = d.b_billing_no)"""
    readings = co.replace("FROM consumption_monthly", "FROM (SELECT DISTINCT * FROM consumption_monthly)")
    out["billing_leakage"] = f"""WITH bp AS ({bp}),
t AS (SELECT business_partner_no AS k, min(lower(trim(business_partner_type))) AS ty FROM bp GROUP BY 1),
r AS (SELECT k, rate_per_kwh AS rate FROM t JOIN customer_profiles pr ON lower(trim(pr.profile_name)) = t.ty),
m AS (SELECT co_contract_no AS n, co_consumption_date AS d, coalesce(co_kwh_month * rate, 0) AS v
      FROM ({readings}) LEFT JOIN r ON r.k = co_business_partner_no WHERE co_consumption_date IS NOT NULL),
b AS (SELECT b_contract_no AS n, b_billing_date AS d, coalesce(b_billing_amount, 0) AS v
      FROM ({b.replace("FROM billing", "FROM (SELECT DISTINCT * FROM billing)")}) WHERE b_billing_date IS NOT NULL),
u AS (SELECT n, d, v AS billed, 0 AS metered, 0 AS unbilled,
             CASE WHEN (n, d) IN (SELECT (n, d) FROM m) THEN 0 ELSE v END AS unmetered FROM b
      UNION ALL SELECT n, d, 0, v, CASE WHEN (n, d) IN (SELECT (n, d) FROM b) THEN 0 ELSE v END, 0 FROM m)
SELECT n AS contract_no, CAST(year(d) AS INTEGER) AS year, sum(billed) AS billed, sum(metered) AS metered,
       sum(unbilled) AS unbilled, sum(unmetered) AS unmetered FROM u GROUP BY 1, 2"""
    firsts = f"""f AS (SELECT s_contract_no, min(s_switch_date) AS sw FROM ({s}) WHERE s_switch_date IS NOT NULL GROUP BY 1)"""
    out["bills_before_switch"] = f"""WITH {firsts}
SELECT {bill_cols} FROM ({b}) bi LEFT JOIN f ON f.s_contract_no = bi.b_contract_no
WHERE f.sw IS NULL OR (bi.b_billing_date IS NOT NULL AND bi.b_billing_date < f.sw)"""
    out["bills_before_switch_customer"] = f"""WITH {firsts},
k AS (SELECT DISTINCT s_business_partner_no FROM ({s}) WHERE s_switch_date IS NOT NULL)
SELECT {bill_cols} FROM ({b}) bi LEFT JOIN f ON f.s_contract_no = bi.b_contract_no
LEFT JOIN k ON k.s_business_partner_no = bi.b_business_partner_no
WHERE k.s_business_partner_no IS NULL
   OR (f.sw IS NOT NULL AND bi.b_billing_date IS NOT NULL AND bi.b_billing_date < f.sw)"""
    out["billing_reconciliation"] = f"""WITH
bs AS (SELECT b_contract_no AS k, b_billing_date AS d, count(*) AS n, max(b_billing_kwh) AS w FROM ({b})
       WHERE b_billing_date IS NOT NULL GROUP BY 1, 2),
rs AS (SELECT co_contract_no AS k, co_consumption_date AS d, count(*) AS n, max(co_kwh_month) AS w FROM ({co})
       WHERE co_consumption_date IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(bs.k, rs.k) AS contract_no, coalesce(bs.d, rs.d) AS date, coalesce(bs.n, 0) AS bill_rows,
       coalesce(rs.n, 0) AS reading_rows, bs.w AS bill_kwh, rs.w AS reading_kwh,
       CASE WHEN coalesce(rs.n, 0) = 0 THEN 'missing_reading' WHEN coalesce(bs.n, 0) = 0 THEN 'missing_bill'
            WHEN bs.w IS DISTINCT FROM rs.w THEN 'kwh_mismatch' ELSE 'match' END AS status
FROM bs FULL OUTER JOIN rs ON bs.k = rs.k AND bs.d = rs.d"""
    out["bill_sequence"] = f"""SELECT b_business_partner_no, b_billing_no, b_billing_date, b_billing_amount,
       CAST(row_number() OVER (PARTITION BY b_business_partner_no
            ORDER BY b_billing_date NULLS LAST, b_billing_no NULLS LAST, b_billing_amount NULLS LAST) AS INTEGER)
       AS position FROM ({b})"""
    out["payment_sequence"] = f"""SELECT p_business_partner_no, p_payment_no, p_billing_no, p_payment_date,
       p_payment_amount,
       CAST(row_number() OVER (PARTITION BY p_business_partner_no
            ORDER BY p_payment_date NULLS LAST, p_payment_no NULLS LAST, p_billing_no NULLS LAST,
                     p_payment_amount NULLS LAST) AS INTEGER) AS position FROM ({p})"""
    out["schedule_gaps"] = f"""WITH sched AS ({out["billing_schedule"]}),
pl AS (SELECT DISTINCT c_contract_no AS contract_no, billing_date AS date FROM sched),
isd AS (SELECT DISTINCT b_contract_no AS contract_no, b_billing_date AS date FROM ({b}) WHERE b_billing_date IS NOT NULL)
SELECT coalesce(pl.contract_no, isd.contract_no) AS contract_no, coalesce(pl.date, isd.date) AS date,
       CASE WHEN isd.contract_no IS NULL THEN 'missing_bill' ELSE 'unscheduled_bill' END AS status
FROM pl FULL OUTER JOIN isd ON pl.contract_no = isd.contract_no AND pl.date = isd.date
WHERE pl.contract_no IS NULL OR isd.contract_no IS NULL"""
    bands = " ".join(f"WHEN age >= {lo}" + (f" AND age <= {hi}" if hi is not None else "") + f" THEN '{label}'"
                     for label, lo, hi in DEBT_BANDS)
    out["debt_ageing"] = f"""WITH bi AS (SELECT b_billing_no, min(b_business_partner_no) AS k, max(b_billing_amount) AS billed,
                      min(b_billing_date) AS d FROM ({b}) GROUP BY 1),
py AS (SELECT p_payment_no, min(p_billing_no) AS bn, max(p_payment_amount) AS amount FROM ({p}) GROUP BY 1),
pd AS (SELECT bn, sum(amount) AS paid FROM py GROUP BY 1),
o AS (SELECT k, billed - coalesce(paid, 0) AS open, datediff('day', d, DATE '2025-01-01') AS age
      FROM bi LEFT JOIN pd ON pd.bn = bi.b_billing_no)
SELECT k AS business_partner_no, CASE {bands} ELSE 'undated' END AS band, count(*) AS open_bills, sum(open) AS open_amount
FROM o WHERE open > 0 AND (age >= 0 OR age IS NULL) GROUP BY 1, 2"""
    return out


_STATEMENTS = _result_statements()

# DuckDB statements of what each query returns, over the landed tables as views.
BILLING_SCHEDULE_SQL = _STATEMENTS["billing_schedule"]
RATE_BILLS_SQL = _STATEMENTS["rate_bills"]
CONSUMPTION_FROM_BILLS_SQL = _STATEMENTS["consumption_from_bills"]
PAYABLE_BILLS_SQL = _STATEMENTS["payable_bills"]
UNPAID_OVERDUE_BILLS_SQL = _STATEMENTS["unpaid_overdue_bills"]
BILLS_BEFORE_SWITCH_SQL = _STATEMENTS["bills_before_switch"]
BILLS_BEFORE_SWITCH_CUSTOMER_SQL = _STATEMENTS["bills_before_switch_customer"]
BILLING_RECONCILIATION_SQL = _STATEMENTS["billing_reconciliation"]
BILL_SEQUENCE_SQL = _STATEMENTS["bill_sequence"]
PAYMENT_SEQUENCE_SQL = _STATEMENTS["payment_sequence"]
SCHEDULE_GAPS_SQL = _STATEMENTS["schedule_gaps"]
DEBT_AGEING_SQL = _STATEMENTS["debt_ageing"]
BILLING_LEAKAGE_SQL = _STATEMENTS["billing_leakage"]
