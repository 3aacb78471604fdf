"""Settling bills with payments, oldest first.

Think of a customer's charges laid end to end along a line of money, and its
credits along the same line: a charge and a credit share the money where they
overlap.  Where one starts, the pair covering that point changes, so every start
gives one row.  The pair at a point is the last charge and the last credit that
start at or before it.

Nothing compares all charges with all credits.  Starts are running totals, and
the line of a busy customer is cut into sections of about ``SECTION`` starts;
only the last charge and credit of each section are carried on to the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.parse import NUMBER_TEXT_PATTERN, parse_date
from gridlake.functions.sql_text import date_sql
from gridlake.operators.running import with_total_before

SECTION = 4096
_MONEY = "decimal(14,2)"
_TOTAL = "decimal(38,2)"


def exact_amount(text: str) -> Column:
    """A landed decimal in cents, rounded half away from zero; NULL for
    unreadable text, zero, and sizes from 10^12 on."""
    trimmed = F.trim(F.col(text))
    amount = F.when(trimmed.rlike(NUMBER_TEXT_PATTERN), trimmed.try_cast(_TOTAL))
    return F.when((amount != 0) & (F.abs(amount) < 10**12), amount.cast(_MONEY))


def _entries(billing: DataFrame, payment: DataFrame) -> DataFrame:
    """Charges and credits with their places in the order of settling."""
    bill, paid = exact_amount("billing_amount"), exact_amount("payment_amount")
    bills = billing.distinct().select(
        "business_partner_no", F.when(bill > 0, "charge").otherwise("credit").alias("side"), parse_date("billing_date").alias("date"),
        F.when(bill > 0, "").otherwise("credit_note").alias("kind"), F.col("billing_no").alias("number"), F.abs(bill).cast(_MONEY).alias("amount"))
    payments = payment.distinct().where(paid > 0).select(
        "business_partner_no", F.lit("credit").alias("side"), parse_date("payment_date").alias("date"), F.lit("payment").alias("kind"),
        F.col("payment_no").alias("number"), paid.alias("amount"))
    return bills.unionAll(payments).where("amount is not null")


def allocate_payments(billing: DataFrame, payment: DataFrame,
                      save: Callable[[str, DataFrame], DataFrame] = lambda name, rows: rows) -> DataFrame:
    """One row per charge and credit of a customer that share money, from the
    landed tables.  Charges are bills above zero; credits are payments and
    bills below zero.  What stays unpaid of a charge has no credit; what is
    left of a credit has no bill.  Rows landed identically count once.

    ``save`` takes the name and rows of each step that later ones read several
    times and returns them.  One that writes them and reads them back keeps
    amounts and dates from being parsed, and totals from being made, again."""
    entries = save("entries", _entries(billing, payment))
    placed = save("placed", with_total_before(entries, ["business_partner_no", "side"], ["date", "kind"], "number", ["amount"], "amount", "start"))
    sizes = entries.groupBy("business_partner_no").agg(
        F.count("*").alias("rows"), *(F.coalesce(F.sum(F.when(F.col("side") == side, F.col("amount"))), F.lit(0)).cast(_TOTAL).alias(side)
                                      for side in ("charge", "credit")))
    # behind its last charge and its last credit, a customer has an endless one without a number
    ends = sizes.select("business_partner_no", F.inline(F.array(*(
        F.struct(F.lit(side).alias("side"), F.lit(None).cast("string").alias("kind"), F.lit(None).cast("bigint").alias("number"),
                 F.lit(None).cast(_MONEY).alias("amount"), F.col(side).alias("start")) for side in ("charge", "credit")))))
    starts = placed.select("business_partner_no", "side", "kind", "number", "amount", F.col("start").cast(_TOTAL).alias("start")).unionByName(ends)
    width = F.greatest("charge", "credit").cast("double") / (F.floor(F.col("rows") / SECTION) + 1)
    sections = sizes.select(F.col("business_partner_no").alias("customer"), width.alias("width"))
    sectioned = starts.join(sections.hint("rebalance"), F.col("business_partner_no").eqNullSafe(F.col("customer"))).select(
        F.coalesce("business_partner_no", F.lit(-(2**63))).alias("customer"), "business_partner_no",
        F.floor(F.col("start").cast("double") / F.col("width")).alias("section"), "side", "start",
        F.struct("start", (F.col("start") + F.col("amount")).cast(_TOTAL).alias("end"), "kind", "number").alias("entry"))

    sides = {side: F.max(F.when(F.col("side") == side, F.col("entry"))) for side in ("charge", "credit")}
    before = Window.partitionBy("customer").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    carried = sectioned.groupBy("customer", "section").agg(*(last.alias(side) for side, last in sides.items())).select(
        "customer", "section", *(F.max(side).over(before).alias(f"former_{side}") for side in sides))
    here = Window.partitionBy("customer", "section").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    pairs = sectioned.join(carried, ["customer", "section"]).select(
        "business_partner_no", "side", "start", *(F.coalesce(last.over(here), F.col(f"former_{side}")).alias(side) for side, last in sides.items()))
    shared = F.least("charge.end", "credit.end") - F.col("start")
    # where both start at one point, the charge speaks for the pair; behind both ends there is nothing left
    counted = ((F.col("side") == "charge") | (F.col("charge.start") < F.col("start"))) & shared.isNotNull()
    return pairs.where(counted).select("business_partner_no", F.col("charge.number").alias("billing_no"), F.col("credit.kind").alias("credit_type"),
                                       F.col("credit.number").alias("credit_no"), shared.cast("decimal(18,2)").alias("amount"))


def _amount_sql(column: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({column}), '{NUMBER_TEXT_PATTERN}') THEN "
            f"round(CASE WHEN {column} ILIKE '%e%' THEN CAST(TRY_CAST(trim({column}) AS DOUBLE) AS DECIMAL(38,12)) "
            f"ELSE TRY_CAST(trim({column}) AS DECIMAL(38,12)) END, 2) END")


# The same allocation as DuckDB SQL over the landed tables: overlaps of running totals.
ALLOCATE_PAYMENTS_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM billing), p AS (SELECT DISTINCT * FROM payment),
e AS (SELECT business_partner_no AS k, CASE WHEN a > 0 THEN 0 ELSE 1 END AS side, {date_sql("billing_date")} AS d,
             CASE WHEN a < 0 THEN 'credit_note' END AS kind, billing_no AS n, abs(a) AS a
      FROM (SELECT *, {_amount_sql("billing_amount")} AS a FROM b) WHERE a <> 0 AND abs(a) < 1e12
      UNION ALL
      SELECT business_partner_no, 1, {date_sql("payment_date")}, 'payment', payment_no, a
      FROM (SELECT *, {_amount_sql("payment_amount")} AS a FROM p) WHERE a > 0 AND a < 1e12),
r AS (SELECT k, side, kind, n, a, sum(a) OVER (PARTITION BY k, side ORDER BY d NULLS LAST, kind, n, a ROWS UNBOUNDED PRECEDING) AS till FROM e),
x AS (SELECT k, side, kind, n, till - a AS since, till FROM r
      UNION ALL SELECT k, s.side, NULL, NULL, coalesce(sum(a) FILTER (WHERE r.side = s.side), 0), 1e18
      FROM r, (VALUES (0), (1)) s(side) GROUP BY 1, 2)
SELECT c.k AS business_partner_no, c.n AS billing_no, q.kind AS credit_type, q.n AS credit_no,
       CAST(least(c.till, q.till) - greatest(c.since, q.since) AS DECIMAL(18,2)) AS amount
FROM x c JOIN x q ON c.k = q.k AND c.side = 0 AND q.side = 1 AND c.since < q.till AND q.since < c.till
WHERE c.n IS NOT NULL OR q.n IS NOT NULL"""
