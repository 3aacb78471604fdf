"""Checks on landed data: repeats, conflicting keys, unreadable text,
orphans, and summaries used to calibrate the customer profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.parse import is_bad_date, is_bad_number, normalise_label, parse_date, parse_number
from gridlake.operators.billing import customer_types

# Logical key, date columns and number columns of each landed table.
LANDING_CHECKS: dict[str, tuple[list[str], list[str], list[str]]] = {
    "business_partner": (["business_partner_no"], ["business_partner_birthdate", "business_partner_relation_start"], []),
    "contract": (["contract_no"], ["contract_start_date", "contract_end_date"], []),
    "billing": (["billing_no"], ["billing_date"], ["billing_kwh", "billing_amount"]),
    "payment": (["payment_no"], ["payment_date"], ["payment_amount"]),
    "supplier_switch": (["contract_no"], ["switch_date"], []),
    "consumption_monthly": (["contract_no", "c_date"], ["c_date"], ["kwh_month"]),
}


def _count_true(cols) -> F.Column:
    return reduce(lambda a, b: a + b, [c.cast("int") for c in cols], F.lit(0))


def table_quality(df: DataFrame, table_name: str, key: list[str], dates: list[str], numbers: list[str]) -> DataFrame:
    """One row: rows, repeated rows, keys held by two or more distinct rows,
    and unreadable date and number text (empty text counts as unreadable).

    Repeats collapse in the first aggregate (partially, before its shuffle);
    the key-level aggregate then only sees distinct rows."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).select(
        *key, "_n",
        _count_true([is_bad_date(c) for c in dates]).alias("_bad_dates"),
        _count_true([is_bad_number(c) for c in numbers]).alias("_bad_numbers"),
    )
    per_key = distinct_rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_versions"),
        F.sum("_n").alias("_rows"),
        F.sum(F.col("_n") * F.col("_bad_dates")).alias("_bad_dates"),
        F.sum(F.col("_n") * F.col("_bad_numbers")).alias("_bad_numbers"),
    )
    totals = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.when(F.col("_versions") >= 2, 1)).cast("bigint").alias("conflicting_keys"),
        F.coalesce(F.sum("_bad_dates"), F.lit(0)).cast("bigint").alias("bad_dates"),
        F.coalesce(F.sum("_bad_numbers"), F.lit(0)).cast("bigint").alias("bad_numbers"),
    )
    return totals.select(
        F.lit(table_name).alias("table_name"), "rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "conflicting_keys", "bad_dates", "bad_numbers",
    )


def landing_quality_report(landed: dict[str, DataFrame]) -> DataFrame:
    """Quality rows of several landed tables (keys of ``LANDING_CHECKS``)."""
    parts = [table_quality(df, name, *LANDING_CHECKS[name]) for name, df in landed.items()]
    return reduce(DataFrame.unionAll, parts)


def bill_problem(df: DataFrame) -> F.Column:
    """First unreadable field of a landed bill: ``bad_date``, ``bad_kwh``,
    ``bad_amount``, or NULL for a clean bill."""
    return (
        F.when(parse_date("billing_date").isNull(), F.lit("bad_date"))
        .when(parse_number("billing_kwh").isNull(), F.lit("bad_kwh"))
        .when(parse_number("billing_amount").isNull(), F.lit("bad_amount"))
    )


def split_bad_bills(billing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean landed bills, quarantined bills with ``reason``); every input
    row lands in exactly one of them."""
    marked = billing.withColumn("reason", bill_problem(billing))
    clean = marked.where(F.col("reason").isNull()).drop("reason")
    bad = marked.where(F.col("reason").isNotNull())
    return clean, bad


CHILD_KEYS = {
    "contract": "business_partner_no",
    "billing": "business_partner_no",
    "payment": "business_partner_no",
    "supplier_switch": "business_partner_no",
    "consumption_monthly": "business_partner_no",
}


def orphan_child_rows(partner: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Per child table and partner number without a partner row: the rows.

    Child rows are counted per number first, so the anti-join only sees one
    row per number."""
    known = partner.select("business_partner_no").where(F.col("business_partner_no").isNotNull()).distinct()
    parts = []
    for name, df in children.items():
        counts = df.groupBy(F.col(CHILD_KEYS[name]).alias("business_partner_no")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        orphans = counts.join(known, "business_partner_no", "left_anti")
        parts.append(orphans.select(F.lit(name).alias("table_name"), "business_partner_no", "rows"))
    return reduce(DataFrame.unionAll, parts)


def switch_reasons_by_year(switch: DataFrame) -> DataFrame:
    """Switches and distinct contracts per calendar year and normalised reason."""
    return (
        switch.where(F.col("s_switch_date").isNotNull())
        .groupBy(F.year("s_switch_date").alias("year"), normalise_label("s_switch_reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("switches"), F.countDistinct("s_contract_no").alias("contracts"))
    )


PERCENTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def kwh_band_quantiles(billing: DataFrame, partner: DataFrame, percentiles=PERCENTILES,
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate kWh percentiles per customer type (rank error at most
    n / ``accuracy``).  Percentile sketches merge partially, so the few type
    groups never collect their bills in one task."""
    types = customer_types(partner).hint("rebalance")
    bills = billing.where(F.col("b_billing_kwh").isNotNull()).join(
        types, billing["b_business_partner_no"] == types["business_partner_no"], "inner"
    )
    stats = bills.groupBy("customer_type").agg(
        F.percentile_approx("b_billing_kwh", list(percentiles), accuracy).alias("kwh"),
        F.count(F.lit(1)).alias("bills"),
    )
    return stats.select(
        "customer_type",
        F.posexplode(F.col("kwh")).alias("i", "kwh"),
        "bills",
    ).select(
        "customer_type",
        F.element_at(F.array(*[F.lit(float(p)) for p in percentiles]), F.col("i") + 1).alias("percentile"),
        "kwh",
        "bills",
    )


def describe_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, type in SQL form, row and non-NULL counts.

    Types come from the schema; the counts from one aggregate, unpivoted."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}")
                                                        for i, f in enumerate(fields)])
    cols = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"c{i}").alias("non_null"))
        for i, f in enumerate(fields)
    ])
    return counts.select(F.col("__rows").alias("rows"), F.explode(cols).alias("c")).select(
        F.lit(table_name).alias("table_name"), "c.column_name", F.col("c.ordinal").cast("int").alias("ordinal"),
        "c.data_type", "rows", "c.non_null",
    )


# ---------------------------------------------------------------- result statements (DuckDB)

def _result_statements() -> dict[str, str]:
    from gridlake.functions.sql_text import conformed_sql, date_sql, number_sql

    def bad(cols, rule):
        if not cols:
            return "0"
        return " + ".join(f"CAST(({c} IS NOT NULL AND {rule(c)} IS NULL) AS INTEGER)" for c in cols)

    reports = []
    for name, (key, dates, numbers) in LANDING_CHECKS.items():
        keys = ", ".join(key)
        reports.append(
            f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS BIGINT) AS repeated_rows, "
            f"CAST((SELECT count(*) FROM (SELECT {keys} FROM (SELECT DISTINCT * FROM {name}) GROUP BY {keys} "
            f"HAVING count(*) >= 2)) AS BIGINT) AS conflicting_keys, "
            f"CAST(coalesce(sum({bad(dates, date_sql)}), 0) AS BIGINT) AS bad_dates, "
            f"CAST(coalesce(sum({bad(numbers, number_sql)}), 0) AS BIGINT) AS bad_numbers FROM {name}"
        )
    orphans = []
    for name, key in CHILD_KEYS.items():
        orphans.append(
            f"SELECT '{name}' AS table_name, {key} AS business_partner_no, count(*) AS rows FROM {name} "
            f"WHERE NOT EXISTS (SELECT 1 FROM business_partner bp WHERE bp.business_partner_no = {name}.{key}) "
            f"GROUP BY {key}"
        )
    reason = (f"CASE WHEN {date_sql('billing_date')} IS NULL THEN 'bad_date' "
              f"WHEN {number_sql('billing_kwh')} IS NULL THEN 'bad_kwh' "
              f"WHEN {number_sql('billing_amount')} IS NULL THEN 'bad_amount' END")
    return {
        "landing_quality_report": "\nUNION ALL\n".join(reports),
        "orphan_child_rows": "\nUNION ALL\n".join(orphans),
        "switch_reasons_by_year": f"""SELECT CAST(year(s_switch_date) AS INTEGER) AS year,
       lower(trim(s_switch_reason)) AS reason, count(*) AS switches, count(DISTINCT s_contract_no) AS contracts
FROM ({conformed_sql("supplier_switch")}) WHERE s_switch_date IS NOT NULL GROUP BY 1, 2""",
        "quarantine_bad_bills": f"""SELECT * FROM (SELECT business_partner_no, contract_no, billing_no, billing_date,
       billing_type, billing_kwh, billing_amount, {reason} AS reason FROM billing) WHERE reason IS NOT NULL""",
    }


def _describe_sql(tables) -> str:
    from gridlake.schemas import LANDING_SCHEMAS, OTHER_SCHEMAS, ddl_columns

    parts = []
    for t in tables:
        for i, (name, kind) in enumerate(ddl_columns(LANDING_SCHEMAS.get(t) or OTHER_SCHEMAS[t])):
            parts.append(f"SELECT '{t}' AS table_name, '{name}' AS column_name, CAST({i + 1} AS INTEGER) AS ordinal, "
                         f"'{kind}' AS data_type, count(*) AS rows, count({name}) AS non_null FROM {t}")
    return "\nUNION ALL\n".join(parts)


_STATEMENTS = _result_statements()

# DuckDB statements of what each query returns, over the landed tables as views.
LANDING_QUALITY_REPORT_SQL = _STATEMENTS["landing_quality_report"]
ORPHAN_CHILD_ROWS_SQL = _STATEMENTS["orphan_child_rows"]
SWITCH_REASONS_BY_YEAR_SQL = _STATEMENTS["switch_reasons_by_year"]
QUARANTINE_BAD_BILLS_SQL = _STATEMENTS["quarantine_bad_bills"]
