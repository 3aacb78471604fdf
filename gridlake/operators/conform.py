"""Landing to trusted: rename, prefix and type the landed tables.

Every conform step is one ``select``: a mapping lists, for each kept column,
its source column, its trusted name and the rule that types it.  Unlisted
columns are dropped, a missing source column or an unreadable value gives
NULL, and no row is ever dropped, so the step is a narrow transformation
that Catalyst fuses with the scan and with whatever follows it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.parse import date_rule_sql, flag_to_boolean, number_rule_sql, parse_date, parse_number

# Spark type produced by each rule.
RULE_TYPES = {"long": "bigint", "text": "string", "date": "date", "number": "double", "flag": "boolean"}


@dataclass(frozen=True)
class Field:
    """One kept column: source name, trusted name and typing rule."""

    source: str
    target: str
    rule: str


def _fields(prefix: str, spec: Sequence[tuple[str, str]], renames: dict[str, str] | None = None) -> list[Field]:
    renames = renames or {}
    return [Field(src, renames.get(src, prefix + src), rule) for src, rule in spec]


# Column mappings of the six operational tables, in source column order.
MAPPINGS: dict[str, list[Field]] = {
    "business_partner": _fields(
        "",
        [
            ("business_partner_type", "text"),
            ("business_partner_no", "long"),
            ("business_partner_name", "text"),
            ("business_partner_lastname", "text"),
            ("business_partner_telephone", "text"),
            ("business_partner_email", "text"),
            ("business_partner_birthdate", "date"),
            ("business_partner_relation_start", "date"),
            ("business_partner_address", "text"),
        ],
        {"business_partner_relation_start": "relation_start_date"},
    ),
    "contract": _fields(
        "c_",
        [
            ("business_partner_no", "long"),
            ("contract_no", "long"),
            ("contract_type", "text"),
            ("contract_start_date", "date"),
            ("contract_end_date", "date"),
            ("contract_ebill_flag", "flag"),
        ],
    ),
    "billing": _fields(
        "b_",
        [
            ("business_partner_no", "long"),
            ("contract_no", "long"),
            ("billing_no", "long"),
            ("billing_date", "date"),
            ("billing_type", "text"),
            ("billing_kwh", "number"),
            ("billing_amount", "number"),
        ],
    ),
    "payment": _fields(
        "p_",
        [
            ("business_partner_no", "long"),
            ("contract_no", "long"),
            ("billing_no", "long"),
            ("payment_no", "long"),
            ("payment_date", "date"),
            ("payment_amount", "number"),
            ("payment_type", "text"),
        ],
    ),
    "supplier_switch": _fields(
        "s_",
        [
            ("business_partner_no", "long"),
            ("contract_no", "long"),
            ("switch_date", "date"),
            ("switch_reason", "text"),
        ],
    ),
    "consumption_monthly": _fields(
        "co_",
        [
            ("business_partner_no", "long"),
            ("contract_no", "long"),
            ("c_date", "date"),
            ("kwh_month", "number"),
        ],
        {"c_date": "co_consumption_date", "kwh_month": "co_kwh_month"},
    ),
}


def typed(c: Column, rule: str) -> Column:
    """Applies one typing rule to a landed column."""
    if rule == "date":
        return parse_date(c.cast("string"))
    if rule == "number":
        return parse_number(c.cast("string"))
    if rule == "flag":
        return flag_to_boolean(c.try_cast("bigint"))
    if rule == "long":
        return c.try_cast("bigint")
    if rule == "text":
        return c.cast("string")
    raise ValueError(f"unknown rule {rule!r}")


def typed_sql(source: str, rule: str) -> str:
    """One typing rule as Spark SQL over the landed column ``source``."""
    c = f"`{source}`"
    if rule == "date":
        return date_rule_sql(f"CAST({c} AS STRING)")
    if rule == "number":
        return number_rule_sql(f"CAST({c} AS STRING)")
    if rule == "flag":
        return f"CASE WHEN try_cast({c} AS BIGINT) IS NULL THEN NULL ELSE try_cast({c} AS BIGINT) <> 0 END"
    if rule == "long":
        return f"try_cast({c} AS BIGINT)"
    if rule == "text":
        return f"CAST({c} AS STRING)"
    raise ValueError(f"unknown rule {rule!r}")


def apply_mapping(df: DataFrame, mapping: Sequence[Field]) -> DataFrame:
    """Selects, renames and types in one step; unlisted columns are dropped.

    A source column that the frame lacks gives a NULL column of the target
    type, so a batch that lost a column keeps the full trusted schema.  The
    projection is handed to Spark as SQL text in one call."""
    present = set(df.columns)
    exprs = []
    for f in mapping:
        if f.source in present:
            exprs.append(f"{typed_sql(f.source, f.rule)} AS `{f.target}`")
        else:
            exprs.append(f"CAST(NULL AS {RULE_TYPES[f.rule]}) AS `{f.target}`")
    return df.selectExpr(*exprs)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Trusted form of a landed operational table, with its full schema."""
    return apply_mapping(df, MAPPINGS[table])


def conform_billing(df: DataFrame) -> DataFrame:
    """Trusted bills: ``b_`` prefix; date, kWh and amount typed."""
    return conform(df, "billing")


def conform_contract(df: DataFrame) -> DataFrame:
    """Trusted contracts: ``c_`` prefix; both dates and the e-bill flag typed."""
    return conform(df, "contract")


def conform_payment(df: DataFrame) -> DataFrame:
    """Trusted payments: ``p_`` prefix; date and amount typed."""
    return conform(df, "payment")


def conform_partner(df: DataFrame) -> DataFrame:
    """Trusted customers: no prefix; birth date and relation start typed."""
    return conform(df, "business_partner")


def conform_switch(df: DataFrame) -> DataFrame:
    """Trusted switches: ``s_`` prefix; date typed."""
    return conform(df, "supplier_switch")


def conform_consumption(df: DataFrame) -> DataFrame:
    """Trusted meter readings: ``co_`` prefix; reading date and kWh typed."""
    return conform(df, "consumption_monthly")


def non_null_counts(df: DataFrame) -> DataFrame:
    """One row: the row count and each column's non-NULL count (one pass)."""
    return df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns])


def drop_null_fields(df: DataFrame) -> DataFrame:
    """Drops the columns that hold no value in any row; never drops rows.

    The output schema depends on the data, so this runs one aggregate (one
    row of counts comes back to the driver) before building the projection.
    An empty frame keeps all of its columns."""
    counts = non_null_counts(df).first()
    if counts is None or counts["__rows"] == 0:
        return df
    keep = [c for c in df.columns if counts[c] > 0]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def null_field_report(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: whether drop_null_fields keeps it, its non-NULL count and the row count.

    Stays a distributed plan: one aggregate, then an unpivot of its single row."""
    counts = non_null_counts(df)
    stacked = counts.select(
        F.col("__rows").alias("rows"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("non_null"))
                    for i, c in enumerate(df.columns)
                ]
            )
        ).alias("c"),
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        F.col("c.column_name").alias("column_name"),
        ((F.col("c.non_null") > 0) | (F.col("rows") == 0)).alias("kept"),
        F.col("c.non_null").alias("non_null"),
        F.col("rows"),
    )


# Field names of the struct that resolve_choice builds, in order, with the
# variant types that land in each.
_CHOICE_FIELDS = [
    ("long", "bigint", ("BIGINT", "INT", "SMALLINT", "TINYINT")),
    ("double", "double", ("DOUBLE", "FLOAT", "DECIMAL")),
    ("string", "string", ("STRING",)),
    ("boolean", "boolean", ("BOOLEAN",)),
    ("date", "date", ("DATE",)),
]


def _choice_field(type_name: Column) -> Column:
    base = F.regexp_extract(type_name, r"^([A-Z]+)", 1)
    expr = F.lit(None).cast("string")
    for field, _, names in reversed(_CHOICE_FIELDS):
        expr = F.when(base.isin(*names), F.lit(field)).otherwise(expr)
    return expr


def resolve_choice(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turns each mixed-type (variant) column into a struct with one field per
    observed type, in the order long, double, string, boolean, date; in each
    row only the field of the row's type is set.  A column in which one type
    occurs becomes that scalar type.  NULL input gives an all-NULL struct.

    One aggregate finds the observed types (a handful of names per column
    reach the driver); the rewrite itself is one ``select``."""
    observed = df.agg(
        *[
            F.collect_set(_choice_field(F.schema_of_variant(F.col(c)))).alias(c)
            for c in columns
        ]
    ).first()
    out = []
    for c in df.columns:
        if c not in columns:
            out.append(F.col(c))
            continue
        present = set(observed[c]) if observed is not None else set()
        fields = [(name, sql_type) for name, sql_type, _ in _CHOICE_FIELDS if name in present]
        kind = _choice_field(F.schema_of_variant(F.col(c)))
        if len(fields) == 1:
            name, sql_type = fields[0]
            out.append(F.try_variant_get(F.col(c), "$", sql_type).alias(c))
        elif not fields:
            out.append(F.lit(None).cast("string").alias(c))
        else:
            members = [
                F.when(kind == name, F.try_variant_get(F.col(c), "$", sql_type)).cast(sql_type).alias(name)
                for name, sql_type in fields
            ]
            out.append(F.when(F.col(c).isNull(), F.struct(*[F.lit(None).cast(t).alias(n) for n, t in fields]))
                       .otherwise(F.struct(*members)).alias(c))
    return df.select(*out)


def _conform_sql() -> dict[str, str]:
    from gridlake.functions.sql_text import conformed_sql

    return {t: conformed_sql(t) for t in MAPPINGS}


# Trusted form of each landed table as DuckDB SQL, before all-NULL columns are dropped.
CONFORMED_SQL = _conform_sql()


def _null_field_sql() -> str:
    from gridlake.functions.sql_text import conformed_sql
    from gridlake.schemas import trusted_name

    parts = []
    for table, mapping in MAPPINGS.items():
        for f in mapping:
            parts.append(
                f"SELECT '{trusted_name(table)}' AS table_name, '{f.target}' AS column_name, "
                f"(count({f.target}) > 0 OR count(*) = 0) AS kept, count({f.target}) AS non_null, count(*) AS rows "
                f"FROM ({conformed_sql(table)})"
            )
    return "\nUNION ALL\n".join(parts)


# Per conformed column: kept or dropped, with its non-NULL and row counts.
NULL_FIELD_REPORT_SQL = _null_field_sql()
