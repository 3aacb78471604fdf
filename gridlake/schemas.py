"""Schemas of the landed operational tables and of the lake's output tables.

Landed ids and the e-bill flag are longs; dates and numbers are text exactly
as the source exported them.  Explicit schemas keep values such as
telephone numbers with leading zeros from being re-typed by inference.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

LANDING_SCHEMAS: dict[str, str] = {
    "business_partner": (
        "business_partner_type string, business_partner_no bigint, business_partner_name string, "
        "business_partner_lastname string, business_partner_telephone string, business_partner_email string, "
        "business_partner_birthdate string, business_partner_relation_start string, business_partner_address string"
    ),
    "contract": (
        "business_partner_no bigint, contract_no bigint, contract_type string, contract_start_date string, "
        "contract_end_date string, contract_ebill_flag bigint"
    ),
    "billing": (
        "business_partner_no bigint, contract_no bigint, billing_no bigint, billing_date string, "
        "billing_type string, billing_kwh string, billing_amount string"
    ),
    "payment": (
        "business_partner_no bigint, contract_no bigint, billing_no bigint, payment_no bigint, "
        "payment_date string, payment_amount string, payment_type string"
    ),
    "supplier_switch": "business_partner_no bigint, contract_no bigint, switch_date string, switch_reason string",
    "consumption_monthly": "business_partner_no bigint, contract_no bigint, c_date string, kwh_month string",
}

CHANGE_COLUMNS = "op string, seq bigint, commit_ts timestamp"

# The six operational tables in source order.
OPERATIONAL_TABLES = list(LANDING_SCHEMAS)

# Folder / table stem of each operational table in the landing and trusted zones.
LANDING_NAMES: dict[str, str] = {
    "business_partner": "table_business_partner",
    "contract": "table_contract",
    "billing": "table_billing",
    "payment": "table_payment",
    "supplier_switch": "table_switch",
    "consumption_monthly": "table_consumption_monthly",
}


def trusted_name(table: str) -> str:
    """Trusted table name of an operational table, e.g. ``trusted_table_billing``."""
    return "trusted_" + LANDING_NAMES[table]


def landing_schema(table: str) -> StructType:
    return StructType.fromDDL(LANDING_SCHEMAS[table])


CUSTOMER_ATTRIBUTES_SCHEMA = (
    "business_partner_no bigint, business_partner_name string, business_partner_lastname string, "
    "business_partner_telephone string, business_partner_email string, business_partner_birthdate date, "
    "relation_start_date date, contract_amount bigint, contracts array<bigint>, contracts_act array<bigint>, "
    "amount_act bigint, switch_amount bigint, switch_dates array<date>, avg_billing double, avg_kwh double, "
    "bill_qty bigint, payment_qty bigint"
)

ACTIVITY_SCHEMA = (
    "activity_type string, activity_subtype string, activity_id bigint, activity_date date, "
    "year int, month int, day int"
)

# Schemas of the other landed tables, as stored.
OTHER_SCHEMAS: dict[str, str] = {
    "contract_changes": CHANGE_COLUMNS + ", " + LANDING_SCHEMAS["contract"],
    "legacy_dump": "line_no bigint, dump_table string, line string",
    "customer_profiles": (
        "profile_name string, share double, contracts_per_customer int, ended_prob double, max_tenure_years int, "
        "contract_types array<struct<name:string,weight:double>>, switch_prob double, switch_after double, "
        "switch_reasons array<struct<name:string,weight:double>>, "
        "payment_methods array<struct<name:string,weight:double>>, payment_delay_days int, "
        "kwh_bands array<struct<lo:double,hi:double,weight:double>>, rate_per_kwh double, in_debt boolean, "
        "in_debt_days int"
    ),
    "relation_weights": "src string, dst string, weight bigint, ord bigint",
}


def table_schema(table: str) -> StructType:
    """Stored schema of any landed table."""
    return StructType.fromDDL(LANDING_SCHEMAS.get(table) or OTHER_SCHEMAS[table])


def ddl_columns(ddl: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a ``name type, ...`` schema string, read without
    Spark (commas inside ``<...>`` belong to nested types)."""
    cols, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            name, _, kind = ddl[start:i].strip().partition(" ")
            cols.append((name, kind.strip()))
            start = i + 1
    return cols
