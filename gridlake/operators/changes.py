"""Applying captured row changes to a full load: the current state of a table.

Every row of the full load is a version with sequence number 0 and every
change record a version with its own sequence number.  Per key the version
with the highest sequence number wins, and a winning delete removes the
key.  Because the winner is a ``max`` over a struct, the work is a plain
aggregate with map-side combining: repeated or late change records need no
ordering by arrival and cannot undo newer ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.operators.conform import MAPPINGS, typed

CONTRACT_VALUE_COLUMNS = [
    "business_partner_no", "contract_no", "contract_type", "contract_start_date", "contract_end_date",
    "contract_ebill_flag",
]

# Order in which several differing full-load rows of one contract are ranked:
# the greatest by these landed values wins, NULL lowest.
CONTRACT_TIE_ORDER = ["contract_end_date", "contract_start_date", "contract_type", "contract_ebill_flag",
                      "business_partner_no"]


def versions(snapshot: DataFrame, changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Full-load rows as ``I`` versions with seq 0, unioned with the change records."""
    base = snapshot.select(F.lit("I").alias("op"), F.lit(0).cast("bigint").alias("seq"), *columns)
    return base.unionByName(changes.select("op", F.col("seq").cast("bigint").alias("seq"), *columns))


def latest_versions(snapshot: DataFrame, changes: DataFrame, keys: Sequence[str], columns: Sequence[str],
                    tie_order: Sequence[str]) -> DataFrame:
    """Winning version per key, delete markers included (``op`` = ``D``)."""
    return latest_of(versions(snapshot, changes, columns), keys, columns, tie_order)


def latest_of(v: DataFrame, keys: Sequence[str], columns: Sequence[str], tie_order: Sequence[str]) -> DataFrame:
    """Winning row per key among versions (``op``, ``seq`` and ``columns``).

    The winner is the greatest (seq, *tie_order, op) struct; structs order
    NULL fields lowest, as the full-load tie rule asks."""
    ranked = F.struct(F.col("seq"), *[F.col(c) for c in tie_order], F.col("op"),
                      *[F.col(c) for c in columns if c not in tie_order])
    winner = v.groupBy(*keys).agg(F.max(ranked).alias("w"))
    return winner.select(*[F.col(k) for k in keys], "w.seq", "w.op",
                         *[F.col(f"w.{c}") for c in columns if c not in keys])


def apply_changes(snapshot: DataFrame, changes: DataFrame, keys: Sequence[str], columns: Sequence[str],
                  tie_order: Sequence[str]) -> DataFrame:
    """Current state: the winning version per key, keys whose winner is a delete removed."""
    return latest_versions(snapshot, changes, keys, columns, tie_order).where(F.col("op") != "D")


def conformed_contract_state(state: DataFrame) -> DataFrame:
    """Conforms a landed contract state (with ``seq``) and names the seq ``last_seq``."""
    rules = {f.source: f for f in MAPPINGS["contract"]}
    order = ["contract_no", "business_partner_no", "contract_type", "contract_start_date", "contract_end_date",
             "contract_ebill_flag"]
    return state.select(
        *[typed(F.col(c), rules[c].rule).alias(rules[c].target) for c in order],
        F.col("seq").alias("last_seq"),
    )


def apply_contract_changes(contract: DataFrame, changes: DataFrame) -> DataFrame:
    """Current contract state, conformed, with the winning ``last_seq``."""
    state = apply_changes(contract, changes, ["contract_no"], CONTRACT_VALUE_COLUMNS, CONTRACT_TIE_ORDER)
    return conformed_contract_state(state)


def state_as_contract_table(state: DataFrame) -> DataFrame:
    """The conformed state in the column layout of a conformed contract table."""
    return state.select(
        "c_business_partner_no", "c_contract_no", "c_contract_type", "c_contract_start_date",
        "c_contract_end_date", "c_contract_ebill_flag",
    )


def _result_statements() -> str:
    from gridlake.functions.sql_text import date_sql, flag_sql

    cols = ", ".join(CONTRACT_VALUE_COLUMNS)
    order = ", ".join(f"{c} DESC NULLS LAST" for c in CONTRACT_TIE_ORDER)
    return f"""WITH v AS (SELECT 'I' AS op, CAST(0 AS BIGINT) AS seq, {cols} FROM contract
                UNION ALL SELECT op, seq, {cols} FROM contract_changes),
w AS (SELECT *, row_number() OVER (PARTITION BY contract_no ORDER BY seq DESC, {order}, op DESC) AS r FROM v)
SELECT contract_no AS c_contract_no, business_partner_no AS c_business_partner_no,
       contract_type AS c_contract_type, {date_sql("contract_start_date")} AS c_contract_start_date,
       {date_sql("contract_end_date")} AS c_contract_end_date, {flag_sql("contract_ebill_flag")} AS c_contract_ebill_flag,
       seq AS last_seq
FROM w WHERE r = 1 AND op <> 'D'"""


# Current contract state as DuckDB SQL over the landed contract and change tables.
APPLY_CONTRACT_CHANGES_SQL = _result_statements()
