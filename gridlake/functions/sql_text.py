"""The landing text rules written as DuckDB SQL.

DuckDB statements state what several jobs must return; they use
these snippets so that the date and number rules read the same as in
``gridlake.functions.parse``.
"""

from __future__ import annotations

from gridlake.functions.parse import DATE_TEXT_PATTERN, NUMBER_TEXT_PATTERN


def date_sql(col: str) -> str:
    """DuckDB expression applying the date rule to text column ``col``."""
    return (
        f"CAST(try_strptime(nullif(regexp_extract(trim({col}), '{DATE_TEXT_PATTERN}', 1), ''), '%Y-%m-%d') AS DATE)"
    )


def number_sql(col: str) -> str:
    """DuckDB expression applying the number rule to text column ``col``."""
    return f"(CASE WHEN regexp_full_match(trim({col}), '{NUMBER_TEXT_PATTERN}') THEN TRY_CAST(trim({col}) AS DOUBLE) END)"


def flag_sql(col: str) -> str:
    return f"(CASE WHEN {col} IS NULL THEN NULL ELSE {col} <> 0 END)"


def conformed_sql(table: str) -> str:
    """DuckDB SELECT giving the trusted form of a landed table (full schema)."""
    from gridlake.operators.conform import MAPPINGS

    rules = {"date": date_sql, "number": number_sql, "flag": flag_sql,
             "long": lambda c: f"CAST({c} AS BIGINT)", "text": lambda c: c}
    cols = ", ".join(f"{rules[f.rule](f.source)} AS {f.target}" for f in MAPPINGS[table])
    return f"SELECT {cols} FROM {table}"
